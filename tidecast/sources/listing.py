"""Distributed file listing and a fallback reader for files that Spark's built-in readers skip.

Spark ignores paths with a component starting with ``_`` or ``.``, and returns no rows for empty
files. The tasks in this module access the directory by its ``uri`` through PyArrow instead.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

SPLIT_BYTES = 32 << 20

_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})
_PARALLEL_LISTING_DEPTH = 2
_READ_AHEAD_BYTES = 1 << 16


def may_be_skipped_by_reader(path: Column, size: Column) -> Column:
    """Return whether Spark's text reader may produce no rows for a file."""
    return path.rlike(r"(?:\A|/)[_.]|\._COPYING_/") | (size <= len(BOM_UTF8))


def list_files(spark: SparkSession, uri: str, paths: Sequence[str]) -> DataFrame:
    """List the ``file_path`` and ``size`` of every ``*.csv`` at or under the relative ``paths``.

    The top directory levels are distributed across tasks, which then list each subtree recursively.
    """

    def expand_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        root = root.rstrip("/") + "/"
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for path in batch.filter(batch["size"].is_null())["file_path"].to_pylist():
                file_infos = [file_system.get_file_info((root + path).rstrip("/"))]
                if not file_infos[0].is_file:
                    file_infos = file_system.get_file_info(
                        fs.FileSelector(file_infos[0].path, True, recursive)
                    )
                entries = [
                    {"file_path": entry.path.removeprefix(root), "size": entry.size}
                    for entry in file_infos
                    if (entry.path.endswith(".csv") if entry.is_file else not recursive)
                ]
                yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    entries_df = spark.createDataFrame(
        pa.table([list(paths), [None] * len(paths)], _LISTING_SCHEMA)
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = entries_df.mapInArrow(
            partial(expand_dirs, recursive=False), entries_df.schema
        )
        entries_df = entries_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
    return entries_df.mapInArrow(
        partial(expand_dirs, recursive=True), entries_df.schema
    )


def read_splits(
    files_df: DataFrame, uri: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read files by byte range as ``file_path``, ``_split`` and ``line_text``, in line order."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, (path, start) in enumerate(zip(*batch.to_pydict().values())):
                with file_system.open_input_file(f"{root.rstrip('/')}/{path}") as file:
                    lines = _read_lines_in_range(file, start, start + split_bytes)
                split_metadata = batch.take(pa.repeat(row_index, len(lines)))
                yield split_metadata.append_column(
                    "line_text", pa.array(lines, pa.string())
                )

    offsets = explode(sequence(lit(0), col("size") - 1, lit(split_bytes)))
    splits_df = files_df.filter(col("size") > 0).select(
        "file_path", offsets.alias("_split")
    )
    n_tasks = files_df.sparkSession.sparkContext.defaultParallelism
    schema = "file_path string, _split bigint, line_text string"
    return splits_df.repartition(n_tasks, *splits_df.columns).mapInArrow(
        read_batches, schema
    )


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> list[str]:
    """Read lines starting in ``[start, end)``, using the prior byte to detect a line boundary."""
    offset = file.seek(max(start - 1, 0))
    chunks = [file.read(min(end, file.size()) - offset)]
    while chunk := file.read(_READ_AHEAD_BYTES):
        chunks.append(chunk)
        if b"\n" in chunk or b"\r" in chunk:
            break
    lines = b"".join(chunks).splitlines(keepends=True)
    return [
        line.rstrip(b"\r\n").decode("utf-8" if line_offset else "utf-8-sig", "replace")
        for line_offset, line in zip(accumulate(map(len, lines), initial=offset), lines)
        if start <= line_offset < end
    ]
