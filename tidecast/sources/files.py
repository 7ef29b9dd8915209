"""CSV and JSON readers and writers that round-trip data losslessly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, lit, struct, to_csv, xxhash64
from pyspark.sql.types import StructType

from tidecast.functions.columns import named
from tidecast.functions.text import (
    safe_folder_name,
    safe_folder_name_from_text,
    key_to_string,
)
from tidecast.session import get_target_parallelism
from tidecast.sources.file_system import FileSystem

_TIME_FORMATS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = False,
    multi_line: bool = False,
    allow_empty: bool = False,
) -> DataFrame:
    """Read CSV files with headers, using an explicit, inferred or (by default) all-string schema.

    Empty fields are read as null, and quoted empty fields as empty strings. ``multi_line`` allows
    line breaks in fields but limits parallelism to one task per file. Empty input raises an error
    unless ``allow_empty`` is set. Headers must match across files and conform to ``schema``.
    """
    df = spark.read.csv(
        path,
        schema=schema,
        inferSchema=infer_types,
        multiLine=multi_line,
        enforceSchema=False,
        recursiveFileLookup=True,
        # Spark reads "" as null unless nullValue is set to a different sentinel.
        nullValue="\0",
        **_CSV_OPTIONS,
    )
    if not allow_empty and df.isEmpty():
        raise ValueError(f"{path} holds no rows")
    return df


def build_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str] = (), order: Sequence[str] = ()
) -> DataFrameWriter:
    """Build a writer that partitions by ``partition_by`` and sorts each partition by ``order``.

    Partition directories are named ``by_<column>=<value>``, and the key columns stay in the files.
    List high-cardinality keys in ``order`` only, so that they share sorted files instead.

    With ``order``, rows are range-partitioned, so a large key spans several files named in sort
    order. Without it, rows are written without a shuffle, which suits a few large keys.
    """
    dir_cols = {f"by_{key}": safe_folder_name(key) for key in partition_by}
    if order:
        ranged_df = df.repartitionByRange(
            get_target_parallelism(df.sparkSession), *partition_by, *order
        )
        output_df = ranged_df.withColumns(dir_cols).sortWithinPartitions(
            *dir_cols, *partition_by, *order
        )
    else:
        output_df = df.withColumns(dir_cols)
    writer = output_df.write.partitionBy(*dir_cols)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order: Sequence[str] = (),
) -> None:
    """Write CSV with headers to a new ``path``. See ``build_partitioned_writer`` for the layout."""
    file_system = FileSystem(df.sparkSession, path)
    if (
        partition_by
        and order
        and file_system.uri(path).startswith("file:")
        and not file_system.exists(path)
    ):
        _write_local_partitions(df, file_system.absolute(path), partition_by, order)
        file_system.touch(f"{path}/_SUCCESS")
    else:
        build_partitioned_writer(df, partition_by, order).options(
            **_CSV_OPTIONS, **_TIME_FORMATS
        ).csv(path)


def _write_local_partitions(
    df: DataFrame, root: str, partition_by: Sequence[str], order: Sequence[str]
) -> None:
    """Sort and format rows in Spark, then write partition directories directly from each task.

    On a local or mounted file system, Hadoop may fork a process per file and directory to set
    permissions, and the driver then moves them serially. That overhead far exceeds the write time.
    Directory names are computed once per run of equal keys rather than once per row.
    """

    def format_csv_line(cells: Iterator[Column]) -> Column:
        text = to_csv(struct(*cells), {**_CSV_OPTIONS, **_TIME_FORMATS})
        return concat_ws("", text, lit("\n"))

    spark = df.sparkSession
    header = (
        spark.range(1).select(format_csv_line(map(lit, df.columns))).first()[0].encode()
    )

    def get_partition_dir(keys: dict[str, dict]) -> str:
        return "/".join(
            f"by_{name}="
            + safe_folder_name_from_text(
                key["text"].decode(errors="replace"), key["hash"]
            )
            for name, key in keys.items()
        )

    def iter_partition_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Scalar]]:
        for batch in batches:
            keys, lines = batch["keys"], batch["line"]
            run_ends = [
                pc.run_end_encode(key.field("text")).run_ends for key in keys.flatten()
            ]
            offsets = np.unique(np.concatenate([[0], *run_ends])).tolist()
            grouped_lines = pa.ListArray.from_arrays(offsets, lines)
            chunks = pc.binary_join(grouped_lines, pa.scalar("", lines.type))
            yield from zip(
                map(get_partition_dir, keys.take(offsets[:-1]).to_pylist()), chunks
            )

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n_files = TaskContext.get(), 0
        for partition_dir, chunks in groupby(
            iter_partition_chunks(batches), itemgetter(0)
        ):
            path = Path(
                root, partition_dir, f"part-{task.partitionId():05d}-{n_files:07d}.csv"
            )
            # Readers skip hidden files, so a failed task attempt never exposes a partial file.
            temp_path = path.with_name(f".attempt-{task.taskAttemptId()}")
            path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.write(header)
                file.writelines(chunk.as_buffer() for _, chunk in chunks)
            temp_path.replace(path)
            n_files += 1
        yield pa.record_batch({"n_files": [n_files]})

    def build_key_struct(key: str) -> Column:
        text = key_to_string(key)
        return struct(text.cast("binary").alias("text"), xxhash64(text).alias("hash"))

    keys = struct(*[build_key_struct(key).alias(key) for key in partition_by])
    ranged_df = df.repartitionByRange(
        get_target_parallelism(spark), *partition_by, *order
    )
    lines_df = ranged_df.sortWithinPartitions(*partition_by, *order).select(
        keys, format_csv_line(map(named, df.columns))
    )
    lines_df.toDF("keys", "line").mapInArrow(write_batches, "n_files long").collect()


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new ``path``, including null fields."""
    build_partitioned_writer(df).options(ignoreNullFields=False, **_TIME_FORMATS).json(
        path
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON with an explicit schema, failing on malformed records."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
