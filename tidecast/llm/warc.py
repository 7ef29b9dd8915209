"""Write web pages to ``.warc.zst`` archives and read those archives as a DataFrame.

Tasks stream archives record by record, so an archive never has to fit in memory. Files are opened
through Arrow, which supports local and mounted disks, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import io
import math
import string
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, islice, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sha1,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.llm.rows import content_key, id_sort_key
from tidecast.llm.scratch import ScratchSpace
from tidecast.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    ArchiveReader,
    WarcError,
    build_dictionary_frame,
    format_record,
    parse_record,
)
from tidecast.operators.skew import salted_join
from tidecast.session import spread
from tidecast.sources.file_system import FileSystem

SUFFIX = ".warc.zst"
MAX_RECORD_BYTES = 1 << 30
SPLIT_BYTES = 512 << 20
NO_URL = "about:blank"
INDEX_FIELDS = "page_id string, url string, archive string, offset long, length long"
RECORD_FIELDS = (
    "archive string, offset long, record_type string, record_id string, page_id string, "
    "url string, refers_to string, payload_digest string, headers map<string, string>, "
    "payload binary, payload_bytes long, error string"
)

# Maps WARC header fields to output columns.
_HEADER_TO_COLUMN = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "page-id": "page_id",
    "warc-target-uri": "url",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
}
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_BYTES = 1 << 10
_SAMPLE_BYTES = 16 << 10


@dataclass(frozen=True)
class CompressionConfig:
    """Compression and file size settings for writing archives.

    A single dictionary of ``dictionary_bytes`` is trained on the first 16 KB of up to ``n_samples``
    pages. The writer rolls over to a new archive once the current one reaches ``archive_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    n_samples: int = 1000
    archive_bytes: int = 256 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    compression: CompressionConfig = CompressionConfig(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    The payload is the full HTML in UTF-8, with null treated as empty. Payloads are deduplicated:
    the row with the smallest id becomes a ``response`` and the rest become ``revisit`` records.
    Null ids sort last, ties are broken by smallest URL, and exact duplicate rows also become
    revisits. A missing URL is written as ``about:blank``; whitespace and non-ASCII characters in
    URLs and ids are percent-encoded. Other columns are ignored. No dictionary is used if there are
    too few pages to train one, and empty input produces no archive.

    Returns the record index, with schema ``INDEX_FIELDS``. Each payload is shuffled once, and its
    duplicates only as ids. Archives appear only when complete, and task retries are idempotent.
    """
    spark = pages.sparkSession
    fs = FileSystem(pages.sparkSession, folder)
    if fs.names(folder, f"*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    keyed_df = pages.select(
        "page_id", "url", coalesce("html", lit("")).alias("html")
    ).select(
        content_key("html").alias("key"),
        id_sort_key("page_id", "url").alias("page"),
        unhex(sha1("html")).alias("digest"),
        octet_length("html").alias("n_bytes"),
        col("html").cast("binary").alias("payload"),
    )
    with ScratchSpace(spark, "warc") as scratch:
        captures = scratch.store(
            keyed_df.groupBy("key", "digest", "n_bytes", "page").count()
        )
        dictionary = _train_dictionary(keyed_df, captures.count(), compression, date)
        records = _build_responses(keyed_df).unionByName(
            _build_revisits(captures, scratch)
        )
        root_uri = fs.uri(folder)
        schema = _arrow_schema(INDEX_FIELDS)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames = _compress_records(
                _iter_rows(batches), dictionary, compression.level, date
            )
            entries = _write_frames(
                frames, root_uri, dictionary, compression.archive_bytes
            )
            return _batch_rows(entries, schema)

        index = scratch.keep(records.mapInArrow(write_partition, INDEX_FIELDS))
    fs.touch(f"{folder}/_SUCCESS")
    return index


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files under ``path``, with schema ``RECORD_FIELDS``.

    Revisit records have no payload; see ``resolve_revisits``. If ``strict``, the job fails on a
    record that exceeds ``max_bytes`` or has an invalid header, length, digest or checksum.
    Otherwise it yields a row with ``error`` set, and reading continues if the next frame is found.

    Archives larger than ``split_bytes`` are decoded and validated by multiple tasks. One task first
    finds split offsets by walking the frame headers without decoding. Searching for the magic
    number instead could match inside a payload that is itself an archive.
    """
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    files_df = spark.read.load(path, "binaryFile", **options)
    archives = files_df.select(col("_metadata.file_path").alias("archive"), "length")
    is_large = col("length") > split_bytes
    unsplit = archives.where(~is_large).selectExpr(
        "archive", "0L AS start", "length AS end"
    )
    schema = to_arrow_schema(unsplit.schema)

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            bounds = [
                *_find_split_offsets(row["archive"], split_bytes, max_bytes),
                row["length"],
            ]
            ranges = (
                row | {"start": start, "end": end} for start, end in pairwise(bounds)
            )
            yield from _batch_rows(ranges, schema)

    splits = spread(archives.where(is_large), "archive").mapInArrow(
        plan_splits, unsplit.schema
    )
    return _read(spread(unsplit.union(splits), "archive", "start"), strict, max_bytes)


def fetch_records(
    index: DataFrame, *, strict: bool = True, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read only the record at each distinct ``archive`` and ``offset``, ignoring nulls."""
    offset_bucket = floor(col("offset") / _BATCH_BYTES).alias("stretch")
    grouped = (
        index.select("archive", "offset").dropna().groupBy("archive", offset_bucket)
    )
    requests = grouped.agg(sort_array(collect_set("offset")).alias("offsets"))
    return _read(spread(requests, "archive", "stretch"), strict, max_bytes)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return records without payloads or headers, joining each revisit to its original record.

    A revisit gets the referenced record's ``payload_bytes``, and its page id as
    ``original_page_id``. Both are null if no record matches on record id and payload digest.
    """
    join_keys = ["refers_to", "payload_digest"]
    with ScratchSpace(records.sparkSession, "warc-records") as scratch:
        metadata_df = scratch.keep(
            records.drop("payload", "headers", "original_page_id")
        )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        metadata_df.where(~is_revisit)
        .groupBy(col("record_id").alias("refers_to"), "payload_digest")
        .agg(F.min("page_id"), F.min("payload_bytes"))
        .toDF(*join_keys, "original_page_id", "payload_bytes")
    )
    revisits = metadata_df.where(is_revisit).drop("payload_bytes")
    resolved = salted_join(
        revisits, originals, join_keys, salt_by=["record_id"], how="left"
    )
    return metadata_df.where(~is_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _record_id(page_col: str, copy_num: Column) -> Column:
    """Return a 32-digit hex id that is unique to this copy of the capture."""
    return md5(
        to_json(struct("key", col(page_col).alias("page"), copy_num.alias("copy")))
    )


def _as_records(
    df: DataFrame, copy_num: Column, payload: Column, original_id: Column
) -> DataFrame:
    return df.select(
        col("page.page_id").cast("string").alias("page_id"),
        "page.url",
        "digest",
        "n_bytes",
        _record_id("page", copy_num).alias("record_id"),
        payload.cast("binary").alias("payload"),
        original_id.cast("string").alias("original"),
    )


def _as_responses(df: DataFrame) -> DataFrame:
    return _as_records(df, lit(1), col("payload"), lit(None))


def _build_responses(df: DataFrame) -> DataFrame:
    payload_aggs = [
        F.first(name).alias(name) for name in ("digest", "n_bytes", "payload")
    ]
    deduplicated = df.groupBy("key").agg(F.min("page").alias("page"), *payload_aggs)
    return _as_responses(deduplicated.sortWithinPartitions("key"))


def _build_revisits(captures: DataFrame, scratch: ScratchSpace) -> DataFrame:
    groups = captures.groupBy("key").agg(
        F.min("page").alias("first"), F.sum("count").alias("n_rows")
    )
    duplicate_groups = scratch.store(groups.where(col("n_rows") > 1))
    duplicates = (
        salted_join(
            captures,
            duplicate_groups,
            ["key"],
            salt_by=["page"],
            sizes=duplicate_groups,
        )
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .where((col("copy") > 1) | (col("page") != col("first")))
    )
    original_id = _record_id("first", lit(1))
    revisits = _as_records(duplicates, col("copy"), lit(None), original_id)
    return revisits.sortWithinPartitions("record_id")


def _train_dictionary(
    df: DataFrame, n_rows: int, compression: CompressionConfig, date: str
) -> bytes:
    is_sampled = pmod(xxhash64("page"), n_rows // compression.n_samples + 1) == 0
    prefixes = df.where(is_sampled).withColumn(
        "payload", substring("payload", 1, _SAMPLE_BYTES)
    )
    sample_df = (
        _as_responses(prefixes)
        .distinct()
        .orderBy("record_id")
        .limit(compression.n_samples)
    )
    samples = [_serialize_record(row.asDict(), date) for row in sample_df.collect()]
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=512, d=8
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _percent_encode(value: str | None) -> str | None:
    return value and quote(value, string.punctuation)


def _serialize_record(record: dict, date: str) -> bytes:
    def format_urn(hex_id: str | None) -> str | None:
        return hex_id and f"<{uuid.UUID(hex_id, version=3).urn}>"

    fields = {
        "WARC-Type": "revisit" if record["original"] else "response",
        "WARC-Record-ID": format_urn(record["record_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _percent_encode(record["url"]) or NO_URL,
        "WARC-Profile": record["original"] and IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": format_urn(record["original"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(record['digest']).decode()}",
        "Page-ID": _percent_encode(record["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {record['n_bytes']}\r\n\r\n"
    )
    return format_record(fields, http_headers.encode() + (record["payload"] or b""))


def _compress_records(
    records: Iterable[dict], dictionary: bytes, level: int, date: str
) -> Iterator[tuple[dict, bytes]]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(level, zstd_dict, write_checksum=True)
    return (
        (record, compressor.compress(_serialize_record(record, date)))
        for record in records
    )


def _write_frames(
    frames: Iterator[tuple[dict, bytes]],
    root_uri: str,
    dictionary: bytes,
    archive_bytes: int,
) -> Iterator[dict]:
    """Write rolling archives via hidden temporary files, yielding an index entry per frame."""
    fs, folder = pyarrow.fs.FileSystem.from_uri(root_uri)
    task = TaskContext.get()
    for file_index, first in enumerate(frames):
        name = f"part-{task.partitionId():05d}-{file_index:03d}{SUFFIX}"
        temp_path = f"{folder}/.{name}.{task.taskAttemptId()}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
            offset = archive.write(build_dictionary_frame(dictionary))
            for record, frame in chain([first], frames):
                location = {
                    "archive": f"{root_uri}/{name}",
                    "offset": offset,
                    "length": len(frame),
                }
                yield {"page_id": record["page_id"], "url": record["url"]} | location
                offset += archive.write(frame)
                if offset >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")


def _read(requests: DataFrame, strict: bool, max_bytes: int) -> DataFrame:
    schema = _arrow_schema(RECORD_FIELDS)

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for request in _iter_rows(batches):
            for row in _read_archive(request, max_bytes):
                if strict and "error" in row:
                    raise WarcError(
                        f"{request['archive']}, byte {row['offset']}: {row['error']}"
                    )
                yield row | {"archive": request["archive"]}

    return requests.mapInArrow(
        lambda batches: _batch_rows(read_rows(batches), schema), RECORD_FIELDS
    )


def _open_archive(uri: str) -> io.BufferedReader:
    fs, path = pyarrow.fs.FileSystem.from_uri(_percent_encode(uri))
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _find_split_offsets(uri: str, split_bytes: int, max_bytes: int) -> list[int]:
    """Find frame offsets about ``split_bytes`` apart, leaving errors to the last split's reader."""
    offsets = [0]
    with _open_archive(uri) as stream, suppress(WarcError):
        reader = ArchiveReader(stream, max_bytes)
        for _ in reader.frames():
            if reader.offset >= offsets[-1] + split_bytes:
                offsets.append(reader.offset)
    return offsets


def _read_archive(request: dict, max_bytes: int) -> Iterator[dict]:
    """Yield records from ``archive`` at ``offsets`` if given, or else from ``start`` to ``end``."""
    offsets = request.get("offsets")
    end = request.get("end", math.inf)
    with _open_archive(request["archive"]) as stream:
        try:
            reader = ArchiveReader(stream, max_bytes)
        except WarcError as error:
            yield {"offset": 0, "error": str(error)}
            return
        for start in offsets or [request["start"]]:
            try:
                for frame in islice(reader.frames(start, end), 1 if offsets else None):
                    yield _frame_to_row(reader, frame) | {"offset": reader.offset}
            except WarcError as error:
                yield {"offset": reader.offset, "error": str(error)}


def _frame_to_row(reader: ArchiveReader, frame: bytes) -> dict:
    try:
        fields, payload = parse_record(reader.decode(frame))
    except WarcError as error:
        return {"error": str(error)}
    header_columns = {
        column: fields.get(field) for field, column in _HEADER_TO_COLUMN.items()
    }
    n_bytes = None if payload is None else len(payload)
    return header_columns | {
        "headers": fields,
        "payload": payload,
        "payload_bytes": n_bytes,
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += _ROW_BYTES + (row.get("payload_bytes") or 0)
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
