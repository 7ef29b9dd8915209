"""Tests that splitting a large archive across tasks returns the same rows as a single-task read."""

import random

import pytest
import zstandard
from pyspark.sql.functions import col, concat, lit, sha2, spark_partition_id

from tidecast.llm.warc import read_archives, write_archives
from tidecast.llm.warc_format import format_record


def make_zstd_frame(record_id, payload):
    fields = {
        "WARC-Type": "metadata",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return zstandard.ZstdCompressor(write_checksum=True).compress(
        format_record(fields, payload)
    )


def read_rows_and_task_count(spark, archive_dir, **options):
    records_df = read_archives(spark, str(archive_dir), strict=False, **options)
    rows = records_df.select(
        "offset", "payload", "error", spark_partition_id()
    ).collect()
    return sorted(row[:3] for row in rows), len({row[3] for row in rows})


@pytest.mark.parametrize("split_bytes", [1, 5_000])
def test_every_split_loads_compression_dictionary(spark, tmp_path, split_bytes):
    html = concat(lit("<html><body><p>"), sha2(col("id").cast("string"), 256)).alias(
        "html"
    )
    pages_df = spark.range(300).select(
        col("id").alias("page_id"), lit("u").alias("url"), html
    )
    write_archives(pages_df, str(tmp_path))
    unsplit_rows, n_archives = read_rows_and_task_count(spark, tmp_path)
    split_rows, n_tasks = read_rows_and_task_count(
        spark, tmp_path, split_bytes=split_bytes
    )
    assert (
        split_rows == unsplit_rows
        and [error for *_, error in unsplit_rows] == [None] * 300
    )
    assert n_tasks > n_archives


@pytest.mark.parametrize("split_bytes", [1, 700, 20_000])
def test_splits_ignore_nested_frames_and_report_corruption_once(
    spark, tmp_path, split_bytes
):
    # Synthetic archive with zstd frames nested in its payloads, a flipped bit and a truncated end.
    rng = random.Random(1)
    payloads = [
        rng.randbytes(2_000) + make_zstd_frame(-1, rng.randbytes(200))
        for _ in range(30)
    ]
    frames = [
        bytearray(make_zstd_frame(*indexed_payload))
        for indexed_payload in enumerate(payloads)
    ]
    frames[11][-1] ^= 1
    content = b"".join(frames)[:-9]
    assert content.count(zstandard.FRAME_HEADER) > len(frames)
    (tmp_path / "nested.warc.zst").write_bytes(content)

    rows, n_tasks = read_rows_and_task_count(spark, tmp_path, split_bytes=split_bytes)
    assert n_tasks > 1 and rows == read_rows_and_task_count(spark, tmp_path)[0]
    assert [payload for _, payload, _ in rows] == [
        *payloads[:11],
        None,
        *payloads[12:-1],
        None,
    ]
