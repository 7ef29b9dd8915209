"""Distributed sample sort for integer tuples stored in blocks.

One Spark row per suffix would take about 100 times the size of the text. Instead, each row holds a
*matrix* with one column per tuple. Each block range-partitions its tuples by sampled splitters,
Spark shuffles the chunks by bucket, and each bucket's results are returned to the source blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

MAX_BUCKETS = 1 << 17
BLOCK_SCHEMA = "block long, size long, data binary"
_BUCKET_SCHEMA = "block long, bucket long, data binary"
_SAMPLES_PER_BUCKET = 16


def pack(matrix: np.ndarray) -> bytes:
    """Compress an int64 matrix by byte plane, omitting high-order planes that are all zero."""
    matrix = np.ascontiguousarray(matrix, "<i8")
    widths = [
        -(-int(row.view("<u8").max(initial=0)).bit_length() // 8) for row in matrix
    ]
    planes = [
        row.view(np.uint8).reshape(-1, 8).T[:n].tobytes()
        for row, n in zip(matrix, widths)
    ]
    header = np.array([*matrix.shape, *widths], "<u4").tobytes()
    return zstandard.compress(b"".join([header, *planes]), 1)


def unpack(data: bytes) -> np.ndarray:
    """Deserialize a matrix compressed by ``pack``."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    n_rows, n_columns = raw[:8].view("<u4").tolist()
    offset = 8 + 4 * n_rows
    matrix = np.zeros((n_rows, n_columns), "<i8")
    for row, width in zip(matrix, raw[8:offset].view("<u4").tolist()):
        for plane in range(width):
            row.view(np.uint8)[plane::8] = raw[offset : offset + n_columns]
            offset += n_columns
    return matrix


def block_row(block_id: int, matrix: np.ndarray) -> dict[str, list]:
    """Serialize a block's matrix as a single ``BLOCK_SCHEMA`` row."""
    return {"block": [block_id], "size": [matrix.shape[1]], "data": [pack(matrix)]}


def sort_keys(*fields: np.ndarray) -> np.ndarray:
    """Encode each tuple of non-negative fields as one order-preserving integer key."""
    keys = np.zeros(len(fields[0]), np.int64)
    key_range = 1
    for field in fields if len(keys) else ():
        field = field - field.min()
        field_range = int(field.max()) + 1
        if key_range * field_range >= 1 << 62:
            distinct, keys = np.unique(keys, return_inverse=True)
            key_range = len(distinct)
        if key_range * field_range >= 1 << 62:
            distinct, field = np.unique(field, return_inverse=True)
            field_range = len(distinct)
        keys = keys * field_range + field
        key_range = key_range * field_range
    return keys


def count_splitters_at_most(splitters: np.ndarray, tuples: np.ndarray) -> np.ndarray:
    """Count the splitters less than or equal to each tuple. Splitters need not be sorted."""
    splitters = splitters[:, np.lexsort(splitters[::-1])]
    counts = splitters[0].searchsorted(tuples[0], "right")

    def to_byte_strings(matrix: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(matrix.T, ">u8").view(f"S{8 * len(matrix)}").ravel()

    # The first field resolves most tuples; only ties need the slower full comparison.
    tied = np.flatnonzero(np.append(-1, splitters[0])[counts] == tuples[0])
    counts[tied] = to_byte_strings(splitters).searchsorted(
        to_byte_strings(tuples.take(tied, axis=1)), "right"
    )
    return counts


def sample_splitters(
    blocks_df: DataFrame,
    get_tuples: Callable[[dict], np.ndarray],
    get_sort_keys: Callable[[np.ndarray], np.ndarray],
    n_tuples: int,
    bucket_size: int,
) -> np.ndarray | None:
    """Sample sorted splitters that partition ``n_tuples`` tuples into evenly sized buckets.

    Return None if one bucket is enough. At most about ``MAX_BUCKETS * _SAMPLES_PER_BUCKET`` tuples
    are collected to the driver.
    """
    n_buckets = min(-(-n_tuples // bucket_size), MAX_BUCKETS)
    if n_buckets <= 1:
        return None
    fraction = min(n_buckets * _SAMPLES_PER_BUCKET / n_tuples, 1)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            tuples = get_tuples(row)
            rng = np.random.default_rng(row["block"])
            indices = rng.choice(
                tuples.shape[1], rng.binomial(tuples.shape[1], fraction), False
            )
            if len(indices):
                yield pa.record_batch({"data": [pack(tuples[:, indices])]})

    if not (
        sampled_rows := blocks_df.mapInArrow(sample_partition, "data binary").collect()
    ):
        return None
    sample = np.hstack([unpack(row.data) for row in sampled_rows])
    order = np.argsort(get_sort_keys(sample))
    return sample[:, order[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]]


def scatter_gather(
    blocks_df: DataFrame,
    partition_fn: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    bucket_fn: Callable[[int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Shuffle tuples into buckets and return each bucket's results as (block, bucket, data) rows.

    ``partition_fn`` returns a block's tuples and their bucket IDs. ``bucket_fn`` takes a bucket ID
    and all tuples in that bucket, and returns a matrix with one column per tuple.
    """

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            tuples, bucket_ids = partition_fn(row)
            counts = np.bincount(bucket_ids)
            if len(nonempty := np.flatnonzero(counts)):
                order = np.argsort(
                    bucket_ids.astype(np.min_scalar_type(nonempty[-1])), kind="stable"
                )
                chunks = np.split(
                    tuples.take(order, axis=1), counts[nonempty].cumsum()[:-1], axis=1
                )
                block_ids = np.full(len(nonempty), row["block"])
                yield pa.record_batch(
                    {
                        "block": block_ids,
                        "bucket": nonempty,
                        "data": list(map(pack, chunks)),
                    }
                )

    def process_bucket(bucket: pa.Table) -> pa.Table:
        # Sort by block so that results are deterministic across task retries.
        bucket = bucket.sort_by("block")
        chunks = [unpack(data.as_py()) for data in bucket["data"]]
        results = bucket_fn(bucket["bucket"][0].as_py(), np.hstack(chunks))
        parts = np.split(
            results, np.cumsum([chunk.shape[1] for chunk in chunks])[:-1], axis=1
        )
        return bucket.drop_columns("data").append_column(
            "data", [list(map(pack, parts))]
        )

    return (
        blocks_df.mapInArrow(scatter, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(process_bucket, _BUCKET_SCHEMA)
    )


def concat_bucket_results(results: pa.Table) -> np.ndarray:
    """Concatenate one block's result matrices horizontally, in bucket order."""
    return np.hstack(
        [unpack(data.as_py()) for data in results.sort_by("bucket")["data"]]
    )


def total_size(blocks_df: DataFrame) -> int:
    """Return the sum of all block sizes."""
    return blocks_df.agg(zeroifnull(F.sum("size"))).first()[0]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because they can be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
