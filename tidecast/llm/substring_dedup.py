"""Exact substring deduplication using a suffix array (Lee et al., 2022).

Sorting every suffix in the corpus would take dozens of shuffles, so only suffixes that could match
are sorted together. Each window of the minimum length has an *anchor*, a half-length substring
selected by winnowing (Schleimer et al., 2003). Equal windows have equal anchors, so a window whose
anchor occurs once in the corpus is unique. The remaining windows are merged into candidate
*passages*, and passages that share anchors form connected components (the ``family`` column). Each
component's suffixes are sorted with the difference-cover algorithm, and adjacent suffixes are
compared to find duplicates. A component that fits in a block is sorted in one task; larger ones are
sorted together across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidecast.llm.block_sort import BLOCK_SCHEMA, block_row, iter_rows, unpack
from tidecast.llm.hashing import mix64
from tidecast.llm.links import find_component_roots
from tidecast.llm.rows import left_join_lookup, content_key, with_struct_fields
from tidecast.llm.scratch import ScratchSpace
from tidecast.llm.suffix_array import SuffixSorter, repeated_within_blocks

# Longer runs of windows are split into chunks, which bounds memory use without dropping any window.
_MAX_WINDOWS = 1 << 14
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 400, block_size: int = 400_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``spans``, the maximal removed ranges as UTF-8 byte offsets (``start``, exclusive ``end``),
    and ``kept``, the remaining bytes. A span boundary may fall inside a multi-byte character. All
    occurrences are removed, within or across documents, including overlapping ones. A match never
    crosses a document boundary.

    Null text is treated as empty. Each row is a separate document regardless of its id, so
    duplicate rows match each other. ``block_size`` is the number of suffixes a task sorts at once.
    """
    if min(min_bytes, block_size) < 1:
        raise ValueError("min_bytes and block_size must be at least 1")
    key = content_key("doc_id", "text")
    data = coalesce("text", lit("")).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"))
    with ScratchSpace(docs.sparkSession, "substring-dedup") as scratch:
        passages = scratch.store(_find_candidate_passages(texts, min_bytes, scratch))
        repeated_spans = _find_repeated_spans(passages, min_bytes, block_size, scratch)
        span = struct(
            *((col("offset") + col(name)).alias(name) for name in _SPAN_TYPE.names)
        )
        spans = scratch.keep(
            passages.select("key", "offset", "digest")
            .join(repeated_spans, "digest")
            .groupBy("key")
            .agg(collect_set(span).alias("spans"))
        )

    @arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents, span_lists)
        return pa.array(
            [
                _remove_spans(c.as_py(), s.values) if s.is_valid else None
                for c, s in rows
            ],
            _REMOVAL_RESULT_TYPE,
        )

    affected_data = when(col("spans").isNotNull(), data)
    result = with_struct_fields(
        left_join_lookup(docs, key, spans),
        remove_spans_udf(affected_data, "spans"),
        _REMOVAL_RESULT_TYPE.names,
    )
    return result.withColumns(
        {"spans": coalesce("spans", array()), "kept": coalesce("kept", data)}
    )


def find_anchor_runs(data: bytes, length: int) -> Iterator[np.ndarray]:
    """Group consecutive windows by anchor, yielding arrays with rows anchor, start, end and count.

    The count is the number of distinct positions at which the run's anchor was selected.
    """
    anchor_bytes = -(-length // 2)
    n_candidates = length - anchor_bytes + 1
    # Rank candidates by their leading bytes only; just the selected anchors are hashed in full.
    prefix_dtype = np.dtype("<u8" if anchor_bytes >= 8 else "u1")
    prefixes = np.ndarray(
        max(len(data) - anchor_bytes + 1, 0), prefix_dtype, data, strides=1
    )
    for offset in range(0, len(data) - length + 1, _MAX_WINDOWS):
        chunk = prefixes[offset : offset + _MAX_WINDOWS + n_candidates - 1].astype(
            np.uint64
        )
        minima = (mix64(chunk).view(np.int64) << 32) | np.arange(len(chunk))
        width = 1
        while step := min(width, n_candidates - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        change_points = _find_run_boundaries(minima)
        positions = (offset + (minima[change_points[:-1]] & 0xFFFFFFFF)).tolist()
        anchors = np.array(
            [
                xxhash.xxh3_64_intdigest(data[pos : pos + anchor_bytes]) >> 1
                for pos in positions
            ]
        )
        runs = _find_run_boundaries(anchors)
        bounds = offset + change_points[runs]
        yield np.array(
            [anchors[runs[:-1]], bounds[:-1], bounds[1:], runs[1:] - runs[:-1]]
        )


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate([[True], values[1:] != values[:-1], [True]]).nonzero()[0]


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans."""
    starts, ends = (np.sort(spans.field(name).to_numpy()) for name in _SPAN_TYPE.names)
    is_boundary = np.concatenate([[True], starts[1:] > ends[:-1], [True]])
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def _find_candidate_passages(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the passages whose windows have an anchor that occurs more than once in the corpus."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_runs = [
                (row_index, runs)
                for row_index, data in enumerate(batch["data"])
                for runs in find_anchor_runs(data.as_py(), length)
            ]
            if indexed_runs:
                row_indices, runs = zip(*indexed_runs)
                keys = batch["key"].take(
                    np.repeat(row_indices, [chunk.shape[1] for chunk in runs])
                )
                yield pa.record_batch(
                    [keys, *np.hstack(runs)], ["key", "anchor", "start", "end", "n"]
                )

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, *passage)
                for key, data, runs in zip(
                    batch["key"].to_pylist(), batch["data"], batch["runs"]
                )
                for passage in _merge_runs(data.as_py(), runs.values, length)
            ]
            yield pa.record_batch(
                list(zip(*rows)), ["key", "offset", "digest", "data", "anchors"]
            )

    runs = scratch.store(
        texts.mapInArrow(
            find_anchors, "key binary, anchor long, start long, end long, n long"
        )
    )
    anchor_counts = runs.groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated_anchors = scratch.store(anchor_counts.filter(col("n") > 1).drop("n"))
    candidate_runs = scratch.store(
        runs.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(sort_array(collect_set(struct("start", "end", "anchor"))).alias("runs")),
        runs,
    )
    schema = "key binary, offset long, digest binary, data binary, anchors array<long>"
    return texts.join(candidate_runs, "key").mapInArrow(extract_passages, schema)


def _merge_runs(data: bytes, runs: pa.StructArray, length: int) -> Iterator[tuple]:
    """Merge consecutive runs into passages, yielding (offset, digest, bytes, anchors) for each."""
    starts, ends, anchors = (field.to_numpy() for field in runs.flatten())
    is_boundary = (starts[1:] > ends[:-1]) | (starts[1:] % _MAX_WINDOWS == 0)
    for lo, hi in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(starts)]):
        passage = data[starts[lo] : ends[hi - 1] + length - 1]
        yield starts[lo], xxhash.xxh3_128_digest(passage), passage, anchors[lo:hi]


def _find_repeated_spans(
    passages: DataFrame, length: int, block_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``start`` and ``end`` of each repeated span, keyed by passage ``digest``."""
    min_anchor = array_min("anchors").alias("node")
    roots = find_component_roots(
        passages.select(min_anchor, explode("anchors")), scratch
    )
    distinct_passages = scratch.store(
        passages.join(roots, min_anchor == roots.node, "left")
        .groupBy("digest", coalesce("root", min_anchor).alias("family"))
        .agg(first("data").alias("data"), (count("*") > 1).alias("is_repeated"))
    )
    component_sizes = distinct_passages.groupBy("family").agg(
        F.sum(F.length("data")).alias("size")
    )
    large_components = scratch.store(
        component_sizes.filter(col("size") > block_size).drop("size")
    )

    def find_spans(
        df: DataFrame, find_repeats: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        blocks = scratch.store(_build_blocks(df, length, block_size))
        repeated_positions = find_repeats(
            blocks.select("block", "size", "data"), length
        )
        return scratch.store(
            _positions_to_spans(blocks, repeated_positions, length), blocks
        )

    local_spans = find_spans(
        distinct_passages.join(large_components, "family", "anti"),
        repeated_within_blocks,
    )
    if large_components.isEmpty():
        return local_spans
    rekeyed_passages = distinct_passages.join(
        large_components, "family", "semi"
    ).withColumn("family", xxhash64("digest"))
    return local_spans.union(
        find_spans(
            rekeyed_passages, SuffixSorter(scratch, block_size).repeated_positions
        )
    )


def _build_blocks(passages: DataFrame, length: int, block_size: int) -> DataFrame:
    """Pack whole ``family`` groups into blocks, marking the windows that fit within a passage."""

    def build_block(rows: list[dict]) -> pa.RecordBatch:
        sizes = np.array([len(row["data"]) for row in rows])
        symbols = np.frombuffer(b"".join(row["data"] for row in rows), np.uint8)
        marks = np.arange(len(symbols)) + length <= np.repeat(sizes.cumsum(), sizes)
        metadata = {
            name: [[row[name] for row in rows]] for name in ("digest", "is_repeated")
        }
        return pa.record_batch(
            {**block_row(0, np.stack([symbols, marks])), **metadata, "sizes": [sizes]}
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for _, group_rows in groupby(iter_rows(batches), key=itemgetter("family")):
            group_rows = list(group_rows)
            rows += group_rows
            size += sum(len(row["data"]) for row in group_rows)
            if size >= block_size:
                yield build_block(rows)
                rows, size = [], 0
        if rows:
            yield build_block(rows)

    schema = f"{BLOCK_SCHEMA}, digest array<binary>, is_repeated array<boolean>, sizes array<long>"
    partitioned = passages.repartition("family").sortWithinPartitions("family")
    return partitioned.mapInArrow(pack_partition, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _positions_to_spans(
    blocks: DataFrame, repeated_positions: DataFrame, length: int
) -> DataFrame:
    """Convert repeated positions to byte spans. A duplicated passage gets a full-length span."""

    def convert_to_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            positions = unpack(row["data"])[0]
            sizes = np.array(row["sizes"])
            digests = pa.array(row["digest"])
            duplicates = np.flatnonzero(row["is_repeated"])
            yield pa.record_batch(
                [digests.take(duplicates), 0 * duplicates, sizes[duplicates]],
                column_names,
            )
            if len(positions):
                runs = _find_run_boundaries(positions - np.arange(len(positions)))
                passage_indices = sizes.cumsum().searchsorted(positions, "right")
                runs = np.union1d(runs, _find_run_boundaries(passage_indices))
                relative_offsets = positions - (sizes.cumsum() - sizes)[passage_indices]
                spans = (
                    relative_offsets[runs[:-1]],
                    relative_offsets[runs[1:] - 1] + length,
                )
                yield pa.record_batch(
                    [digests.take(passage_indices[runs[:-1]]), *spans], column_names
                )

    column_names = ["digest", *_SPAN_TYPE.names]
    metadata = blocks.select("block", "digest", "is_repeated", "sizes")
    return metadata.join(repeated_positions, "block").mapInArrow(
        convert_to_spans, "digest binary, start long, end long"
    )


def _remove_spans(data: bytes, spans_to_remove: pa.StructArray) -> dict:
    spans = _merge_spans(spans_to_remove)
    bounds = [0, *(bound for span in spans for bound in span), len(data)]
    return {
        "spans": spans,
        "kept": b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
    }
