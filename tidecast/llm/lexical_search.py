"""Ranked search by pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates 2007).

Each term is assigned to one stage, with rare terms first. Queries are batched into bundles that pass
through the stages in order. Each stage cogroups a bundle with the postings for that stage's terms and
adds their contributions to the bundle's sparse score accumulators. The last stage selects the top k.

Postings and accumulators are also partitioned by document block, so a task scores one bundle against
one block, even for a term that occurs in every document. An accumulator is pruned only when the
remaining terms cannot raise it into its block's top k, so the result is exact.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ln,
    log,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tidecast.llm.batches import (
    split_batches_by_bytes,
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    concat_ranges,
)
from tidecast.llm.rows import left_join_lookup, content_key
from tidecast.llm.scratch import ScratchSpace
from tidecast.operators.skew import salted_join, top_k_per_key
from tidecast.session import spread

_TILE = ["bundle", "block"]
# Sentinel term whose posting list holds every document in a block, with its length and id.
_ALL_DOCS_TERM = b""
# Upper bound on a term's score contribution, as a multiple of its weight.
_MAX_IMPACT = 1_000_000
# Document frequency ratio between the term bands of consecutive stages.
_STAGE_RATIO = 8.0
_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class BM25Config:
    """Fixed-point BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths.

    Given ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has
    weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. A document of ``n`` terms has length norm
    ``m = 100 - b + b n N div L``, and a term with frequency ``tf`` contributes its weight times
    ``10^9 tf div (1000 tf + k1 m)``. Integer arithmetic makes scores independent of stage order.
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100"
            )


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect the result.

    Only the query terms are indexed if they fit in ``max_broadcast_bytes``; otherwise all terms are.
    """

    n_stages: int = 3
    bundle_size: int = 256
    block_size: int = 8192
    max_broadcast_bytes: int = 8 << 20


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: BM25Config = BM25Config(),
    partitioning: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Add ``hits`` to each query: the ``rank``, ``doc_id`` and ``score`` of its top ``k`` documents.

    The full ``text`` is tokenized into runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased. Repeated query terms count once per occurrence. Hits have a positive score, and
    ties are broken by ascending ``doc_id``, nulls last. Texts that are null or have no terms are
    excluded from the corpus statistics, and such queries return no hits. Each row of ``docs`` is a
    separate document, even if duplicated. Identical queries are evaluated only once.
    """
    with ScratchSpace(docs.sparkSession, "lexical-search") as scratch:
        query_terms = scratch.store(_query_terms(queries))
        postings = scratch.store(
            _build_postings(
                docs,
                _collect_terms_to_index(query_terms, partitioning),
                partitioning.block_size,
            )
        )
        doc_freqs = scratch.store(postings.groupBy("term").agg(F.sum("df").alias("df")))
        block_docs = scratch.store(postings.where(col("term") == lit(_ALL_DOCS_TERM)))
        n_terms = aggregate("counts", lit(0).cast("long"), lambda acc, n: acc + n)
        n_docs, n_terms = (
            n or 1 for n in block_docs.agg(F.sum("df"), F.sum(n_terms)).first()
        )
        n_bundles = (
            query_terms.select("query").distinct().count() // partitioning.bundle_size
            + 1
        )

        routes = scratch.store(
            _route_query_terms(
                query_terms, doc_freqs, n_docs, n_bundles, partitioning.n_stages
            )
        )
        bundle_ids = explode(sequence(lit(0), lit(n_bundles - 1)))
        tiles = block_docs.withColumn("bundle", bundle_ids)
        accumulators = _init_accumulators(routes, tiles)
        for stage_index in range(partitioning.n_stages):
            stage_terms = (
                routes.where(col("stage") == stage_index)
                .select("term", "bundle")
                .distinct()
            )
            stage_postings = postings.join(stage_terms, "term").unionByName(tiles)
            stage = _ScoringStage(stage_index, k, scoring, n_docs, n_terms)
            accumulators = stage.run(
                accumulators,
                stage_postings,
                is_last=stage_index == partitioning.n_stages - 1,
            )

        top_hits = top_k_per_key(
            accumulators, ["query"], [desc("score"), asc_nulls_last("doc_id")], k
        )
        sorted_hits = sort_array(collect_list(struct("rank", "doc_id", "score")))
        hits = scratch.keep(top_hits.groupBy("query").agg(sorted_hits.alias("hits")))
    results = left_join_lookup(queries, content_key("text"), hits, "query")
    return results.withColumn("hits", coalesce("hits", array()))


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning all terms in order and the term count of each text."""
    translation_table = np.where(np.arange(256) < 0x80, 0, np.arange(256)).astype(
        np.uint8
    )
    for char in string.ascii_letters + string.digits:
        translation_table[ord(char)] = ord(char.lower())
    data, offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_term = np.append(data != 0, False)
    is_continuation = in_term & np.roll(in_term, 1)
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_term & ~is_continuation)
    sizes = np.flatnonzero(in_term[:-1] & ~is_continuation[1:]) + 1 - starts
    return from_byte_buffer(data[in_term[:-1]], sizes_to_offsets(sizes)), np.diff(
        starts.searchsorted(offsets)
    )


def _query_terms(queries: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``term`` in each distinct ``query``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BLOCK_BYTES):
            terms, lengths = _split_terms(batch["text"])
            query_keys = batch["query"].take(np.repeat(np.arange(len(batch)), lengths))
            yield pa.record_batch(
                [query_keys, terms.cast(pa.binary())], ["query", "term"]
            )

    distinct_queries = queries.select(
        content_key("text").alias("query"), "text"
    ).dropDuplicates(["query"])
    return (
        distinct_queries.mapInArrow(tokenize, "query binary, term binary")
        .groupBy("query", "term")
        .count()
    )


def _collect_terms_to_index(
    query_terms: DataFrame, partitioning: PartitionConfig
) -> pa.Array | None:
    terms = query_terms.select("term").distinct()
    n_bytes = terms.agg(F.sum(octet_length("term") + 8)).first()[0] or 0
    if n_bytes > partitioning.max_broadcast_bytes:
        return None
    return terms.toArrow()["term"].combine_chunks().cast(pa.large_binary())


def _build_postings(
    docs: DataFrame, terms_to_index: pa.Array | None, block_size: int
) -> DataFrame:
    """Build an inverted index per ``block`` without a shuffle: ``slots`` and ``counts`` by ``term``."""
    schema_ddl = "block long, term binary, df long, slots array<int>, counts array<int>"
    schema = StructType.fromDDL(schema_ddl).add(
        "doc_ids", ArrayType(docs.schema["doc_id"].dataType)
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(terms_to_index)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[start : start + block_size]
            for batch in split_batches_by_bytes(batches, "text", _BLOCK_BYTES)
            for start in range(0, len(batch), block_size)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            # Sort by doc_id so that ties can be broken by slot.
            columns = _invert_block(block.sort_by("doc_id"), broadcast_terms.value)
            yield pa.record_batch(
                [np.full(len(columns[0]), block_id), *columns], schema=arrow_schema
            )

    return docs.select("doc_id", "text").mapInArrow(index_partition, schema)


def _invert_block(block: pa.RecordBatch, terms_to_index: pa.Array | None) -> list:
    terms, doc_lengths = _split_terms(block["text"])
    vocabulary = pc.unique(terms) if terms_to_index is None else terms_to_index
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    all_slots = np.arange(len(block))
    term_slot_keys = (term_ids * len(block) + np.repeat(all_slots, doc_lengths))[
        term_ids >= 0
    ]
    term_slot_keys, term_freqs = np.unique(term_slot_keys, return_counts=True)
    present_term_ids, doc_freqs = np.unique(
        term_slot_keys // len(block), return_counts=True
    )
    offsets = sizes_to_offsets(np.append(len(block), doc_freqs))
    return [
        pa.concat_arrays(
            [
                pa.array([_ALL_DOCS_TERM]),
                vocabulary.take(present_term_ids).cast(pa.binary()),
            ]
        ),
        np.append(np.count_nonzero(doc_lengths), doc_freqs),
        pa.ListArray.from_arrays(
            offsets, np.append(all_slots, term_slot_keys % len(block))
        ),
        pa.ListArray.from_arrays(offsets, np.append(doc_lengths, term_freqs)),
        pa.ListArray.from_arrays(offsets.clip(max=len(block)), block["doc_id"]),
    ]


def _route_query_terms(
    query_terms: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    n_bundles: int,
    n_stages: int,
) -> DataFrame:
    """Assign a ``bundle``, ``stage`` and ``weight`` to each query term that can affect a score."""
    idf = floor(1000 * ln((2 * n_docs + 2) / (2 * col("df") + 1)))
    rarity_band = floor(log(_STAGE_RATIO, n_docs / col("df")))
    return (
        salted_join(query_terms, doc_freqs, ["term"], salt_by=["query"])
        .select(
            pmod(F.hash("query"), n_bundles).alias("bundle"),
            "query",
            "term",
            greatest(n_stages - 1 - rarity_band, lit(0)).alias("stage"),
            (idf * col("count")).alias("weight"),
        )
        .where(col("weight") > 0)
    )


def _init_accumulators(routes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Create one row per query and block, with its ``route`` and empty ``slots`` and ``scores``."""

    def empty_array(element_type: str) -> Column:
        return array().cast(f"array<{element_type}>")

    route = collect_list(struct("term", "stage", "weight")).alias("route")
    queries = routes.groupBy("bundle", "query").agg(route)
    query_blocks = salted_join(
        tiles.select(*_TILE), queries, ["bundle"], salt_by=["block"], rows_per_salt=100
    )
    return query_blocks.withColumns(
        {"slots": empty_array("int"), "scores": empty_array("long")}
    )


@dataclass(frozen=True)
class _ScoringStage:
    """A pipeline stage that scores the terms in one document frequency band."""

    number: int
    k: int
    scoring: BM25Config
    n_docs: int
    n_terms: int

    def run(
        self, accumulators: DataFrame, stage_postings: DataFrame, is_last: bool
    ) -> DataFrame:
        """Score this stage's terms and return the accumulators, or each block's top k if ``is_last``."""
        schema = accumulators.schema
        if is_last:
            doc_id_type = stage_postings.schema["doc_ids"].dataType.elementType
            schema = (
                StructType()
                .add("query", "binary")
                .add("doc_id", doc_id_type)
                .add("score", "long")
            )

        def score_tile(bundle, postings):
            if not bundle.num_rows:
                return pa.table({})
            block_docs = postings.filter(pc.equal(postings["term"], _ALL_DOCS_TERM))
            scores = self._accumulate(
                bundle, postings, block_docs["counts"][0].values.to_numpy()
            )
            if is_last:
                return self._select(bundle, scores, block_docs["doc_ids"][0].values)
            return self._hand_on(bundle, scores)

        def group_by_tile(df: DataFrame) -> GroupedData:
            return spread(df.toDF(*df.columns), *_TILE).groupBy(*_TILE)

        return (
            group_by_tile(accumulators)
            .cogroup(group_by_tile(stage_postings))
            .applyInArrow(score_tile, schema)
        )

    def _accumulate(
        self, bundle: pa.Table, postings: pa.Table, doc_lengths: np.ndarray
    ) -> np.ndarray:
        slots = _flatten_lists(postings["slots"])
        tf = _flatten_lists(postings["counts"]).astype(np.int64)
        k1, b = self.scoring.k1, self.scoring.b
        # Use Python ints because the product can overflow int64 before the division.
        length_norms = (
            100 - b + b * self.n_docs * doc_lengths.astype(object) // self.n_terms
        ).astype(np.int64)
        impacts = (
            1000
            * _MAX_IMPACT
            * tf
            // np.maximum(1000 * tf + k1 * length_norms[slots], 1)
        )
        offsets = sizes_to_offsets(pc.list_value_length(postings["slots"]).to_numpy())

        scores = np.zeros((bundle.num_rows, len(doc_lengths)), np.int64)
        scores[_parent_indices(bundle["slots"]), _flatten_lists(bundle["slots"])] = (
            _flatten_lists(bundle["scores"])
        )
        terms, _, weights = pc.list_flatten(bundle["route"]).flatten()
        posting_indices = pc.index_in(terms, postings["term"]).fill_null(-1).to_numpy()
        matched_indices = np.flatnonzero(posting_indices >= 0)
        query_boundaries = _parent_indices(bundle["route"])[
            matched_indices
        ].searchsorted(np.arange(1, bundle.num_rows))
        weights = weights.to_numpy()
        starts = offsets[posting_indices]
        sizes = np.diff(offsets)[posting_indices]
        for query_scores, term_indices in zip(
            scores, np.split(matched_indices, query_boundaries)
        ):
            entries = concat_ranges(starts[term_indices], sizes[term_indices])
            np.add.at(
                query_scores,
                slots[entries],
                np.repeat(weights[term_indices], sizes[term_indices])
                * impacts[entries],
            )
        return scores

    def _floors(self, scores: np.ndarray) -> np.ndarray:
        """Return each query's current ``k``-th highest score, a lower bound on the final one."""
        return np.partition(np.pad(scores, ((0, 0), (0, self.k))), -self.k)[:, -self.k]

    def _hand_on(self, bundle: pa.Table, scores: np.ndarray) -> pa.Table:
        _, stages, weights = pc.list_flatten(bundle["route"]).flatten()
        max_remaining_score = np.zeros(bundle.num_rows, np.int64)
        is_later_stage = stages.to_numpy() > self.number
        np.add.at(
            max_remaining_score,
            _parent_indices(bundle["route"]),
            weights.to_numpy() * is_later_stage * _MAX_IMPACT,
        )
        is_candidate = (
            scores >= np.maximum(self._floors(scores) - max_remaining_score, 1)[:, None]
        )
        offsets = sizes_to_offsets(is_candidate.sum(axis=1))
        slots = pa.ListArray.from_arrays(
            offsets, is_candidate.nonzero()[1].astype(np.int32)
        )
        return (
            bundle.drop_columns(["slots", "scores"])
            .append_column("slots", slots)
            .append_column(
                "scores", pa.ListArray.from_arrays(offsets, scores[is_candidate])
            )
        )

    def _select(
        self, bundle: pa.Table, scores: np.ndarray, doc_ids: pa.Array
    ) -> pa.Table:
        rows, slots = np.nonzero(scores >= np.maximum(self._floors(scores), 1)[:, None])
        slots = slots[np.lexsort((-scores[rows, slots], rows))]
        is_top_k = np.arange(len(rows)) - rows.searchsorted(rows) < self.k
        rows, slots = rows[is_top_k], slots[is_top_k]
        columns = [bundle["query"].take(rows), doc_ids.take(slots), scores[rows, slots]]
        return pa.table(columns, ["query", "doc_id", "score"])


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_parent_indices(lists).to_numpy()
