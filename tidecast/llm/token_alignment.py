"""Align two tokenizers over a corpus to transfer labels or logits between them.

A text is split into *groups* at the byte offsets where tokenizers A and B share a token boundary.
Every A token in a group has a *link* to every B token in that group. The *count* of a token id pair
is its document frequency: the number of documents in which the pair is linked.

1. A first pass aligns the documents and collects each batch's distinct pairs.
2. Pairs are sharded by A's token id, and a minimal perfect hash is built for each shard.
3. Counts are accumulated in dense vectors indexed by that hash and merged by tree aggregation.
4. A second pass realigns the documents and looks up their pairs, verifying each key.

Texts and tokens are not shuffled. The number of pairs per A id is bounded by B's vocabulary size,
so frequent tokens cannot skew a shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tidecast.llm.batches import split_batches_by_bytes, sizes_to_offsets
from tidecast.llm.hashing import mix64
from tidecast.llm.perfect_hash import PerfectHash
from tidecast.llm.rows import left_join_lookup, content_key
from tidecast.llm.scratch import ScratchSpace
from tidecast.llm.token_groups import (
    ID_BITS,
    ID_MASK,
    AlignedBatch,
    Aligner,
    TokenizerPair,
)
from tidecast.operators.skew import salted_join

PAIRS_PER_SHARD = 1 << 16
FAN_IN = 16
# Each pair takes about 17 bytes: its key, count, flag and share of the perfect hash.
MAX_BROADCAST_PAIRS = 4_000_000

_BATCH_BYTES = 2 << 20
_LOOKUP_COLUMNS = ["n_best", "count_sum"]
_OUTPUT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", *_LOOKUP_COLUMNS, "groups"]
_HASH_FIELDS = "shard long, bits array<long>, widths array<long>, keys array<long>"
_VECTOR_FIELDS = "shard long, node long, counts array<long>"


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of the ``n_pairs`` linked token id pairs in a corpus.

    Each row of ``shards`` holds a perfect hash, plus ``counts`` and ``is_best`` indexed by slot.
    """

    tokenizers: Broadcast
    shards: DataFrame
    n_shards: int
    n_pairs: int

    def table(self) -> DataFrame:
        """Return one row per pair with ``a_id``, ``b_id``, ``n_documents`` and ``is_best``.

        ``is_best`` is true if no pair with the same ``a_id`` has a higher count.
        """
        slots = inline(arrays_zip("keys", "counts", "is_best"))
        return self.shards.select(slots).select(
            shiftright("keys", ID_BITS).alias("a_id"),
            col("keys").bitwiseAND(ID_MASK).alias("b_id"),
            col("counts").alias("n_documents"),
            "is_best",
        )


def count_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    *,
    pairs_per_shard: int = PAIRS_PER_SHARD,
    fan_in: int = FAN_IN,
) -> LinkCounts:
    """Compute the document frequency of each linked token id pair over the full ``text``.

    Duplicate rows are counted separately. Texts without tokens contribute nothing, and empty input
    produces no pairs. Each task sums at most ``fan_in`` vectors of about ``pairs_per_shard`` counts.
    """
    if fan_in < 2:
        raise ValueError("a tree of sums needs a fan-in of at least 2")
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(astuple(tokenizers))
    with ScratchSpace(docs.sparkSession, "link-counts") as scratch:
        partial_counts = scratch.store(_partial_counts(docs, broadcast_tokenizers))
        distinct_pairs = scratch.store(
            partial_counts.groupBy("pair").agg(F.max("task").alias("task"))
        )
        n_pairs, max_task_id = distinct_pairs.agg(
            count("*"), zeroifnull(F.max("task"))
        ).first()
        n_shards = n_pairs // pairs_per_shard + 1
        hashes = scratch.store(_build_perfect_hashes(distinct_pairs, n_shards))

        n_nodes = max_task_id // fan_in + 1
        vectors = _build_count_vectors(partial_counts, hashes, n_shards, n_nodes)
        while n_nodes > 1:
            n_nodes = -(-n_nodes // fan_in)
            parents = vectors.withColumn("node", col("node") % n_nodes).groupBy(
                "shard", "node"
            )
            vectors = parents.applyInArrow(_add_vectors, _VECTOR_FIELDS)
        shard_counts = hashes.join(vectors.drop("node").hint("merge"), "shard")
        schema = f"{_HASH_FIELDS}, counts array<long>, is_best array<boolean>"
        shards = scratch.keep(
            shard_counts.groupBy("shard").applyInArrow(_mark_best, schema)
        )
    return LinkCounts(broadcast_tokenizers, shards, n_shards, n_pairs)


def align_tokens(
    docs: DataFrame,
    counts: LinkCounts,
    *,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Align each ``text`` in full, with a leading space added and no special tokens.

    Adds ``groups``, both tokenizers' ids formatted as ``a1,a2|b1;a3|b2,b3``; the sizes ``n_a``,
    ``n_b``, ``n_groups`` and ``n_links``; ``count_sum``, the sum of pair counts over all links; and
    ``n_best``, the number of links with the highest count for their A id, including ties. A pair
    missing from ``counts`` has count 0 and is never best.

    Texts that are null, empty or fail to round-trip through either tokenizer get zeros and empty
    ``groups``. Duplicate rows get identical results, and only ``text`` is read. If ``counts`` has
    more than ``max_broadcast_pairs`` pairs, it is joined to the links instead of being broadcast.
    """
    if counts.n_pairs <= max_broadcast_pairs:
        shard_table = counts.shards.toArrow()
        shards = {
            shard.as_py(): _get_shard_arrays(shard_table, i)
            for i, shard in enumerate(shard_table["shard"])
        }
        return _align(docs, counts, shards)
    aligned = _align(docs, counts, {})
    with ScratchSpace(docs.sparkSession, "token-alignment") as scratch:
        texts = docs.select(content_key("text").alias("key"), "text").dropDuplicates(
            ["key"]
        )
        links = scratch.store(_list_links(texts, counts.tokenizers))
        link_stats = (
            salted_join(links, counts.table(), ["a_id", "b_id"], salt_by=["key"])
            .groupBy("key")
            .agg(
                F.sum(when(col("is_best"), col("n"))).alias("n_best"),
                F.sum(col("n") * col("n_documents")).alias("count_sum"),
            )
        )
        joined = left_join_lookup(
            aligned, content_key("text"), scratch.keep(link_stats)
        )
    return joined.withColumns({name: zeroifnull(name) for name in _LOOKUP_COLUMNS})


def _align_batches(
    batches: Iterator[pa.RecordBatch], tokenizers: Broadcast
) -> Iterator[tuple[pa.RecordBatch, AlignedBatch]]:
    aligner = None
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        aligner = aligner or Aligner(TokenizerPair(*tokenizers.value))
        yield batch, aligner.align(batch["text"])


def _partial_counts(docs: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """Return the document frequency ``n`` of each ``pair`` within each partition (``task``)."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = pa.schema({"pair": pa.int64(), "n": pa.int64()}).empty_table()
        for _, aligned in _align_batches(batches, tokenizers):
            batch_counts = pa.table(
                [aligned.pairs, aligned.holders()], schema=totals.schema
            )
            grouped = pa.concat_tables([totals, batch_counts]).group_by(
                "pair", use_threads=False
            )
            totals = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        yield from totals.filter(pc.greater(totals["n"], 0)).to_batches()

    pair_counts = docs.select("text").mapInArrow(count_pairs, "pair long, n long")
    return pair_counts.withColumn("task", spark_partition_id().cast("long"))


def _group_by_shard(
    pairs: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices of its pairs."""
    shard_ids = _get_shard_ids(pairs, n_shards)
    distinct_ids, sizes = np.unique(shard_ids, return_counts=True)
    return zip(
        distinct_ids.tolist(),
        np.split(shard_ids.argsort(), sizes_to_offsets(sizes)[1:-1]),
    )


def _get_shard_ids(pairs: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64((pairs >> ID_BITS).view(np.uint64)) % np.uint64(n_shards)).astype(
        np.int64
    )


def _with_shard(df: DataFrame, n_shards: int) -> DataFrame:
    @arrow_udf("long")
    def shard_id_udf(pairs: pa.Array) -> pa.Array:
        return pa.array(_get_shard_ids(pairs.to_numpy(), n_shards))

    return df.withColumn("shard", shard_id_udf("pair"))


def _single_row_table(**fields: int | np.ndarray) -> pa.Table:
    return pa.table({name: [value] for name, value in fields.items()})


def _get_shard_arrays(shards: pa.Table, row_index: int = 0) -> dict[str, np.ndarray]:
    list_columns = [
        field.name for field in shards.schema if pa.types.is_list(field.type)
    ]
    return {
        name: shards[name][row_index].values.to_numpy(zero_copy_only=False)
        for name in list_columns
    }


def _load_perfect_hash(shard: Mapping[str, np.ndarray]) -> PerfectHash:
    return PerfectHash(*(shard[name] for name in PerfectHash._fields))


def _build_perfect_hashes(distinct_pairs: DataFrame, n_shards: int) -> DataFrame:
    def build_shard_hash(pairs):
        perfect_hash = PerfectHash.of(pairs["pair"].to_numpy())
        return _single_row_table(
            shard=pairs["shard"][0].as_py(), **perfect_hash._asdict()
        )

    sharded = _with_shard(distinct_pairs.select("pair"), n_shards)
    return sharded.groupBy("shard").applyInArrow(build_shard_hash, _HASH_FIELDS)


def _build_count_vectors(
    partial_counts: DataFrame, hashes: DataFrame, n_shards: int, n_nodes: int
) -> DataFrame:
    """Build the aggregation tree's leaves: one dense count vector per ``shard`` and ``node``."""

    def build_vector(pair_counts, shard):
        perfect_hash = _load_perfect_hash(_get_shard_arrays(shard))
        slots = perfect_hash.slots(pair_counts["pair"].to_numpy())
        if (slots < 0).any():
            raise LookupError("a counted pair is missing from its perfect hash")
        counts = np.zeros(len(perfect_hash.keys), np.int64)
        np.add.at(counts, slots, pair_counts["n"].to_numpy())
        return shard.select(["shard", "node"]).append_column(
            "counts", pa.array([counts])
        )

    sharded = _with_shard(partial_counts, n_shards).withColumn(
        "node", col("task") % n_nodes
    )
    nodes = explode(sequence(lit(0).cast("long"), lit(n_nodes - 1)))
    replicated_hashes = hashes.withColumn("node", nodes).groupBy("shard", "node")
    return (
        sharded.groupBy("shard", "node")
        .cogroup(replicated_hashes)
        .applyInArrow(build_vector, _VECTOR_FIELDS)
    )


def _add_vectors(children):
    total = sum(vector.values.to_numpy() for vector in children["counts"])
    return children.select(["shard", "node"])[:1].append_column(
        "counts", pa.array([total])
    )


def _mark_best(shard):
    arrays = _get_shard_arrays(shard)
    a_ids, a_indices = np.unique(arrays["keys"] >> ID_BITS, return_inverse=True)
    max_counts = np.zeros_like(a_ids)
    np.maximum.at(max_counts, a_indices, arrays["counts"])
    return shard.append_column(
        "is_best", pa.array([arrays["counts"] == max_counts[a_indices]])
    )


def _look_up_pairs(
    pairs: np.ndarray, shards: Mapping[int, dict], n_shards: int
) -> np.ndarray:
    """Return a two-row array of each pair's ``is_best`` flag and count, or zeros if not found."""
    result = np.zeros((2, len(pairs)), np.int64)
    for shard_id, indices in _group_by_shard(pairs, n_shards):
        if shard := shards.get(shard_id):
            slots = _load_perfect_hash(shard).slots(pairs[indices])
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            result[:, indices] = shard["is_best"][slots], shard["counts"][slots]
    return result


def _align(
    docs: DataFrame, counts: LinkCounts, shards: Mapping[int, dict]
) -> DataFrame:
    tokenizers = counts.tokenizers
    n_shards = counts.n_shards
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, aligned in _align_batches(batches, tokenizers):
            pair_stats = _look_up_pairs(aligned.pairs, broadcast_shards.value, n_shards)
            new_columns = [
                *aligned.sizes(),
                *map(aligned.sum_over_links, pair_stats),
                aligned.groups(),
            ]
            yield pa.record_batch(
                batch.columns + new_columns, batch.schema.names + _OUTPUT_COLUMNS
            )

    passthrough = docs.drop(*_OUTPUT_COLUMNS)
    # Use positional aliases so any column can pass through, including names that contain a dot.
    aliased = passthrough.toDF(
        *(c if c == "text" else f"c{i}" for i, c in enumerate(passthrough.columns))
    )
    new_fields = StructType.fromDDL(" long, ".join(_OUTPUT_COLUMNS) + " string")
    aligned = aliased.mapInArrow(
        align_partition, StructType([*aliased.schema, *new_fields])
    )
    return aligned.toDF(*passthrough.columns, *_OUTPUT_COLUMNS)


def _list_links(texts: DataFrame, tokenizers: Broadcast) -> DataFrame:
    def list_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, aligned in _align_batches(batches, tokenizers):
            text_indices, pairs, n_links = aligned.links()
            columns = [
                batch["key"].take(text_indices),
                pairs >> ID_BITS,
                pairs & ID_MASK,
                n_links,
            ]
            yield pa.record_batch(columns, ["key", "a_id", "b_id", "n"])

    return texts.mapInArrow(list_links, "key binary, a_id long, b_id long, n long")
