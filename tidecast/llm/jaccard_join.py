"""Exact Jaccard similarity join on word shingles, using metric-space Voronoi partitioning.

Documents are partitioned into regions by pivot, and those near a boundary are replicated to the
neighbouring regions based on the triangle inequality. Regions are split recursively: by Spark while
they exceed a task's capacity, then within the task regardless of size (Jacox and Samet, 2008;
Das Sarma et al., 2014). A region of near-duplicates that no pivot can split is compared in tiles.

Unrelated texts are all at distance 1, where pivots cannot separate them, so partitioning a whole
corpus would need one pivot per document. The recursion therefore starts from neighbourhoods: groups
of documents that share one of their rarest shingles. Every similar pair falls in at least one.

As the corpus grows, unrelated documents share even their rarest shingles more often, and each
document is replicated to all of its neighbourhoods. These false candidates are pruned up front with
exact size and positional filters (Xiao et al., 2008) and parity bitmaps (Sandes et al., 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tidecast.llm import voronoi
from tidecast.llm.hashing import rolling_hashes
from tidecast.llm.links import (
    collapse_duplicates,
    compare_in_tiles,
    summarize_links,
    build_tile_report,
)
from tidecast.llm.rows import left_join_lookup, content_key, unique_column_name
from tidecast.llm.scratch import ScratchSpace, broadcast_if_small
from tidecast.llm.words import as_fraction, is_blank
from tidecast.operators.skew import top_k_per_key

_HASH_RANGE = 1 << 63
# Per-document overhead added to the shingle count, which caps the number of documents in a tile.
_ROW_WEIGHT = 512
_NODE_BYTES = 100
# Shingles in at most this many nodes are filtered pairwise; above it, all nodes join the neighbourhood.
_RARE_SHINGLE_THRESHOLD = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Link documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    ``task_shingles`` limits how much a task holds in memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    task_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        as_fraction(self.threshold)
        if min(self.shingle_words, self.task_shingles) < 1:
            raise ValueError("shingle_words and task_shingles must be at least 1")


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (number of other directly linked rows) and ``component_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
    yields one shingle. A null or blank text has no shingles and no links. ``component_id`` is the
    minimum ``doc_id`` in the row's connected component, and is null only if all of those ids are
    null. Duplicate rows are linked to each other like any other identical texts.
    """
    nodes = _cluster_distinct_texts(docs, config).select(
        "key", "n_shingles", "n_links", "component_id"
    )
    has_words = col("n_shingles") > 0
    return left_join_lookup(docs, content_key("text"), nodes).withColumns(
        {
            "n_links": when(has_words, col("n_links")).otherwise(0),
            "component_id": when(has_words, col("component_id")).otherwise(
                col("doc_id")
            ),
        }
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``jaccard_components`` component, choosing the lowest ``doc_id``."""
    key_col = unique_column_name(docs, "_key")
    leader_col = unique_column_name(docs, "_leader")
    leaders = (
        _cluster_distinct_texts(docs, config)
        .filter(col("leads") & (col("n_shingles") > 0))
        .select(struct("key", "id").alias(key_col), lit(True).alias(leader_col))
    )
    join_key = struct(content_key("text").alias("key"), col("doc_id").alias("id"))
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    return (
        docs.withColumn(key_col, join_key)
        .join(leaders, key_col, "left")
        .withColumn(leader_col, col(leader_col) & (row_number == 1))
        .filter(col(leader_col) | is_blank(col("text")))
        .drop(key_col, leader_col)
    )


def shingle_set(data: bytes | None, width: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a UTF-8 text, each below ``2 ** 63``."""
    words = (data or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = np.sort(
        rolling_hashes(hashes, min(width, len(words))) >> np.uint64(1)
    ).view(np.int64)
    return shingles[np.diff(shingles, prepend=-1) != 0]


def _cluster_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with its link count and connected component."""
    threshold = as_fraction(config.threshold)
    width = config.shingle_words
    texts = docs.select(
        content_key("text").alias("key"),
        col("doc_id").alias("id"),
        col("text").cast("binary").alias("data"),
    )

    @arrow_udf("array<long>")
    def compute_shingles(data: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_set(text.as_py(), width) for text in data], pa.list_(pa.int64())
        )

    with ScratchSpace(docs.sparkSession, "jaccard-join") as scratch:
        nodes = scratch.store(
            collapse_duplicates(_select_low_hash_shingles(texts, width, threshold))
        )
        assignments = scratch.store(_assign_neighbourhoods(nodes, threshold, scratch))
        n_assignments = assignments.agg(zeroifnull(F.sum(F.size("roots")))).first()[0]
        shingle_sets = (
            texts.join(
                broadcast_if_small(assignments, n_assignments * _NODE_BYTES), "key"
            )
            .dropDuplicates(["node"])
            .select(
                "node", "copies", "roots", compute_shingles("data").alias("shingles")
            )
        )
        members = shingle_sets.select(
            "*",
            explode("roots").alias("root"),
            lit("").alias("region"),
            lit(True).alias("home"),
            (F.size("shingles") + _ROW_WEIGHT).cast("long").alias("weight"),
        )
        regions = _split_large_regions(
            members, threshold, config.task_shingles, scratch
        )
        reports = compare_in_tiles(
            regions,
            ["root", "region"],
            config.task_shingles,
            lambda tile: _find_links_in_tile(tile, threshold),
            scratch,
        )
        node_metadata = nodes.drop("n_counted", "low", "parity")
        return scratch.keep(summarize_links(node_metadata, reports, scratch))


def _counting_hash_cutoff(threshold: Fraction) -> int:
    """Return the hash cutoff for frequency counting, sized to cover about twice the required prefix."""
    sample_fraction = 2 * (1 - threshold) / (2 - threshold)
    return int(sample_fraction * (_HASH_RANGE - 1))


def _select_low_hash_shingles(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Reduce each text to its shingles below the hash cutoff, plus the next lowest to fill its prefix."""
    cutoff = _counting_hash_cutoff(threshold)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            n_counted = []
            low_hashes = []
            bitmaps = []
            for text in batch["data"]:
                shingles = shingle_set(text.as_py(), width)
                prefix_length = len(shingles) - ceil(threshold * len(shingles)) + 1
                sizes.append(len(shingles))
                n_counted.append(shingles.searchsorted(cutoff))
                low_hashes.append(shingles[: max(n_counted[-1], prefix_length)].copy())
                bitmaps.append(_parity_bitmap(shingles, 4 * prefix_length))
            batch = batch.drop_columns("data").append_column(
                "n_shingles", pa.array(sizes, "int64")
            )
            batch = batch.append_column("n_counted", pa.array(n_counted, "int64"))
            batch = batch.append_column(
                "low", pa.array(low_hashes, pa.list_(pa.int64()))
            )
            yield batch.append_column("parity", pa.array(bitmaps, pa.list_(pa.int64())))

    signature_ddl = (
        "n_shingles long, n_counted long, low array<long>, parity array<long>"
    )
    return texts.mapInArrow(
        compute_signatures, f"{texts.drop('data').schema.toDDL()}, {signature_ddl}"
    )


def _parity_bitmap(shingles: np.ndarray, min_bits: int) -> np.ndarray:
    """Hash shingles into a power-of-two-sized bitmap, setting the bits with an odd shingle count."""
    n_bits = max(64, 1 << (min_bits - 1).bit_length())
    is_odd = np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    return np.packbits(is_odd).view(np.int64)


def _bitmap_hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two parity bitmaps, XOR-folded to the shorter width.

    This is a lower bound on the size of the symmetric difference of their shingle sets.
    """
    width = least(F.size(left), F.size(right))

    def xor_fold(bitmap: Column, offset: Column) -> Column:
        indices = sequence(offset, F.size(bitmap) - 1, width)
        zero = lit(0).cast("long")
        return aggregate(indices, zero, lambda acc, i: acc.bitwiseXOR(bitmap[i]))

    def add_differing_bits(acc: Column, offset: Column) -> Column:
        return acc + bit_count(
            xor_fold(left, offset).bitwiseXOR(xor_fold(right, offset))
        )

    return aggregate(sequence(lit(0), width - 1), lit(0), add_differing_bits)


def _assign_neighbourhoods(
    nodes: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Return the neighbourhood ``roots`` of each candidate node, using prefix filtering.

    Shingles are ordered rarest first, with those above the hash cutoff last. Similar sets must share
    one of their first ``(1 - threshold) * size + 1`` shingles. The candidates for a prefix shingle
    join the same neighbourhood, and shingles with overlapping nodes usually map to the same one.
    """
    postings = nodes.select("node", explode("low").alias("shingle"))
    counts = scratch.store(postings.groupBy("shingle").count().filter(col("count") > 1))
    is_counted = col("shingle") < _counting_hash_cutoff(threshold)
    frequency = when(is_counted, col("count")).otherwise(_HASH_RANGE - 1)
    rarest_first = sort_array(collect_list(struct(frequency, "shingle")))["shingle"]
    shared_shingles = (
        postings.join(counts, "shingle")
        .groupBy("node")
        .agg(
            rarest_first.alias("shared"), count_if(is_counted).alias("n_counted_shared")
        )
    )
    size = col("n_shingles")
    prefix_length = (
        size - F.ceil(size * threshold.numerator / threshold.denominator) + 1
    )
    n_beyond_prefix = (F.size("low") - prefix_length).cast("int").alias("n_beyond")
    n_shared_in_prefix = greatest(F.size("shared") - col("n_beyond"), lit(0))
    n_remaining = size - (col("n_counted") - col("n_counted_shared")) - col("at")
    unfiltered_prefixes = scratch.store(
        shared_shingles.join(
            nodes.select("node", "n_shingles", "n_counted", n_beyond_prefix), "node"
        )
        .select(
            "*",
            posexplode(F.slice("shared", 1, n_shared_in_prefix)).alias("at", "shingle"),
        )
        .select("node", "shingle", "n_shingles", n_remaining.alias("n_left")),
        counts,
    )
    prefixes = scratch.store(
        _filter_rare_shingle_candidates(unfiltered_prefixes, nodes, threshold, scratch),
        unfiltered_prefixes,
    )

    def get_min_root(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(F.min("root").alias("root"))

    initial_roots = prefixes.groupBy("shingle").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    initial_roots = scratch.store(initial_roots.filter(col("n") > 1).drop("n"))
    prefixes_with_roots = scratch.store(
        prefixes.join(initial_roots, "shingle"), prefixes
    )
    node_shingles = prefixes_with_roots.drop("root")
    roots = get_min_root(
        node_shingles.join(get_min_root(prefixes_with_roots, "node"), "node"), "shingle"
    )
    return (
        node_shingles.join(scratch.store(roots), "shingle")
        .groupBy("node")
        .agg(sort_array(collect_set("root")).alias("roots"))
        .join(nodes.select("node", "key", "copies"), "node")
    )


def _filter_rare_shingle_candidates(
    prefixes: DataFrame, nodes: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Keep one rare shingle per node pair that passes the positional and bitmap filters.

    Frequent shingles pass through unfiltered. A node has at most ``n_left`` shingles from the given
    one onward, so its value at the rarest shared shingle is an upper bound on a pair's overlap.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    counts = prefixes.groupBy("shingle").count()
    frequent_shingles = scratch.store(
        counts.filter(col("count") > _RARE_SHINGLE_THRESHOLD)
    )
    posting = struct("node", "n_shingles", "n_left")
    combined_size = col("a.n_shingles") + col("b.n_shingles")
    candidate_pairs = scratch.store(
        prefixes.join(frequent_shingles, "shingle", "left_anti")
        .groupBy("shingle")
        .agg(sort_array(collect_list(posting)).alias("holders"))
        .select("*", posexplode("holders").alias("at", "a"))
        .select("shingle", "a", explode(F.slice("holders", 1, col("at"))).alias("b"))
        .filter(
            least("a.n_left", "b.n_left") * (numerator + denominator)
            >= combined_size * numerator
        )
        .groupBy(col("a.node").alias("node"), col("b.node").alias("other"))
        .agg(F.min("shingle").alias("shingle"), F.min(combined_size).alias("n_both"))
    )
    bitmaps = nodes.select("node", "parity")
    hamming_distance = _bitmap_hamming_distance(
        col("parity"), col("other_parity")
    ).cast("long")
    return (
        candidate_pairs.join(bitmaps, "node")
        .join(bitmaps.toDF("other", "other_parity"), "other")
        .filter(
            hamming_distance * (numerator + denominator)
            <= col("n_both") * (denominator - numerator)
        )
        .select(explode(array("node", "other")).alias("node"), "shingle")
        .distinct()
        .unionByName(
            prefixes.join(frequent_shingles, "shingle", "left_semi").select(
                "node", "shingle"
            )
        )
    )


def _split_large_regions(
    members: DataFrame, threshold: Fraction, capacity: int, scratch: ScratchSpace
) -> DataFrame:
    """Split regions by pivot, one level at a time, until each fits in a task or stops shrinking."""
    region_keys = ["root", "region"]
    total_weight = col("total")
    members = members.withColumn("parent_weight", lit(None).cast("long"))
    schema = members.schema
    finalized = members.limit(0)

    def get_task_count() -> Column:
        return F.ceil(total_weight / capacity)

    def assign_subregions(partition: pa.Table, pivots: pa.Table) -> pa.Table:
        if partition.num_rows:
            shingle_sets = (
                voronoi.as_sets(table["shingles"]) for table in (partition, pivots)
            )
            home_regions, membership = voronoi.assign_regions(*shingle_sets, threshold)
            rows, region_ids = np.nonzero(membership)
            region_names = [
                f"{partition['region'][0].as_py()}/{region_id}"
                for region_id in region_ids
            ]
            is_home = partition["home"].to_numpy()[rows] & (
                home_regions[rows] == region_ids
            )
            partition = partition.drop_columns(["region", "home"]).take(rows)
            partition = partition.append_column("region", [region_names]).append_column(
                "home", [is_home]
            )
        return partition.select(schema.names)

    while True:
        members = scratch.store(members)
        has_shrunk = F.sum("weight") <= voronoi.MAX_RETAINED_FRACTION * F.max(
            "parent_weight"
        )
        is_splittable = (count_if("home") > 1) & coalesce(has_shrunk, lit(True))
        sizes = members.groupBy(*region_keys).agg(
            when(is_splittable, F.sum("weight")).alias("total")
        )
        oversized_regions = scratch.store(sizes.filter(total_weight > capacity))
        if oversized_regions.isEmpty():
            return finalized.unionByName(members)
        finalized = finalized.unionByName(
            members.join(oversized_regions, region_keys, "left_anti")
        )

        members_to_split = members.join(oversized_regions, region_keys).withColumn(
            "parent_weight", total_weight
        )
        pivot_candidates = top_k_per_key(
            members_to_split.filter("home"),
            region_keys,
            [xxhash64("node", "region"), "node"],
            voronoi.MAX_PIVOTS,
        )
        pivots = pivot_candidates.filter(col("rank") <= get_task_count()).select(
            *region_keys,
            "rank",
            "shingles",
            explode(sequence(lit(0), get_task_count() - 1)).alias("part"),
        )
        partitioned = members_to_split.withColumn(
            "part", pmod(xxhash64("node"), get_task_count())
        )
        members = (
            partitioned.groupBy(*region_keys, "part")
            .cogroup(scratch.store(pivots).groupBy(*region_keys, "part"))
            .applyInArrow(
                lambda partition, region_pivots: assign_subregions(
                    partition, region_pivots.sort_by("rank")
                ),
                schema,
            )
        )


def _find_links_in_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find the similar pairs in a tile.

    To avoid duplicates, a link is reported only in the home region of its lower-numbered node,
    within the first neighbourhood that both nodes share.
    """
    home_rows, probe_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("home", "probe")
    )
    left, right = voronoi.find_similar_pairs(
        voronoi.as_sets(tile["shingles"]), home_rows, probe_rows, threshold
    )
    nodes = tile["node"].to_numpy()
    root = tile["root"][0].as_py()
    roots = [
        node_roots[node_roots <= root] for node_roots in voronoi.as_sets(tile["roots"])
    ]
    should_report = nodes[left] < nodes[right]
    if len(left) and any(len(node_roots) > 1 for node_roots in roots):
        n_common = voronoi.overlaps(
            [roots[row] for row in home_rows], [roots[row] for row in probe_rows]
        )
        should_report &= (
            n_common[home_rows.searchsorted(left), probe_rows.searchsorted(right)] == 1
        )
    return build_tile_report(tile, left[should_report], right[should_report])
