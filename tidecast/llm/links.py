"""Compute link counts and connected components across tasks without materializing all pairs.

A similarity join collapses duplicate rows into *nodes*, assigns the nodes to groups, and compares
each group in tiles of bounded size. A tile emits only each node's link count and the minimum node
of its local component, so for a dense group the comparisons grow but a tile's output never exceeds
one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tidecast.llm.rows import id_sort_key
from tidecast.llm.scratch import ScratchSpace
from tidecast.session import spread

_REPORT_SCHEMA = "node long, n_links long, reaches long"


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Collapse rows into one ``node`` per ``key``, with the minimum ``id`` and a ``copies`` count.

    All other columns must be functionally dependent on the key. Materialize the result to keep the
    generated node ids stable.
    """
    passthrough_cols = [
        first(name).alias(name) for name in df.columns if name not in ("key", "id")
    ]
    nodes = df.groupBy("key").agg(
        F.min("id").alias("id"), count("*").alias("copies"), *passthrough_cols
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def compare_in_tiles(
    members: DataFrame,
    group: Sequence[str],
    capacity: int,
    compare: Callable[[pa.Table], pa.Table],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare each group member with each ``home`` member in exactly one call to ``compare``.

    Both sides of a group are hash-partitioned into buckets with a total ``weight`` of about
    ``capacity``. A tile pairs one bucket from each side, and its rows are flagged as ``home``,
    ``probe`` or both.
    """

    def count_buckets(weight: Column) -> Column:
        return ceil(F.sum(weight) / capacity)

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("tile_row"), column.alias("tile_column"))

    grid_shapes = members.groupBy(*group).agg(
        count_buckets(when(col("home"), col("weight"))).alias("n_rows"),
        count_buckets(col("weight")).alias("n_columns"),
    )
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    node_row = pmod(xxhash64("node"), n_rows)
    node_column = pmod(xxhash64("node"), n_columns)
    probe_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: make_tile_key(row, node_column)
    )
    home_tiles = transform(
        sequence(lit(0), n_columns - 1), lambda column: make_tile_key(node_row, column)
    )
    assigned_tiles = when(col("home"), array_union(probe_tiles, home_tiles)).otherwise(
        probe_tiles
    )
    tiles = (
        members.join(scratch.store(grid_shapes.filter(n_rows > 0)), list(group))
        .select("*", inline(assigned_tiles))
        .withColumn("home", col("home") & (col("tile_row") == node_row))
        .withColumn("probe", col("tile_column") == node_column)
    )
    keys = [*group, "tile_row", "tile_column"]
    return spread(tiles, *keys).groupBy(*keys).applyInArrow(compare, _REPORT_SCHEMA)


def build_tile_report(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarize a tile's links per node. Each link must be reported only once across all tiles."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])

    report = {
        "node": nodes,
        "n_links": n_links,
        "reaches": _label_components(nodes, left, right),
    }
    return pa.table(report).filter(n_links > 0)


def _label_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node of its component, given edges as index pairs."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    roots = np.arange(len(nodes))
    left = ranks[left]
    right = ranks[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return nodes[order[roots[ranks]]]


def summarize_links(
    nodes: DataFrame, reports: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``leads``, which flags each component's representative.

    Links are counted between the original rows: a node's duplicates link to each other and to all
    duplicates of its neighbours. The representative has the minimum id, with ties broken by the
    minimum key.
    """
    reports = scratch.store(reports)
    link_counts = reports.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = find_component_roots(reports.select("node", "reaches"), scratch)
    linked = link_counts.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    linked = scratch.store(linked.join(nodes.select("node", "id", "key"), "node"))
    representatives = linked.groupBy("root").agg(
        F.min(id_sort_key("id", "key")).alias("leader")
    )
    linked = linked.join(scratch.store(representatives), "root").select(
        "node", "n_links", "leader"
    )
    summary_cols = {
        "n_links": zeroifnull("n_links") + col("copies") - 1,
        "component_id": coalesce("leader.id", "id"),
        "leads": coalesce("leader.key", "key") == col("key"),
    }
    return nodes.join(linked, "node", "left").withColumns(summary_cols).drop("leader")


def find_component_roots(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, its component's minimum node.

    Roots themselves are omitted. Each task contracts its partition of the edges into stars, which
    large-star and small-star steps (Kiveris et al., 2014) merge across partitions. This converges
    in few iterations even for long paths, and never increases the edge count.
    """
    while True:
        src, dst = map(col, edges.columns)
        distinct_edges = scratch.store(edges.filter(src != dst).distinct())
        partitioned_edges = distinct_edges.repartition(
            distinct_edges.count() // edges_per_task + 1
        )
        stars = partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
        edges = scratch.store(stars.distinct(), distinct_edges)

        child_nodes = edges.select("node", lit(1).alias("n_parents"))
        root_nodes = edges.select("root", lit(0))
        needs_merge = (F.sum("n_parents") > 0) & (count("*") > 1)
        merge_flags = (
            child_nodes.union(root_nodes)
            .groupBy("node")
            .agg(needs_merge.alias("tangled"))
        )
        if merge_flags.filter("tangled").count() == 0:
            return edges
        edges = _small_star(scratch.store(_large_star(edges, scratch)), scratch)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, (left, right) = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = _label_components(nodes, left, right)
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _find_min_neighbours(
    edges: DataFrame, node_alias: str, scratch: ScratchSpace
) -> DataFrame:
    return scratch.store(
        edges.groupBy(col("node").alias(node_alias)).agg(F.min("root").alias("least"))
    )


def _large_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "root", scratch), "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges, "node", scratch)
    return min_neighbours.union(
        edges.join(min_neighbours, "node").select("root", "least")
    ).toDF("node", "root")
