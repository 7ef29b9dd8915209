"""Main-text extraction using a site style tree (Yi, Liu and Li, 2003).

The DOMs of each host are merged into one tree. Nodes whose layout or text varies across pages are
content, while repeated nodes are the template. For a node that appears on ``m`` pages:

- presentation importance is the base-``m`` entropy of the styles of its children;
- content importance is 1 minus the mean entropy of its words' distributions across pages;
- composite importance combines presentation importance with the composite importance of its
  contents.

Both entropies are computed from sums that are partially aggregated before the shuffle, so even
large hosts are distributed across the cluster. The trees are stored as a table of nodes shared by
multiple pages, and each page looks up only its own nodes. Pages are deduplicated by content, since
duplicates carry no information about the template. See ``page_pruning`` for the per-page steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    ln,
    lower,
    regexp_extract,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tidecast.llm.dom import parse_page
from tidecast.llm.page_pruning import (
    CONTENT,
    PAGES,
    STYLE,
    TreeNode,
    main_text,
    extract_page_features,
    get_node_paths,
)
from tidecast.llm.rows import left_join_lookup, content_key, unique_column_name
from tidecast.llm.scratch import MAX_BROADCAST_BYTES, ScratchSpace
from tidecast.operators.skew import salted_join

_NODE_BYTES = 8 * (1 + len(TreeNode._fields))
_FEATURES = pa.struct(
    {
        "path": pa.list_(pa.int64()),
        "kind": pa.list_(pa.int8()),
        "feature": pa.list_(pa.int64()),
        "n_words": pa.list_(pa.int32()),
        "count": pa.list_(pa.int32()),
    }
)
_OBSERVATION = pa.struct({"content": pa.int64(), "features": _FEATURES})


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return coalesce(lower(host), lit(""))


def root_path(url: Column) -> Column:
    """Return the host hash that serves as the tree's root path and seeds all its other paths."""
    return shiftrightunsigned(xxhash64(extract_host(url)), 1)


def extract_main_text(pages: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Add the article ``text``, one block per line, to rows with ``url`` and ``html``.

    A passage is removed if it repeats on other pages of the host and its importance is below
    ``threshold`` times that of the best neighbouring text. Text is extracted from the remaining
    branch with the most site content, with ties going to the first. Character references are
    decoded and whitespace is collapsed. Null, empty and boilerplate-only pages produce an empty
    string. Pages without a host are treated as one site. Duplicate pages count once in the
    statistics, but each still gets its text.
    """
    nodes_df = site_style_trees(pages)
    root = root_path(col("url"))
    if nodes_df.count() * _NODE_BYTES > MAX_BROADCAST_BYTES:
        return _salted_join_nodes(pages, nodes_df, threshold)
    paths, *stats = (
        column.to_numpy() for column in nodes_df.toArrow().sort_by("path").columns
    )
    broadcast_nodes = pages.sparkSession.sparkContext.broadcast(
        (paths, np.column_stack(stats))
    )

    def extract_page_text(html: pa.Scalar, site_hash: int) -> str:
        page, (tree_paths, stats) = (
            parse_page(html.as_py(), site_hash),
            broadcast_nodes.value,
        )
        page_paths = np.fromiter(get_node_paths(page), np.int64)
        start, end = (
            tree_paths.searchsorted(page_paths, side) for side in ("left", "right")
        )
        page_nodes = map(TreeNode._make, stats[start[end > start]].tolist())
        return main_text(
            page, dict(zip(page_paths[end > start].tolist(), page_nodes)), threshold
        )

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array, site_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_page_text, html_batch, site_hashes.to_pylist()), pa.string()
        )

    return pages.withColumn("text", extract_text_udf("html", root))


def site_style_trees(pages: DataFrame) -> DataFrame:
    """Return the ``path`` and ``TreeNode`` fields of every node shared by multiple pages."""
    count = col("count").cast("double")
    weight = col("weight")
    n_pages = col("n_pages")
    features_df = (
        _extract_distinct_page_features(pages)
        .groupBy("path", "kind", "feature")
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * ln(count)).alias("count_log_count"),
            F.sum(count * col("n_words")).alias("weight"),
        )
    )

    def sum_for_kind(kind: int, value: Column) -> Column:
        return zeroifnull(F.sum(when(col("kind") == kind, value)))

    def compute_importance(sum_col: str, n: Column) -> Column:
        return F.round(greatest(1 - try_divide(sum_col, n * ln(n_pages)), lit(0.0)), 9)

    sums_df = features_df.groupBy("path").agg(
        sum_for_kind(PAGES, count).alias("n_pages"),
        sum_for_kind(STYLE, lit(1.0)).alias("n_styles"),
        sum_for_kind(STYLE, count * ln(count)).alias("style_sum"),
        sum_for_kind(CONTENT, weight).alias("weight"),
        sum_for_kind(
            CONTENT, weight * (ln(count) - col("count_log_count") / count)
        ).alias("spread"),
    )
    nodes_df = sums_df.where(n_pages > 1).select(
        *("path", "n_pages", "n_styles"),
        (weight / n_pages).alias("n_words"),
        compute_importance("style_sum", n_pages).alias("presentation"),
        compute_importance("spread", weight).alias("content"),
    )
    with ScratchSpace(pages.sparkSession, "style-tree") as scratch:
        return scratch.keep(nodes_df)


def _extract_distinct_page_features(pages: DataFrame) -> DataFrame:
    def extract_columnar_features(html: pa.Scalar, site_hash: int) -> tuple[int, tuple]:
        content_hash, features = extract_page_features(
            parse_page(html.as_py(), site_hash)
        )
        return content_hash, (*zip(*features), tuple(features.values()))

    @arrow_udf(from_arrow_type(_OBSERVATION))
    def extract_features_udf(html_batch: pa.Array, site_hashes: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_columnar_features, html_batch, site_hashes.to_pylist()),
            _OBSERVATION,
        )

    return (
        pages.select(extract_features_udf("html", root_path(col("url"))).alias("page"))
        .groupBy("page.content")
        .agg(F.min("page.features").alias("features"))
        .select("features.*")
        .select(inline(arrays_zip(*(field.name for field in _FEATURES))))
    )


def _salted_join_nodes(
    pages: DataFrame, nodes_df: DataFrame, threshold: float
) -> DataFrame:
    """Join each page to its tree nodes and extract its main text.

    The join is salted to handle skew from nodes shared by many pages.
    """

    @arrow_udf("array<long>")
    def extract_paths_udf(html_batch: pa.Array, site_hashes: pa.Array) -> pa.Array:
        parsed_pages = map(
            parse_page, (html.as_py() for html in html_batch), site_hashes.to_pylist()
        )
        return pa.array(
            (list(get_node_paths(page)) for page in parsed_pages), pa.list_(pa.int64())
        )

    def extract_page_text(
        html: pa.Scalar, site_hash: int, page_nodes: pa.Scalar
    ) -> str:
        nodes_by_path = {
            node.pop("path"): TreeNode(**node) for node in page_nodes.as_py() or ()
        }
        return main_text(parse_page(html.as_py(), site_hash), nodes_by_path, threshold)

    @arrow_udf("string")
    def extract_text_udf(
        html_batch: pa.Array, site_hashes: pa.Array, nodes_batch: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(extract_page_text, html_batch, site_hashes.to_pylist(), nodes_batch),
            pa.string(),
        )

    join_key = content_key("url", "html")
    root = root_path(col("url"))
    nodes_col = unique_column_name(pages, "_own")
    page_paths_df = pages.select(
        join_key.alias("key"), explode(extract_paths_udf("html", root)).alias("path")
    )
    with ScratchSpace(pages.sparkSession, "page-nodes") as scratch:
        page_nodes_df = scratch.keep(
            salted_join(
                scratch.store(page_paths_df.distinct()),
                nodes_df,
                ["path"],
                salt_by=["key"],
            )
            .groupBy("key")
            .agg(collect_list(struct(*nodes_df.columns)).alias(nodes_col))
        )
    return (
        left_join_lookup(pages, join_key, page_nodes_df)
        .withColumn("text", extract_text_udf("html", root, nodes_col))
        .drop(nodes_col)
    )
