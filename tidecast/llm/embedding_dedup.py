"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Each vector is assigned to its nearest cell in the product grid and probes as many additional cells,
nearest first, as the target recall requires. The probe range is calibrated before the search on two
sets: the true neighbours of sampled vectors, found by brute force over all rows, and synthetic
neighbours exactly at the similarity threshold, which are the hardest to find.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    percentile,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from tidecast.llm.links import (
    collapse_duplicates,
    compare_in_tiles,
    summarize_links,
    build_tile_report,
)
from tidecast.llm.multi_index import (
    MultiIndex,
    fit_codebooks,
    sample_neighbours_at_cosine,
    rescale_vectors,
    normalize_vectors,
)
from tidecast.llm.rows import left_join_lookup, content_key
from tidecast.llm.scratch import ScratchSpace

_SLACK_STEP = 1e-3
_SAMPLE_PER_CENTROID = 16
_N_SYNTHETIC_PAIRS = 1_024
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for the near-duplicate search.

    Vectors with cosine similarity of at least ``threshold`` are linked, and ``target_recall`` is
    the fraction of those links to find. The codebooks are fitted on at most ``sample_size`` vectors
    and sized so that a cell holds about ``cell_size`` vectors of the most frequent label.
    ``n_audited`` vectors are compared against all rows to measure recall. Each task compares tiles
    of about ``tile_size`` by ``tile_size`` vectors.
    """

    threshold: float = 0.98
    target_recall: float = 0.999
    sample_size: int = 32_768
    n_audited: int = 256
    cell_size: int = 32
    tile_size: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "threshold and target_recall must be above 0 and at most 1"
            )
        if min(self.sample_size, self.n_audited, self.cell_size, self.tile_size) < 1:
            raise ValueError("all sizes must be at least 1")


def embedding_components(
    df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows with ``vec_id`` and ``embedding``.

    Only vectors with the same dimension and the same non-null ``label`` are compared. Cosine
    similarity is computed in double precision, and pairs below the threshold are never linked.
    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id``
    is the minimum ``vec_id`` in the row's connected component, ignoring null ids. ``kept`` is true
    when it equals the row's own ``vec_id``.
    """
    embedding = col("embedding")
    join_key = content_key("label", "embedding")
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists(embedding, lambda x: x != 0)
    )
    valid_df = df.filter(is_valid).select(
        join_key.alias("key"),
        col("vec_id").alias("id"),
        concat_ws(":", size(embedding), col("label").cast("string")).alias("space"),
        embedding.alias("vector"),
    )
    with ScratchSpace(df.sparkSession, "embedding-dedup") as scratch:
        nodes_df = scratch.store(collapse_duplicates(valid_df))
        index = fit_index(nodes_df, config)

        @arrow_udf("array<long>")
        def assign_cells_udf(vectors: pa.Array) -> pa.Array:
            cells = []
            for start in range(0, len(vectors), _ROWS_PER_BATCH):
                batch = vectors.slice(start, _ROWS_PER_BATCH).to_numpy(
                    zero_copy_only=False
                )
                cells += index.visited_cells(
                    normalize_vectors(batch, index.n_dimensions)
                )
            return pa.array(cells, pa.list_(pa.int64()))

        assigned_df = scratch.store(
            nodes_df.drop("key", "id").withColumn("cells", assign_cells_udf("vector"))
        )
        members_df = assigned_df.withColumn("cell", explode("cells")).withColumns(
            {"home": col("cell") == col("cells")[0], "weight": lit(1)}
        )
        tile_reports = compare_in_tiles(
            members_df,
            ["space", "cell"],
            config.tile_size,
            lambda tile: _find_links_in_tile(tile, config.threshold),
            scratch,
        )
        summary_df = summarize_links(nodes_df, tile_reports, scratch)
        components_df = scratch.keep(
            summary_df.select("key", "n_links", "component_id")
        )
    component_id = coalesce("component_id", "vec_id")
    return left_join_lookup(df, join_key, components_df).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": col("vec_id").eqNullSafe(component_id),
        }
    )


def fit_index(nodes_df: DataFrame, config: SearchConfig) -> MultiIndex:
    """Fit codebooks on a sample of distinct vectors and calibrate slack to the target recall."""
    sampled_df = nodes_df.filter(
        pmod(xxhash64("key"), max(nodes_df.count(), 1)) < config.sample_size
    )
    sample = sampled_df.orderBy("key").limit(config.sample_size).toArrow()
    if not sample.num_rows:
        return MultiIndex(np.zeros((1, 1)), np.zeros((1, 1)))
    rng = np.random.default_rng(config.seed)
    vectors = sample["vector"].to_numpy()
    unit_vectors = normalize_vectors(
        vectors, np.bincount([len(vector) for vector in vectors]).argmax()
    )
    max_space_size = nodes_df.groupBy("space").count().agg(F.max("count")).first()[0]
    n_centroids = min(
        isqrt(max_space_size // config.cell_size),
        len(unit_vectors) // _SAMPLE_PER_CENTROID,
    )
    index = fit_codebooks(
        unit_vectors, min(max(n_centroids, 2), len(unit_vectors)), rng
    )

    anchors = unit_vectors[:_N_SYNTHETIC_PAIRS]
    required_slack = index.needed_slack(
        anchors, sample_neighbours_at_cosine(anchors, config.threshold, rng)
    ).diagonal()
    synthetic_slack = np.quantile(required_slack, config.target_recall, method="higher")
    empirical_slack = _calibrate_slack(
        nodes_df, sample.slice(0, config.n_audited), index, config
    )
    return replace(index, slack=max(float(synthetic_slack), empirical_slack, 0.0))


def _calibrate_slack(
    nodes_df: DataFrame, query_sample: pa.Table, index: MultiIndex, config: SearchConfig
) -> float:
    """Return the slack needed to reach the target recall for the sampled queries over all rows."""

    def to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        unit_vectors = normalize_vectors(table["vector"].to_numpy(), index.n_dimensions)
        return unit_vectors, table["space"].to_numpy(), table["node"].to_numpy()

    queries, query_spaces, query_node_ids = to_numpy_arrays(query_sample)

    def compute_slack_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BATCH):
                unit_vectors, spaces, node_ids = to_numpy_arrays(pa.table(chunk))
                rows, columns = np.nonzero(unit_vectors @ queries.T >= config.threshold)
                is_neighbour = spaces[rows] == query_spaces[columns]
                is_neighbour &= node_ids[rows] != query_node_ids[columns]
                required_slack = index.needed_slack(unit_vectors, queries)[
                    rows[is_neighbour], columns[is_neighbour]
                ]
                histogram = np.unique(
                    np.ceil(required_slack / _SLACK_STEP), return_counts=True
                )
                yield pa.record_batch(list(histogram), ["step", "n_pairs"])

    histogram_df = nodes_df.select("vector", "space", "node").mapInArrow(
        compute_slack_histogram, "step double, n_pairs long"
    )
    step = histogram_df.agg(
        percentile("step", config.target_recall, col("n_pairs"))
    ).first()[0]
    return (step or 0.0) * _SLACK_STEP


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Report the pairs in a tile with cosine similarity of at least ``threshold``.

    Two vectors that probe each other's home cell are compared twice. To avoid duplicates, only the
    cell of the lower node id reports the pair.
    """
    home_indices, probe_indices = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("home", "probe")
    )
    vectors = rescale_vectors(np.stack(tile["vector"].to_numpy()).astype(np.float64))
    norms = np.linalg.norm(vectors, axis=1)
    similarities = (
        vectors[home_indices]
        @ vectors[probe_indices].T
        / np.outer(norms[home_indices], norms[probe_indices])
    )
    rows, columns = np.nonzero(similarities >= threshold)
    left = home_indices[rows]
    right = probe_indices[columns]

    node_ids = tile["node"].to_numpy()
    cells = tile["cells"].to_numpy()
    home_cells = np.array([probed_cells[0] for probed_cells in cells])
    probe_keys = np.concatenate(
        [probed_cells * len(cells) + row for row, probed_cells in enumerate(cells)]
    )
    is_mutual = np.isin(home_cells[right] * len(cells) + left, probe_keys)
    should_report = ~is_mutual | (node_ids[left] < node_ids[right])
    return build_tile_report(tile, left[should_report], right[should_report])
