"""Tests for the inverted multi-index: traversal order and recall against brute force."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    brute_force_components,
    with_conflicting_columns,
)
from tidecast.llm.embedding_dedup import SearchConfig, embedding_components
from tidecast.llm.multi_index import fit_codebooks, normalize_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("slack", [0.0, 0.3, 10.0])
def test_cells_are_visited_nearest_first(slack):
    rng = np.random.default_rng(0)
    unit_vectors = normalize_vectors(rng.normal(size=(300, 9)), 9)
    index = replace(fit_codebooks(unit_vectors, 7, rng), slack=slack)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    for vector, visited in zip(unit_vectors, index.visited_cells(unit_vectors)):
        distances = np.square(centroids - vector).sum(axis=1)
        n_within_slack = np.sum(distances <= distances.min() + slack)
        assert visited.tolist() == np.argsort(distances)[:n_within_slack].tolist()


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(1_200, 32))
    cluster_ids = np.concatenate([rng.integers(1_200, size=2_700), np.zeros(300, int)])
    vectors = centroids[cluster_ids] + rng.normal(0, 0.13, (len(cluster_ids), 32))
    labels = rng.integers(2, size=len(cluster_ids))
    unit_vectors = normalize_vectors(vectors, 32)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    true_links, true_components = np.array(
        brute_force_components(range(len(cluster_ids)), adjacency.item)
    ).T

    rows = zip(range(len(cluster_ids)), vectors.tolist(), labels.tolist())
    result_df = embedding_components(
        spark.createDataFrame(rows, SCHEMA), SearchConfig(tile_size=64)
    )
    n_links, components = np.array(
        result_df.orderBy("vec_id").select("n_links", "component_id").collect()
    ).T
    assert true_links.sum() > 10_000 and np.all(n_links <= true_links)
    for mask in (cluster_ids == 0, cluster_ids > 0):
        assert n_links[mask].sum() >= 0.99 * true_links[mask].sum()
    assert np.mean(components == true_components) > 0.99


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    cases = [
        *[((5, [1.0, 2.0], 0), (3, 4, False))] * 2,
        ((4, [1e300, 2e300], 0), (3, 4, True)),
        ((None, [1e-300, 2e-300], 0), (3, 4, False)),
        ((6, [-1.0, -2.0], 0), (0, 6, True)),
        ((7, [1.0, 2.0], 1), (0, 7, True)),
        ((8, [1.0, 2.0, 0.0], 0), (1, 8, True)),
        ((9, [1.0, 2.0, 0.01], 0), (1, 8, False)),
        *[((n, [1.0, 2.0], None), (0, n, True)) for n in (10, 11)],
        *[
            ((n, vector, 0), (0, n, True))
            for n, vector in enumerate(invalid_vectors * 2, 20)
        ],
    ]
    vectors = with_conflicting_columns(
        spark.createDataFrame([row for row, _ in cases], SCHEMA)
    )
    rows = embedding_components(vectors).collect()
    actual = Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in rows
    )
    assert actual == Counter((row[0], *expected) for row, expected in cases)
    assert_columns_preserved(rows)


@pytest.mark.parametrize("rows", [[], [(1, [3.0], 0)]])
def test_empty_and_single_row_inputs_have_no_links(spark, rows):
    actual = embedding_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [row.n_links for row in actual] == [0] * len(rows)
