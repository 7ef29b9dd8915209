"""Tests for the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    brute_force_components,
    words,
)
from tidecast.llm import jaccard_join, voronoi
from tidecast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from tidecast.llm.links import find_component_roots
from tidecast.llm.scratch import ScratchSpace


def reference_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def make_near_duplicate_corpus(rng):
    """Generate near-duplicate clusters, plus chains where each text is an edit of the previous."""
    texts = []
    for n_words, n_texts, is_chain in [
        (80, 70, False),
        (60, 90, True),
        (12, 30, True),
        (20_000, 2, False),
    ]:
        base = words(rng, n_words)
        for _ in range(n_texts):
            texts.append(apply_random_edits(rng, base, rng.randrange(3)))
            base = texts[-1] if is_chain and len(texts[-1]) > 5 else base
    return [" ".join(text) for text in texts + [words(rng, 30, 4) for _ in range(30)]]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 0.9), SimilarityConfig(2, 0.8, task_shingles=15_000)],
)
def test_links_and_components_match_brute_force(spark, similarity):
    rng = random.Random(3)
    threshold_pair = ["a b c d e f g h i j k l", "a b c d e f g h i j k"]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "ONE\x0b",
        "É",
        "é",
        "one two",
        *threshold_pair,
    ]
    texts = make_near_duplicate_corpus(rng) + edge_cases
    rows = list(zip(rng.sample(range(-50, 1_000), len(texts)), texts))
    rows += [rows[0], (None, texts[1]), (None, "no id"), (rows[2][0], "the same id")]

    sets = [reference_shingles(text, similarity.shingle_words) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))

    def is_linked(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap and overlap >= threshold * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    expected = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    actual = jaccard_components(documents(spark, rows), similarity).collect()
    assert Counter(
        (r.doc_id, r.n_shingles, r.n_links, r.component_id) for r in actual
    ) == Counter(
        (doc_id, len(shingles), *result)
        for (doc_id, _), shingles, result in zip(rows, sets, expected)
    )
    assert_columns_preserved(actual)


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(2, 5)])
def test_recursive_partitioning_finds_all_pairs_across_boundaries(threshold):
    rng = np.random.default_rng(4)
    sets = [
        np.arange(start, start + rng.integers(30, 50))
        for start in rng.integers(0, 900, 700)
    ]
    home_ids = np.arange(500)
    probe_ids = np.arange(100, 700)
    overlaps = np.array([[len({*a} & {*b}) for b in sets[100:]] for a in sets[:500]])
    sizes = np.array(list(map(len, sets)))
    union_sizes = sizes[home_ids, None] + sizes[probe_ids] - overlaps
    expected = np.argwhere(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    ) + [0, 100]
    actual = zip(*voronoi.find_similar_pairs(sets, home_ids, probe_ids, threshold))
    assert sorted(actual) == list(map(tuple, expected))


def make_chain_links(n_sets):
    """Return the links found in a chain of sets where only adjacent sets are similar."""
    sets = [np.arange(4 * i, 4 * i + 40) for i in range(n_sets)]
    all_ids = np.arange(n_sets)
    pairs = zip(*voronoi.find_similar_pairs(sets, all_ids, all_ids, Fraction(4, 5)))
    return sorted((left, right) for left, right in pairs if left < right)


@pytest.mark.parametrize("n_sets", [6, 12, 400])
def test_cross_boundary_links_require_windows_at_any_group_size(monkeypatch, n_sets):
    assert make_chain_links(n_sets) == [(i, i + 1) for i in range(n_sets - 1)]
    regions_at = voronoi.regions_at
    monkeypatch.setattr(
        voronoi, "regions_at", lambda distances, _: regions_at(distances, 1)
    )
    assert len(make_chain_links(n_sets)) < n_sets - 1


def test_partitioning_prunes_most_distance_computations(monkeypatch):
    original_overlaps = voronoi.overlaps
    pair_counts = []

    def overlaps_spy(left, right):
        pair_counts.append(len(left) * len(right))
        return original_overlaps(left, right)

    monkeypatch.setattr(voronoi, "overlaps", overlaps_spy)
    make_chain_links(400)
    assert sum(pair_counts) < 400**2 / 3


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(words(random.Random(5), 200))
    rows = [
        (3, text),
        (2, text + " x"),
        (2, text + " x"),
        (None, text),
        (None, "alone"),
    ]
    docs = documents(spark, [*rows, (7, ""), (8, ""), (9, None)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [2, None, 7, 8, 9]
    )


def test_handles_empty_input(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_finds_connected_components_of_long_path(spark):
    path = random.Random(6).sample(range(100), 100)
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), (500, 501), (7, 7)], "a long, b long"
    )
    with ScratchSpace(spark, "components") as scratch:
        roots = dict(find_component_roots(edges, scratch, edges_per_task=60).collect())
    assert roots == {**dict.fromkeys(range(1, 100), 0), 501: 500}


def test_coincidental_rare_shingle_matches_are_not_candidates(spark, monkeypatch):
    rng = random.Random(5)
    original_compare = jaccard_join.compare_in_tiles
    member_counts = []
    texts = [words(rng, rng.randrange(300, 340), 25) for _ in range(150)]
    texts += [text[:-12] for text in texts[:10]]

    def compare_spy(members, *args):
        member_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(jaccard_join, "compare_in_tiles", compare_spy)
    docs = documents(spark, list(enumerate(map(" ".join, texts))))
    actual = jaccard_components(docs, SimilarityConfig(3, 0.9)).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        n: n % 150 for n in range(160)
    }
    assert member_counts == [20]
