"""Test top-k BM25 search against a brute-force reference implementation."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import assert_columns_preserved, documents
from tidecast.llm import lexical_search
from tidecast.llm.lexical_search import PartitionConfig, BM25Config, search


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def reference_bm25_search(rows, query, k=10, k1=8, b=75):
    docs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    n_docs = len(docs)
    n_terms = sum(tf.total() for _, tf in docs)
    doc_freq, scored = Counter(term for _, tf in docs for term in tf), []
    for doc_id, tf in docs:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in tokenize(query)
            if tf[term]
        )
        scored += [(-score, doc_id is None, doc_id)] * (score > 0)
    return [
        (rank, doc_id, -score)
        for rank, (score, _, doc_id) in enumerate(sorted(scored)[:k], 1)
    ]


def zipf_texts(rng, n_texts, max_words):
    vocabulary = [f"t{n}" for n in range(400)]
    weights = [1 / n for n in range(1, 401)]
    sizes = (rng.randrange(1, max_words) for _ in range(n_texts))
    return [" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes]


@pytest.mark.parametrize(
    ("k", "scoring", "layout"),
    [
        (10, BM25Config(), PartitionConfig()),
        (
            3,
            BM25Config(12, 100),
            PartitionConfig(4, bundle_size=7, block_size=90, max_broadcast_bytes=0),
        ),
        (500, BM25Config(0, 0), PartitionConfig(n_stages=1)),
    ],
    ids=["defaults", "small tiles", "one stage"],
)
def test_search_matches_brute_force(spark, k, scoring, layout):
    rng = random.Random(3)
    texts = zipf_texts(rng, 300, 60) + ["tie t0"] * 30
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        (None, "tie t0"),
        (7, "twice"),
        (7, "twice"),
        (8, None),
        (9, ""),
        (10, "?! _"),
    ]
    rows += [
        (11, "É é Straße a_b A-B 漢字…x"),
        (12, "t1 long " * 200_000),
        (None, "nameless"),
    ]
    query_texts = zipf_texts(rng, 20, 25) + [
        None,
        "",
        "...",
        "unknown",
        "tie",
        "TIE tie t0",
        "tie",
    ]
    query_texts += ["twice nameless", "é STRAßE b 漢字…x", "long " * 5_000]
    queries = documents(
        spark, [(n % 25 or None, text) for n, text in enumerate(query_texts)]
    )
    actual = search(documents(spark, rows), queries, k, scoring, layout).collect()
    assert Counter(row.text for row in actual) == Counter(query_texts)
    for row in actual:
        assert list(map(tuple, row.hits)) == reference_bm25_search(
            rows, row.text, k, scoring.k1, scoring.b
        )
    assert_columns_preserved(actual)


def test_accumulators_are_pruned_between_stages(spark, monkeypatch):
    rng = random.Random(4)
    accumulator_counts = []
    original_run = lexical_search._ScoringStage.run

    def spy_run(stage, accumulators, stage_input, is_last):
        accumulator_counts.append(sum(len(row.slots) for row in accumulators.collect()))
        return original_run(stage, accumulators, stage_input, is_last)

    monkeypatch.setattr(lexical_search._ScoringStage, "run", spy_run)
    docs = documents(spark, list(enumerate(zipf_texts(rng, 1000, 30))))
    search(docs, documents(spark, [(1, "t0 t1 t2 t30 t40 t300 t350 t399")]), k=3)
    assert accumulator_counts[0] == 0 and all(
        0 < n < 100 for n in accumulator_counts[1:]
    )


def test_empty_inputs(spark):
    non_empty_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert [row.hits for row in search(empty_df, non_empty_df).collect()] == [[]]
    assert search(non_empty_df, empty_df).collect() == []
