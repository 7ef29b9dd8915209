"""Test source mixing: target allocation, shard quotas, permutations and shard contents."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tidecast.llm.dealing import (
    allocate_with_caps,
    sample_hypergeometric,
    permute,
    shard_quota,
)
from tidecast.llm.mixing import MixConfig, mix_sources

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(volume=1.5, max_epochs=2, block_words=16, shard_blocks=10)


def test_allocation_above_cap_is_redistributed():
    targets = allocate_with_caps(
        np.array([5.0, 2, 1, 0]), np.array([10, 40, 500, 500]), 100
    )
    assert targets.tolist() == [10, 40, 50, 0]
    assert allocate_with_caps(np.ones(2), np.array([1, 2]), 100).tolist() == [1, 2]


def test_samples_have_hypergeometric_mean_and_variance():
    rng = np.random.default_rng(0)
    counts = np.array([10, 0, 30, 60])
    samples = np.array([sample_hypergeometric(counts, 40, rng) for _ in range(8_000)])
    probs = counts / 100
    assert set(samples.sum(axis=1)) == {40}
    np.testing.assert_allclose(samples.mean(axis=0), 40 * probs, rtol=0.02)
    np.testing.assert_allclose(
        samples.var(axis=0), 40 * probs * (1 - probs) * 60 / 99, rtol=0.06
    )
    assert sample_hypergeometric(counts * 10**9, 10**10, rng).sum() == 10**10


def test_shard_quotas_are_exact_and_balanced():
    quotas = np.array([1_000, 0, 7, 333])
    starts, counts = map(
        np.array, zip(*(shard_quota(quotas, 13, shard, 1) for shard in range(13)))
    )
    assert (
        np.array_equal(counts.sum(axis=0), quotas) and np.ptp(counts.sum(axis=1)) <= 1
    )
    assert np.array_equal(starts, counts.cumsum(axis=0) - counts)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1_001])
def test_permutations_are_bijective_and_key_dependent(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), [0, key]) for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert size < 64 or np.mean(perm_a == perm_b) < 0.2


def test_shard_contents_match_planned_usage(spark):
    rng = random.Random(12)
    sizes = [
        ("a", 3_000),
        *((rng.choice(["a", "b", "b", None]), rng.randrange(40)) for _ in range(200)),
    ]
    rows = [
        (doc_id, source, "\n ".join(f"{doc_id}-{i}" for i in range(size)))
        for doc_id, (source, size) in enumerate(sizes)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    weights = {"a": 1, "b": 2, None: 5}
    mix = mix_sources(docs, weights, RECIPE)
    usage = mix.usage().collect()
    chunks = mix.shards().collect()

    # Both smaller sources are capped at two epochs, so the large one gets the remaining budget.
    totals = {
        name: sum(size for source, size in sizes if source == name) for name in weights
    }
    targets = {"b": 2 * totals["b"], None: 2 * totals[None]}
    targets["a"] = 1.5 * sum(totals.values()) - sum(targets.values())
    for source, target in targets.items():
        source_usage = [row for row in usage if row.source == source]
        assert (
            source_usage[0].target == pytest.approx(target)
            and abs(sum(r.taken for r in source_usage) - target) <= 0.5
        )

    word_counts = Counter(word for chunk in chunks for word in chunk.text.split())
    assert max(word_counts.values()) == 2
    words_per_doc = Counter(int(word.split("-")[0]) for word in word_counts.elements())
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    assert len({(c.shard, c.position, c.block_offset) for c in chunks}) == len(chunks)
    assert (
        np.ptp(
            list(
                Counter(s for s, _ in {(c.shard, c.position) for c in chunks}).values()
            )
        )
        <= 1
    )

    repartitioned_chunks = (
        mix_sources(docs.repartition(5), weights, RECIPE).shards().collect()
    )
    assert Counter(repartitioned_chunks) == Counter(chunks)


def test_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (2, "a", None),
        (3, "empty", " "),
    ]
    mix = mix_sources(
        spark.createDataFrame([*rows, (4, "unwanted", "u v")], SCHEMA), {"a": 1}, RECIPE
    )
    actual = Counter((row.doc_id, row.size, row.taken) for row in mix.usage().collect())
    assert actual == Counter(
        [(1, 2, 4), (1, 2, 4), (None, 1, 2), (2, 0, 0), (3, 0, 0), (4, 2, 0)]
    )
    word_counts = Counter(
        word for chunk in mix.shards().collect() for word in chunk.text.split()
    )
    assert word_counts == {"x": 4, "y": 4, "z": 2}


def test_empty_input(spark):
    mix = mix_sources(spark.createDataFrame([], SCHEMA), {}, RECIPE)
    assert mix.usage().collect() == mix.shards().collect() == []


def test_shards_match_sequential_block_assignment(spark):
    sizes = {"a": [300_000, 7], "b": [90_000, 1, 0, 20_011]}
    rows = [
        (size, source, " ".join(f"{size}.{n}" for n in range(size)))
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    config = MixConfig(volume=1, max_epochs=2, block_words=5_000, shard_blocks=20)
    mix = mix_sources(spark.createDataFrame(rows, SCHEMA), {"a": 1, "b": 1}, config)

    queues, block_size = [], config.block_words
    for source_index, source in enumerate(sizes):
        source_docs = (
            mix.layout.filter(mix.layout.source == source).orderBy("start").collect()
        )
        stream = [f"{doc.size}.{n}" for doc in source_docs for n in range(doc.size)]
        n_full = len(stream) // block_size
        remaining = round(source_docs[0].target)
        queues.append([])
        for epoch in range(2):
            keys = (config.seed, source_index, epoch)
            for block in [
                *permute(np.arange(n_full), np.full(n_full, n_full), keys),
                n_full,
            ]:
                sampled_words = stream[block * block_size :][
                    : min(block_size, remaining)
                ]
                queues[-1] += [sampled_words] * bool(sampled_words)
                remaining -= len(sampled_words)

    quotas = np.array(list(map(len, queues)))
    chunks = mix.shards().collect()
    n_shards = -(-quotas.sum() // config.shard_blocks)
    for shard in range(n_shards):
        _, counts = shard_quota(quotas, n_shards, shard, config.seed)
        blocks = [
            queue.pop(0) for queue, count in zip(queues, counts) for _ in range(count)
        ]
        order = (
            np.random.default_rng([config.seed, shard])
            .permutation(len(blocks))
            .argsort()
        )
        actual = " ".join(
            chunk.text for chunk in chunks if chunk.shard == shard
        ).split()
        assert actual == [word for position in order for word in blocks[position]]
    assert not any(queues)
