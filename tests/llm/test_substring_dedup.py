"""Test distributed suffix sorting and substring deduplication against brute-force references."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, documents, words
from tidecast.llm.block_sort import (
    BLOCK_SCHEMA,
    block_row,
    count_splitters_at_most,
    pack,
    sort_keys,
    unpack,
)
from tidecast.llm.difference_cover import rank_in_block
from tidecast.llm.scratch import ScratchSpace
from tidecast.llm.substring_dedup import find_anchor_runs, remove_repeated_strings
from tidecast.llm.suffix_array import SuffixSorter

TUPLES = st.lists(
    st.tuples(*[st.sampled_from([0, 1, 256, 2**40, 2**62])] * 3), min_size=1
)


def brute_force_substring_dedup(texts, length):
    encoded_docs = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded_docs for i in range(len(d) - length + 1)
    )
    for doc in encoded_docs:
        removed = np.zeros(len(doc), bool)
        for i in range(len(doc) - length + 1):
            removed[i : i + length] |= counts[doc[i : i + length]] > 1
        runs = [
            list(run)
            for is_dup, run in groupby(range(len(doc)), removed.__getitem__)
            if is_dup
        ]
        yield [(run[0], run[-1] + 1) for run in runs], np.frombuffer(doc, "u1")[
            ~removed
        ].tobytes()


def assert_matches_brute_force(spark, rows, length, block_size):
    texts = [text for _, text in rows]
    expected = dict(zip(texts, brute_force_substring_dedup(texts, length)))
    actual = remove_repeated_strings(
        documents(spark, rows), length, block_size
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert ([tuple(span) for span in row.spans], row.kept) == expected[row.text]
    assert_columns_preserved(actual, "spans")


@given(TUPLES, TUPLES)
def test_packing_round_trips_and_sort_keys_preserve_tuple_order(tuples, splitters):
    matrix = np.array(tuples).T
    assert np.array_equal(unpack(pack(-matrix)), -matrix)
    assert np.array_equal(unpack(pack(matrix)), matrix)
    assert [tuples[i] for i in np.argsort(sort_keys(*matrix))] == sorted(tuples)
    counts = [sum(splitter <= key for splitter in splitters) for key in tuples]
    assert count_splitters_at_most(np.array(splitters).T, matrix).tolist() == counts


@given(st.text("ab", max_size=60), st.integers(1, 9))
def test_equal_windows_have_equal_anchors(text, length):
    runs = [run for batch in find_anchor_runs(text.encode(), length) for run in batch.T]
    anchors = {i: anchor for anchor, start, end, _ in runs for i in range(start, end)}
    assert list(anchors) == list(range(len(text) - length + 1))
    windows = {(text[i : i + length], anchor) for i, anchor in anchors.items()}
    assert len(windows) == len(dict(windows))


@given(
    st.lists(st.tuples(st.integers(0, 2), st.booleans()), min_size=1),
    st.integers(1, 30),
)
def test_rank_in_block_orders_marked_suffixes_by_prefix(columns, depth):
    text = np.array(columns).T
    ranks = rank_in_block(text, depth)
    padded = np.pad(text[0], (0, depth)).tolist()
    ranked = sorted((padded[i : i + depth], ranks[i]) for i in np.flatnonzero(text[1]))
    assert all(
        a == b or rank_a < rank_b for (a, rank_a), (b, rank_b) in pairwise(ranked)
    )


def test_suffixes_are_ranked_across_blocks_and_buckets(spark):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(1, 3, size) for size in (1, 2, 3, 200, 301, 302)] + [
        np.ones(90, int)
    ]
    marked = [np.stack([block, np.ones_like(block)]) for block in blocks]
    table = pa.concat_tables(
        pa.table(block_row(n, block)) for n, block in enumerate(marked)
    )
    with ScratchSpace(spark, "suffixes") as scratch:
        rows = (
            SuffixSorter(scratch, 50)
            .ranks(spark.createDataFrame(table, BLOCK_SCHEMA), 20)
            .collect()
        )
    ranked = sorted(
        (rank, blocks[row.block][offset : offset + 20].tolist())
        for row in rows
        for offset, rank in enumerate(unpack(row.data)[0])
    )
    prefixes = [prefix for _, prefix in ranked]
    assert len(prefixes) == sum(map(len, blocks)) and prefixes == sorted(prefixes)


def test_removes_dense_repeats_across_bucket_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab\0é", [8, 8, 1, 1], k=rng.randrange(80)))
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, "a" * 300, "xy" * 40])), 9, 60
    )


def test_duplicate_passages_and_edge_case_rows(spark):
    rng = random.Random(2)
    passage, long_text, repeated, *fillers = (
        " ".join(words(rng, n)) for n in (90, 9_000, 70, *[60] * 8)
    )
    rows = [
        (1, fillers[0] + passage + fillers[1]),
        (2, fillers[2] + passage[:400] + "|" + passage[150:549] + "|"),
        (2, passage[:200]),
        (3, passage[200:599]),
        (4, repeated + fillers[3] + repeated),
        (5, long_text + fillers[4]),
        (None, fillers[5] + long_text),
        *[(6, fillers[6])] * 3,
        (7, "z" * 401),
        (8, "y" * 400),
        (9, "é" * 20_000),
        (10, ""),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 400, 100_000)


@pytest.mark.parametrize("rows", [[], [(1, "abcdefg"), (2, None)]])
def test_text_without_duplicates_is_unchanged(spark, rows):
    actual = remove_repeated_strings(documents(spark, rows), 3).collect()
    assert sorted(row.kept for row in actual) == sorted(
        (text or "").encode() for _, text in rows
    )
