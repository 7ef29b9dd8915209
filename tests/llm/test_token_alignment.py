"""Test token alignment against a sequential reference that tokenizes whole texts."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, documents
from tidecast.llm import queries, token_groups
from tidecast.llm.perfect_hash import PerfectHash
from tidecast.llm.token_alignment import align_tokens, count_links
from tidecast.llm.token_groups import Aligner, TokenizerPair

METRIC_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
EDGE_CASE_STRINGS = [
    *" \n\t\r\x00\x1c\x85\xa0  　᠎﻿�",
    *"aZ7.'é…漢🙂́à",
    *[
        "  ",
        "'s",
        "the",
        "2024",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "=" * 70,
    ],
]


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair.from_folder()


@pytest.fixture(scope="module")
def aligner(pair):
    return Aligner(pair)


def make_reference_aligner(pair):
    a_tokenizer = tokenizers.Tokenizer.from_str(pair.byte_level)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)

    def decode_b_token(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        if b"".join(map(decode_b_token, b_ids)) != f" {text}".encode():
            return []
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        a_ends = list(
            accumulate(len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids)
        )
        b_ends = list(accumulate(len(decode_b_token(token_id)) for token_id in b_ids))
        shared_boundaries = set(a_ends) & set(b_ends)
        groups_by_side = []
        for ids, ends in ((a_ids, a_ends), (b_ids, b_ends)):
            groups_by_side.append([[]])
            for token_id, end in zip(ids, ends):
                groups_by_side[-1][-1].append(token_id)
                groups_by_side[-1] += [[]] * (end in shared_boundaries)
        return list(zip(*groups_by_side))[:-1]

    return align_text


@pytest.fixture(scope="module")
def groups_of(pair):
    return make_reference_aligner(pair)


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_link_counts(alignments):
    return Counter(
        link
        for groups in alignments
        for link in {link for a, b in groups for link in product(a, b)}
    )


def reference_metrics(alignments, counts):
    max_counts = defaultdict(lambda: -1)
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for groups in alignments:
        links = [link for a, b in groups for link in product(a, b)]
        yield (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_counts[link[0]] for link in links),
            sum(counts[link] for link in links),
            format_groups(groups),
        )


@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300), st.integers(0, 300))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(values, n_keys):
    keys, unknown_keys = np.split(np.array(list(values), np.int64), [n_keys])
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(len(keys)))
    assert (perfect_hash.keys[perfect_hash.slots(keys)] == keys).all()
    assert (perfect_hash.slots(unknown_keys) == -1).all()


def test_hash_uses_under_four_bits_per_key():
    assert 64 * len(PerfectHash.of(np.arange(100_000) << 32).bits) < 4 * 100_000


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*EDGE_CASE_STRINGS, *" " * 9, "▁"])).map("".join),
        max_size=5,
    )
)
def test_per_word_alignment_matches_whole_text_alignment(aligner, groups_of, texts):
    actual = aligner.align(pa.array(texts, pa.string())).groups().to_pylist()
    assert actual == [format_groups(groups_of(text)) for text in texts]


def test_lexicon_size_limit_does_not_affect_alignment(pair, groups_of, monkeypatch):
    monkeypatch.setattr(token_groups, "_MAX_LEXICON_BYTES", 300)
    aligner = Aligner(pair)
    for text in ("one two", "two three four five six seven", "seven one"):
        assert aligner.align(pa.array([text])).groups()[0].as_py() == format_groups(
            groups_of(text)
        )


def test_aligns_whole_text_when_tokenizer_does_not_split_words(pair):
    config = json.loads(pair.byte_level)
    config["pre_tokenizer"]["use_regex"] = False
    no_split_pair = replace(pair, byte_level=json.dumps(config))
    text = "it's  2 b.\n\nor not"
    [actual] = Aligner(no_split_pair).align(pa.array([text])).groups().to_pylist()
    assert actual == format_groups(make_reference_aligner(no_split_pair)(text))


def test_large_group_is_counted_without_materializing_links(aligner, groups_of):
    text = "x" + "=" * 400_000
    n_links = sum(len(a) * len(b) for a, b in groups_of(text))
    assert aligner.align(pa.array([text])).sizes()[-1] == [n_links]


def test_link_counts_and_metrics_match_reference(spark, pair, groups_of):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*EDGE_CASE_STRINGS, *" " * 9], k=30)) for _ in range(60)
    ]
    texts += [None, "", " ", "a ▁ b", "same text", "same text", "long text, " * 60_000]
    docs = documents(spark, [(n % 50 or None, text) for n, text in enumerate(texts)])
    counts = count_links(docs.repartition(5), pair, pairs_per_shard=30, fan_in=2)
    expected = reference_link_counts(map(groups_of, texts))
    assert counts.n_shards > 3 and counts.n_pairs == len(expected)
    assert {
        (r.a_id, r.b_id): r.n_documents for r in counts.table().collect()
    } == expected

    texts.append("words that were never counted")
    docs = docs.union(documents(spark, [(1, texts[-1])])).withColumn("n_a", docs.text)
    metrics = dict(zip(texts, reference_metrics(map(groups_of, texts), expected)))
    for limit in (counts.n_pairs, 0):
        actual = align_tokens(docs, counts, max_broadcast_pairs=limit).collect()
        assert Counter(row.text for row in actual) == Counter(texts)
        assert all(
            tuple(row[name] for name in METRIC_COLUMNS) == metrics[row.text]
            for row in actual
        )
        assert_columns_preserved(actual)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "▁")]], ids=["no rows", "no tokens"]
)
def test_corpus_without_token_pairs(spark, pair, rows):
    docs = documents(spark, rows)
    actual = (
        align_tokens(docs, count_links(docs, pair)).select(METRIC_COLUMNS).collect()
    )
    assert list(map(tuple, actual)) == [(0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_aligned_tokens_query_matches_reference(spark, data_root, groups_of):
    folder = str(data_root / "sf0.001")
    docs = sorted(queries.read_corpus(spark, folder).collect())
    alignments = [groups_of(doc.text) for doc in docs]
    expected = [
        (doc.doc_id, *metrics, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc, (*metrics, groups) in zip(
            docs, reference_metrics(alignments, reference_link_counts(alignments))
        )
    ]
    assert (
        sorted(map(tuple, queries.aligned_tokens(spark, folder).collect())) == expected
    )
