"""Test secret scanning. All passwords and keys in this file are fake."""

from functools import cache
from math import log10

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, documents
from tidecast.llm.guesses import (
    find_min_cost_segments,
    guess_cost,
    find_pattern_matches,
)
from tidecast.llm.secret_scan import frequent_words, scan_secrets

RANKS = {"password": 1, "summer": 20, "horse": 300}


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("remmus", ["word"]),
        ("Summer1987-06-15", ["word", "date"]),
        ("horsehorsehorse", ["repeat"]),
        ("zxcvbnm,.abcdefgh", ["walk", "walk"]),
        ("k9#Vpassword", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation(value, patterns):
    assert [
        segment.pattern for segment in find_min_cost_segments(value, RANKS)
    ] == patterns


@given(
    st.lists(
        st.sampled_from(["horse", "1999", "qwert", "aaa", "x", "7#", "0102", "İ"]),
        max_size=6,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(fragments):
    value = "".join(fragments)
    matches = list(find_pattern_matches(value, RANKS))

    @cache
    def min_cost(start):
        candidates = [(end, end - start) for end in range(start + 1, len(value) + 1)]
        candidates += [
            (match.end, match.cost) for match in matches if match.start == start
        ]
        return min(
            (
                c + (end < len(value)) * log10(5) + min_cost(end)
                for end, c in candidates
            ),
            default=0,
        )

    assert guess_cost(value, RANKS) == pytest.approx(min_cost(0))


def test_detects_secret_kinds_and_spans(spark):
    access_key = "AKIA" + "X7" * 7
    hex_key = "0a1b" * 4
    cases = {
        f'😀 Token = "{hex_key}"': [
            ("assign", f'Token = "{hex_key}'),
            ("hex", hex_key),
        ],
        f"{access_key} {access_key[:-1]} {hex_key[1:]}": [("access", access_key)],
        "API_KEY:xxxxxxxxxxxx apikey=xxxxxxxxxxx": [("assign", "API_KEY:xxxxxxxxxxxx")],
        "my password is k9#Vt2qLw.": [("credential", "k9#Vt2qLw")],
        "pwd='t8 Rq!v3Zm' --token Hx7pL2wq9": [
            ("credential", "t8 Rq!v3Zm"),
            ("credential", "Hx7pL2wq9"),
        ],
        "db://admin:r7Gk2!pXv@host": [("credential", "r7Gk2!pXv")],
        "pwd: changeme, pwd: Summer2024, pwd: qwertyuiop, pwd: ${DB_PASSWORD}": [],
        "the password is unguessable": [],
        "x" * 2_000_000 + f" {access_key}": [("access", access_key)],
        "": [],
        None: [],
    }
    docs = documents(spark, [(None, text) for text in cases for _ in range(2)])
    rows = scan_secrets(docs, ["unguessable"]).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        assert [(s.kind, row.text[s.start : s.end]) for s in row.secrets] == cases[
            row.text
        ]
    assert_columns_preserved(rows)


def test_frequent_words_ranks_words_and_excludes_keys(spark):
    docs = documents(
        spark, [(1, "Two two, one ONE one bee bee k3y9 k3y9 once"), (2, None)]
    )
    assert frequent_words(docs) == ["one", "bee", "two"]
    assert frequent_words(docs, 2) == ["one", "bee"]


@pytest.mark.parametrize(
    ("text", "words"),
    [
        ("pwd: {0}, yes {0}. Hello hello", ["hello"]),
        ("Hello {1}, pwd: {0}", ["hello", "pwd"]),
    ],
)
def test_detects_password_in_exact_and_near_duplicates(spark, text, words):
    password = "xkqjzvwmtrbl"  # Fake test credential.
    docs = documents(
        spark, [(doc_id, text.format(password, doc_id)) for doc_id in range(20)]
    )
    vocabulary = frequent_words(docs)
    assert vocabulary == words
    rows = scan_secrets(docs, vocabulary).collect()
    assert [[row.text[s.start : s.end] for s in row.secrets] for row in rows] == [
        [password]
    ] * 20


def test_empty_input(spark):
    docs = documents(spark, [])
    assert scan_secrets(docs, frequent_words(docs)).collect() == []


def test_long_value_is_scored_without_truncation(spark):
    value = "z" * 30_000 + "k9#Vt2qLw"
    [row] = scan_secrets(
        documents(spark, [(1, f"pwd: {value} or pwd: {value[:-9]}")])
    ).collect()
    assert [span[:3] for span in row.secrets] == [("credential", 5, 5 + len(value))]
