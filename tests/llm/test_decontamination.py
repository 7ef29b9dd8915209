"""Tests for decontamination: injected items, Hamming-radius recall and exact similarity scores."""

import math
import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tidecast.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_contamination,
    join_within_hamming_radius,
)


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def test_flags_injected_items_but_not_clean_texts(spark):
    rng = random.Random(9)
    item, question, answers, template = (words(rng, n) for n in (104, 12, 30, 14))
    suffixes = [words(rng, 40) for _ in range(2)]
    items = [
        (1, item),
        (1, item),
        (2, [*question, "\n", *answers]),
        (3, ["too", "short"]),
    ]
    items += [(4, template + suffixes[0]), (None, template + suffixes[1])]
    benchmark = create_benchmark_df(
        spark, [*((n, " ".join(text)) for n, text in items), (6, None), (7, "")]
    )

    def pad_passage(passage, n_before=20):
        return " ".join([*words(rng, n_before), *passage, *words(rng, 20)])

    # The template's ten shingles occur in two items, so each has weight 591 instead of 1000.
    last_word_changed_score = (5_910 + 39_000) / (5_910 + 41_000)
    cases = {
        pad_passage(item): [(1, 1.0, 20, 104)],
        pad_passage(item, 100_000): [(1, 1.0, 100_000, 104)],
        "!! ".join(item).upper(): [(1, 1.0, 0, 104)],
        pad_passage([*item[:50], "other", *item[51:]]): [(1, 95 / 105, 20, 104)],
        " ".join(item[:-4]): [(1, 96 / 104, 0, 104)],
        pad_passage(question + item): [(1, 1.0, 32, 104), (2, 1.0, 20, 12)],
        pad_passage(template + suffixes[0][:-1], 0): [
            (4, last_word_changed_score, 0, 54)
        ],
        pad_passage(template + suffixes[1]): [(None, 1.0, 20, 54)],
        pad_passage(item[:70]): [],
        pad_passage(template): [],
        pad_passage(item[::-1]): [],
        "too short": [(3, 1.0, 0, 2)],
        "": [],
        None: [],
    }
    docs = documents(
        spark, [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    )
    actual = find_contamination(docs, benchmark).collect()
    assert len(actual) == 3 * len(cases)
    for row in actual:
        assert [tuple(leak) for leak in row.leaks] == cases[row.text]
        assert row.contaminated == bool(cases[row.text])
    assert_columns_preserved(actual)


def test_detects_short_items_and_items_without_spaces(spark):
    # These benchmark items are synthetic.
    cjk_text = "哪一座山在冬天最高"
    items = ["Zorblat", "Who built Quux Tower?", cjk_text, "青山", "?!"]
    cases = {
        "a ZORBLAT, and a zorblat": [(0, 1.0, 1, 1)],
        "so who built quux tower": [(1, 1.0, 1, 4)],
        "Who built Quux Tower? Zorblat.": [(0, 1.0, 4, 1), (1, 1.0, 0, 4)],
        cjk_text: [(2, 1.0, 0, 9)],
        f"abc请问{cjk_text}呢是青山吗": [(2, 1.0, 3, 9), (3, 1.0, 14, 2)],
        "zorblats who built the quux tower": [],
        "who built quux": [],
        "?!": [],
        None: [],
    }
    docs = documents(spark, list(enumerate(cases)))
    benchmark = create_benchmark_df(spark, list(enumerate(items)))
    actual = find_contamination(docs, benchmark).collect()
    assert {row.text: list(map(tuple, row.leaks)) for row in actual} == cases
    clean_rows = decontaminate(docs, benchmark).collect()
    assert {row.text for row in clean_rows} == {
        text for text, leaks in cases.items() if not leaks
    }


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, n_blocks=4)])
def test_blocking_finds_all_fingerprints_within_hamming_radius(spark, matching):
    rng = random.Random(10)
    items = [rng.getrandbits(64) for _ in range(20)]
    windows = [
        item ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        for item in items
        for n_flips in [0, *[matching.radius] * 10, matching.radius + 1]
    ]

    def create_spans_df(fingerprints):
        rows = [
            (span_id, 9, bits - (bits >> 63 << 64))
            for span_id, bits in enumerate(fingerprints)
        ]
        return spark.createDataFrame(rows, "span_id long, length int, simhash long")

    actual = join_within_hamming_radius(
        create_spans_df(windows), create_spans_df(items), matching
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (w, i)
        for w, window in enumerate(windows)
        for i, item in enumerate(items)
        if (window ^ item).bit_count() <= matching.radius
    ]


def brute_force_leaks(texts, items):
    """Yield the best-matching window for each text and item pair with similarity of at least 0.8.

    Each result is ``(doc ID, item ID, similarity, word offset, word count)``.
    """

    def get_shingles(passage):
        return list(zip(*(passage[n:] for n in range(5))))

    doc_freq = Counter(shingle for item in items for shingle in set(get_shingles(item)))

    def sum_weights(counts):
        return sum(
            n * math.ceil(1000 / (1 + math.log(doc_freq[s] or 1)))
            for s, n in counts.items()
        )

    for doc_id, text in enumerate(map(get_shingles, texts)):
        for item_id, item in enumerate(Counter(get_shingles(item)) for item in items):
            size = item.total()
            padded = text + list(range(size - len(text)))
            windows = [
                Counter(padded[i : i + size]) for i in range(len(padded) - size + 1)
            ]
            scores = [
                sum_weights(window & item) / sum_weights(window | item)
                for window in windows
            ]
            if max(scores) >= 0.8:
                yield doc_id, item_id, max(scores), scores.index(max(scores)), size + 4


def test_leaks_match_brute_force(spark):
    rng = random.Random(14)
    templates = [words(rng, 12) for _ in range(2)]
    items = [templates[0] + words(rng, 24) for _ in range(12)]
    items += [templates[1] + words(rng, 40 + n) for n in range(12)]
    items += [words(rng, 6) * 9, ["la"] * 30]
    passages = [templates[1] + item[12:] for item in items[:4]]
    passages += [
        apply_random_edits(rng, item, rng.randrange(3))
        for item in items
        for _ in range(2)
    ]
    passages += [items[-2] * 2, ["la"] * 90, items[20][:-3], items[21] + items[21][5:]]
    texts = [
        words(rng, rng.randrange(9)) + passage + words(rng, rng.randrange(9))
        for passage in passages
    ]
    expected = set(brute_force_leaks(texts, items))

    def collect_leaks(config):
        docs = documents(spark, list(enumerate(map(" ".join, texts))))
        benchmark = create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
        rows = find_contamination(docs, benchmark, config).collect()
        return {(row.doc_id, *leak) for row in rows for leak in row.leaks}

    assert (
        len(expected) > 30
        and collect_leaks(MatchConfig(radius=64, n_blocks=64)) == expected
    )
    default_radius_leaks = collect_leaks(MatchConfig())
    assert default_radius_leaks <= expected and len(default_radius_leaks) >= 0.9 * len(
        expected
    )


def test_detects_item_with_template_from_items_of_different_length(spark):
    rng = random.Random(15)
    suffix = words(rng, 4)
    templates = [words(rng, 10) + suffix for _ in range(2)]
    questions = [words(rng, 36) for _ in range(30)]
    items = [templates[0] + question for question in questions]
    items += [templates[1] + words(rng, 70) for _ in range(30)]
    docs = documents(
        spark, [(n, " ".join(templates[1] + questions[n])) for n in range(10)]
    )
    result_df = find_contamination(
        docs, create_benchmark_df(spark, list(enumerate(map(" ".join, items))))
    )
    assert all(
        [leak.item_id for leak in row.leaks] == [row.doc_id]
        for row in result_df.collect()
    )


def test_flags_very_long_item_but_not_common_short_item(spark):
    rng = random.Random(16)
    long_item = words(rng, 20_000)
    rows = [(n, f"text {n} is in here") for n in range(20)]
    rows += [
        (20, "in zorblat"),
        (21, " ".join(words(rng, 9_000) + long_item + words(rng, 9_000))),
    ]
    benchmark = create_benchmark_df(
        spark, [(1, "in"), (2, "zorblat"), (3, " ".join(long_item))]
    )
    actual = sorted(find_contamination(documents(spark, rows), benchmark).collect())
    assert [row.contaminated for row in actual] == [False] * 20 + [True] * 2
    assert [[leak.item_id for leak in row.leaks] for row in actual[19:]] == [
        [1],
        [1, 2],
        [3],
    ]
    assert tuple(actual[-1].leaks[0]) == (3, 1.0, 9_000, 20_000)


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five six")]
    docs = documents(spark, rows)
    assert (
        decontaminate(docs, create_benchmark_df(spark, [])).collect() == docs.collect()
    )
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
