"""Test line deduplication against a brute-force pairwise Jaccard comparison."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, split, transform, xxhash64

from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    words,
)
from tidecast.llm import line_dedup
from tidecast.llm.line_dedup import remove_similar_lines
from tidecast.llm.scratch import ScratchSpace


def brute_force_dedup(texts, threshold):
    seen = []
    for text in texts:
        lines, retained = text.split("\n"), []
        for line in lines:
            tokens = set(line.lower().split())
            if not tokens or all(
                len(tokens & prev) < threshold * len(tokens | prev) for prev in seen
            ):
                retained.append(line)
            seen.append(tokens)
        yield "\n".join(retained), len(lines), len(lines) - len(retained)


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["single tokens", "in twos and salted"]
)
@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_dedup_matches_brute_force(spark, monkeypatch, threshold, crowded):
    limits = {
        "_FREQUENT": 13,
        "_MAX_PAIRED_SET": 20,
        "_SETS_PER_SALT": 9,
        "_HOLDERS_PER_SALT": 9,
    }
    for name, limit in limits.items() if crowded else ():
        monkeypatch.setattr(line_dedup, name, limit)
    rng = random.Random(7)
    base_lines = [words(rng, size, 300) for size in (1, 4, 5, 9, 10, 20, 40, 40, 300)]
    lines = [
        apply_random_edits(rng, base, rng.randrange(len(base) // 3 + 1))
        for base in base_lines
        for _ in range(70)
    ]
    lines += [words(rng, rng.randrange(8), 9) for _ in range(300)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[i : i + 6])) for i in range(0, len(lines), 6)
    ]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    actual = sorted(
        remove_similar_lines(documents(spark, rows), float(threshold)).collect()
    )
    expected = list(brute_force_dedup(texts, Fraction(threshold)))
    assert [(row.text, row.n_lines, row.n_removed) for row in actual] == expected
    assert_columns_preserved(actual)


def test_edge_case_rows(spark):
    long_line = words(random.Random(8), 50_000)
    multiline_text = "\n".join(f"line{i}" for i in range(20_000))
    cases = [
        (1, "a b c d\n\n  \nA\tB  c d e\r\nb c d e\nx", "a b c d\n\n  \nx", 6, 2),
        *[(2, "twice\nx\n", "twice\n", 3, 1)] * 2,
        (None, "twice\nlast", "last", 2, 1),
        (3, None, None, 0, 0),
        (4, "", "", 0, 0),
        (5, " ".join(long_line), " ".join(long_line), 1, 0),
        (6, " ".join(long_line[2_000:]), "", 1, 1),
        (7, multiline_text + "\nline7", multiline_text, 20_001, 1),
    ]
    deduped_df = remove_similar_lines(documents(spark, [case[:2] for case in cases]))
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert Counter(map(tuple, actual)) == Counter(
        (case[0], *case[2:]) for case in cases
    )


def test_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).collect() == []


def test_rarity_table_is_built_with_eight_buckets_per_row(spark, monkeypatch):
    sizes, original = [], line_dedup.bucket_table
    monkeypatch.setattr(
        line_dedup, "bucket_table", lambda df, n: sizes.append(n) or original(df, n)
    )
    text = " ".join(f"w{freq}" for freq in range(1, 80) for _ in range(freq))
    texts = documents(spark, [(1, text)]).withColumn("key", lit(b"a"))
    with ScratchSpace(spark, "rarity") as scratch:
        table, n_buckets = line_dedup._build_rarity_table(texts, scratch)
        levels = table.first().table
    hashes = texts.select(transform(split("text", " "), lambda word: xxhash64(word)))
    counts = Counter(token_hash % n_buckets for token_hash in hashes.first()[0])
    assert levels == [
        math.ceil(2 * math.log2(counts[bucket] or 1)) for bucket in range(n_buckets)
    ]
    assert sizes == [n_buckets // 8]


def test_token_counts_and_sets_share_one_input_scan(spark):
    docs = documents(spark, [(1, "a b c d e\nx"), (2, "a b c d\ny")]).select(
        "doc_id", "text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    deduped_df = remove_similar_lines(docs.mapInArrow(count_rows, docs.schema))
    # The second scan fetches the lines that have candidate matches.
    assert rows_read.value == 2 * docs.count()
    assert [row.text for row in deduped_df.orderBy("doc_id").collect()] == [
        "a b c d e\nx",
        "y",
    ]


def test_bitmap_filter_prunes_postings_with_no_similar_indexed_set(spark):
    schema = "set_id long, token long, size long, bits long"
    index_df = spark.createDataFrame(
        [(1, 7, 10, 0b001111), (2, 7, 9, 0b010111)], schema
    )
    candidates = [(3, 7, 8, 0b011111), (4, 7, 8, 0b000001), (5, 7, 8, 0b100011)]
    non_candidates = [(6, 7, 8, 0b100001), (7, 7, 7, 0b000001), (8, 9, 8, 0b001111)]
    postings_df = spark.createDataFrame(candidates + non_candidates, schema)
    with ScratchSpace(spark, "reach") as scratch:
        actual = line_dedup._prune_postings_by_bitmap(
            postings_df, index_df, Fraction(4, 5), scratch
        ).collect()
    assert sorted(map(tuple, actual)) == candidates
