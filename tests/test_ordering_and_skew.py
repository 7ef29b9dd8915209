"""Tests that splitting a skewed key redistributes work without changing the result."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from tests.builders import create_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tidecast.operators import ordering
from tidecast.operators.features import SHORT, build_raw_features
from tidecast.operators.skew import salted_join, top_k_per_key

KEYS, ORDER = ["key"], ["tick", "seq"]


@pytest.fixture(autouse=True)
def tiny_blocks(monkeypatch):
    """Reduce the block size so that many blocks have fewer rows than the feature lookback."""
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 4)
    monkeypatch.setattr(ordering, "BLOCKS_PER_TASK", 30)


@pytest.fixture(scope="module")
def records():
    """Skewed rows with one hot key, mostly at a single tick, and a long run of null values."""
    rng = random.Random(1)
    rows = []
    for seq in range(600):
        key = rng.choice(["hot"] * 12 + ["a", "b", f"single {seq}"])
        value = None if 100 < seq < 300 or rng.random() < 0.3 else rng.uniform(-9, 9)
        rows.append((key, rng.choice([5, 5, 5, rng.randrange(10)]), seq, value))
    return rows


@pytest.fixture(scope="module")
def table(spark, records):
    return create_df(spark, "key string, tick int, seq bigint, y double", records)


def group_by_series(records):
    return [list(rows) for _, rows in groupby(sorted(records), key=lambda row: row[0])]


def test_positions_are_contiguous_across_blocks(table, records):
    expected = [
        (*row, position)
        for rows in group_by_series(records)
        for position, row in enumerate(rows)
    ]
    assert collect_sorted_rows(ordering.sort_series(table, KEYS, ORDER)) == expected


def test_forward_fill_propagates_across_all_null_blocks(table, records):
    expected = []
    for rows in group_by_series(records):
        last_value = None
        for *row_key, value in rows:
            last_value = last_value if value is None else value
            expected.append(
                (*row_key, last_value, value is None and last_value is not None)
            )
    assert (
        collect_sorted_rows(ordering.forward_fill(table.repartition(3), KEYS, ORDER))
        == expected
    )


def test_lookback_matches_single_window_per_series(table):
    lags = SHORT.lags_needed(Window.partitionBy(*KEYS).orderBy(*ORDER), "y")
    expected_df = SHORT.from_lags(table.withColumns(lags))
    assert_same_rows(build_raw_features(table, KEYS, ORDER, "y", SHORT), expected_df)


def test_window_partitions_stay_small_when_many_rows_share_a_tick(table):
    numbered_df = ordering.with_lookback(
        table, KEYS, ORDER, 1, lambda window: {"n": row_number().over(window)}
    )
    assert numbered_df.agg(F.max("n")).first()[0] < 60


@pytest.mark.parametrize("k", [3, 1001])
def test_latest_rows_match_with_and_without_salting(table, records, k):
    latest_rows = [rows[::-1][:k] for rows in group_by_series(records)]
    expected = [
        (*row, rank) for rows in latest_rows for rank, row in enumerate(rows, 1)
    ]
    assert collect_sorted_rows(
        ordering.get_latest_rows(table, KEYS, ORDER, k)
    ) == sorted(expected)


def test_top_k_without_keys_ranks_globally(table):
    top_df = top_k_per_key(table.repartition(5), [], [desc("seq")], 2)
    assert collect_sorted_rows(top_df, "rank", "seq") == [(1, 599), (2, 598)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, how):
    lookup_df = create_df(
        spark, "key string, tag int", [("hot", 1), ("hot", 2), ("a", 3), ("absent", 4)]
    )
    joined_df = salted_join(
        table, lookup_df, KEYS, salt_by=["seq"], how=how, rows_per_salt=20
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        table.join(lookup_df, KEYS, how)
    )


def test_salted_join_splits_keys_skewed_on_both_sides(spark, table):
    tags = [(key, tag) for key in ("hot", "a") for tag in range(50)]
    lookup_df = create_df(spark, "key string, tag int", tags)
    joined_df = salted_join(
        table,
        lookup_df.hint("merge"),
        KEYS,
        salt_by=["seq"],
        lookup_salt_by=["tag"],
        rows_per_salt=20,
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        table.join(lookup_df, KEYS)
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and all(
        "_salt" in line and "_lookup_salt" in line for line in shuffles
    )


def test_salted_join_rejects_join_types_that_duplicate_lookup_rows(table):
    with pytest.raises(ValueError, match="full"):
        salted_join(table, table, KEYS, salt_by=["seq"], how="full")
