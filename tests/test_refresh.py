"""Tests for incremental merges into stored tables."""

import random

from tests.builders import (
    KEY,
    make_bar,
    bars,
    day,
    create_df,
    collect_sorted_rows,
    series,
)
from tests.compare import assert_same_rows
from tidecast.jobs import refresh
from tidecast.operators.features import COMPACT, build_features
from tidecast.operators.grids import resample
from tidecast.operators.prices import SYMBOL_KEYS, get_daily_close_prices, load_prices


def make_incremental_loads(n_loads):
    """Split sparse points from many series into loads that extend, revise and nullify each other."""
    rng = random.Random(4)
    values = [None, 1.0, 2.5, 7.0]
    points = [
        (seq, f"S{rng.randrange(30)}", day(rng.randrange(25)), rng.choice(values))
        for seq in range(300)
    ]
    rng.shuffle(points)
    return points, [points[start::n_loads] for start in range(n_loads)]


def test_incremental_grid_matches_full_rebuild(spark, tmp_path):
    schema = "seq bigint, series_id string, ts date, reading double"
    points, loads = make_incremental_loads(3)
    grid = refresh.DailyGrid(spark, str(tmp_path), KEY)
    for load_id, load in enumerate(loads):
        grid.merge(create_df(spark, schema, load), "ts", "reading", str(load_id))
    rebuilt_df = resample(create_df(spark, schema, points), KEY, "ts", "reading")
    assert_same_rows(grid.read().drop("total"), rebuilt_df)


def test_incremental_features_match_full_rebuild(spark, tmp_path):
    def create_bars_df(points):
        return create_df(spark, "price_bars", [make_bar(*point) for point in points])

    points, loads = make_incremental_loads(3)
    table = refresh.PriceFeatures(spark, str(tmp_path))
    for load_id, load in enumerate(loads):
        table.merge(create_bars_df(load), str(load_id))
    rebuilt_df = build_features(
        get_daily_close_prices(load_prices(create_bars_df(points)), SYMBOL_KEYS),
        SYMBOL_KEYS,
        COMPACT,
    )
    merged_df = table.read("2").drop("change")
    assert_same_rows(merged_df, rebuilt_df.withColumnRenamed("roll_mean_7", "roll_7"))


def test_late_load_merge_is_idempotent_and_writes_only_changed_days(spark, tmp_path):
    grid = refresh.DailyGrid(spark, str(tmp_path), KEY)
    grid.merge(series(spark, a=[1, 2, None, 4], other=[9]), "ds", "y", "first")
    late_df = create_df(
        spark, "daily_series", [("a", day(1), 4.0), ("a", day(-2), 0.0)]
    )
    for _ in range(2):
        grid.merge(late_df, "ds", "y", "late")
    merged_rows = collect_sorted_rows(
        grid.read().filter("series_id = 'a'"), "ds", "n_readings", "y"
    )
    assert [row[1:] for row in merged_rows] == [
        (1, 0),
        (0, 0),
        (1, 1),
        (2, 3),
        (0, 3),
        (1, 4),
    ]
    [version_dir] = tmp_path.glob("*late")
    assert collect_sorted_rows(spark.read.parquet(str(version_dir)), "ds") == [
        (day(offset),) for offset in (-2, -1, 1, 2)
    ]


def test_revised_bar_flags_dependent_rows_even_if_merged_twice(spark, tmp_path):
    table = refresh.PriceFeatures(spark, str(tmp_path))
    table.merge(bars(spark, A=range(12)), "first")
    load_df = create_df(
        spark,
        "price_bars",
        [make_bar(98, "A", day(2), 50.0), make_bar(99, "A", day(12), 1.0)],
    )
    for _ in range(2):
        table.merge(load_df, "second")
    changes = [
        change
        for _, change in collect_sorted_rows(table.read("second"), "ds", "change")
    ]
    assert changes == ["same"] * 2 + ["revised"] * 8 + ["same"] * 2 + ["new"]
