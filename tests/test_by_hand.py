"""Small tests with hand-computed expected results, focusing on edge cases."""

from datetime import datetime

import pytest

from tests.builders import (
    KEY,
    make_bar,
    day,
    make_csv_line_rows,
    create_df,
    collect_sorted_rows,
    series,
)
from tidecast.jobs.exploration import explore_prices
from tidecast.jobs.yearly import compare_uploads
from tidecast.operators import diagnostics, features, metrics, prices, splits
from tidecast.plans import yearly
from tidecast.sources.datasets import Datasets

NAN = float("nan")


def folder(spark, **files):
    lines_by_path = {f"data/{name}.csv": lines for name, lines in files.items()}
    return Datasets(create_df(spark, "csv_lines", make_csv_line_rows(lines_by_path)))


def collect_rows_by_file(df, *columns):
    return [
        (path[5:-4], *values)
        for path, *values in collect_sorted_rows(df, "file_path", *columns)
    ]


def forecasts(spark, *rows):
    return create_df(
        spark, "stored_forecasts", [("a", "m", day(o), day(d), f) for o, d, f in rows]
    )


def test_coalesce_sources_takes_full_history_from_first_matching_feed_and_symbol(spark):
    bar_rows = [
        make_bar(1, "A", day(0), 1.0),
        make_bar(2, "A", day(1), 2.0, "local"),
        make_bar(3, "Bb", day(9000), 3.0),
        make_bar(4, "BB", day(9000), 4.0, "local"),
        make_bar(5, "bb", day(0), 5.0, "local"),
        make_bar(6, "C", None, 6.0),
        make_bar(7, "c.us", day(0), 7.0, "secondary"),
    ]
    tickers_df = create_df(spark, "ticker string", [("A",), ("Bb",), ("C",), ("D",)])
    result_df = prices.coalesce_sources(
        tickers_df, create_df(spark, "price_bars", bar_rows)
    )
    assert collect_sorted_rows(result_df, "ticker", "close_price") == [
        ("A", 1),
        ("Bb", 4),
        ("C", 7),
    ]


def test_series_eligibility_at_boundaries(spark):
    df = series(spark, a=[1] * 29, b=[None] * 12 + [1] * 18, c=[None] * 13 + [1] * 17)
    assert collect_sorted_rows(
        splits.check_series_eligibility(df, KEY, "ds", "y", warm_up=7)
    ) == [
        ("a", 29, 2, 20, "too_short"),
        ("b", 30, 3, 8, "ok"),
        ("c", 30, 3, 7, "insufficient_features"),
    ]


def test_missing_prediction_features_default_to_zero(spark):
    df = series(spark, a=[4, 5], b=range(1, 8))
    assert collect_sorted_rows(
        features.prediction_features(df, KEY, features.COMPACT)
    ) == [
        ("a", day(2), 5, 0, 0, 2),
        ("b", day(7), 7, 1, 4, 0),
    ]


def test_sequence_windows_are_scaled_using_only_training_rows(spark):
    windows_df = features.sequence_windows(series(spark, a=[2, 4, 6, 10, 18]), KEY, 3)
    assert collect_sorted_rows(
        windows_df, "ds", "is_validation", "inputs", "target"
    ) == [
        (day(3), False, [0, 0.25, 0.5], 1),
        (day(4), True, [0.25, 0.5, 1], 2),
    ]


def test_autocorrelation_skips_gaps_and_is_null_for_constant_series(spark):
    result_df = diagnostics.autocorrelation(
        series(spark, a=[1, 3, None, 1, 3], b=[2, 2]), KEY, 3
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 1, 2, -0.5),
        ("a", 2, 1, -0.25),
        ("a", 3, 2, 0.5),
        ("b", 1, 1, None),
        ("b", 2, 0, None),
        ("b", 3, 0, None),
    ]


def test_missing_report_breaks_longest_gap_ties_by_earliest_date(spark):
    rows = [
        ("a", day(offset), y) for offset, y in [(0, 1.0), (0, NAN), (3, None), (6, 1.0)]
    ]
    df = create_df(spark, "daily_series", [*rows, ("a", None, 1.0), ("b", None, None)])
    assert collect_sorted_rows(diagnostics.missing_report(df, KEY, "ds", "y")) == [
        ("a", 5, 1, 2, day(0), day(6), 4, 2, day(1)),
        ("b", 1, 1, 1, None, None, 0, 0, None),
    ]


def test_return_distribution_skips_zero_denominator_and_puts_max_in_last_bin(spark):
    result_df = diagnostics.return_distribution(
        series(spark, a=[1, 2, 2, 0, 5]), KEY, bins=2
    )
    assert collect_sorted_rows(result_df) == [
        ("a", 0, -1, 1, 0, 1, 0),
        ("a", 1, 0, 2, 0, 1, 0),
    ]


def test_error_histogram_includes_empty_bins(spark):
    rows = [("a", "m", 1.0), ("b", "m", 1.5), ("c", "m", 4.0)]
    scores_df = create_df(
        spark, "series_id string, model_name string, mae double", rows
    )
    histogram = collect_sorted_rows(metrics.error_histogram(scores_df, KEY, bins=3))
    assert histogram == [("m", 0, 1, 2, 2), ("m", 1, 2, 3, 0), ("m", 2, 3, 4, 1)]


def test_forecast_bias_with_one_day_lag(spark):
    lagged_df = forecasts(
        spark, (0, 1, 2.0), (0, 2, 5.0), (0, 2, 5.0), (0, 3, 2.0), (0, 4, NAN)
    )
    [row] = collect_sorted_rows(
        metrics.forecast_bias(lagged_df, series(spark, a=[2, 5, 2, 5, 2]), KEY)
    )
    assert row == pytest.approx(("a", "m", 3, -1, -1, 1))


def test_error_by_horizon_requires_non_null_value_at_origin(spark):
    forecasts_df = forecasts(
        spark, (0, 0, 9.0), (0, 1, 13.0), (0, 2, 11.0), (1, 2, 13.0), (3, 4, 0.0)
    )
    result_df = metrics.error_by_horizon(
        forecasts_df, series(spark, a=[10, 14, 10, None, 7]), KEY
    )
    assert collect_sorted_rows(result_df) == [
        ("m", 1, 2, 2, 4, 0.5),
        ("m", 2, 1, 1, 0, None),
    ]


def test_dated_observations_override_manual_totals_even_in_years_without_data(
    spark, tmp_path
):
    manual_rows = [
        (1, "a", 2020, 99.0, 1),
        (2, "b", 2019, -8.0, 4),
        (3, "b", 2020, 1.0, 0),
    ]
    tables = {
        "observations": [(1, "a", datetime(2019, 5, 1), 3.0)],
        "yearly_entries": manual_rows,
    }
    for name, rows in tables.items():
        create_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = yearly.yoy_dated_or_manual(spark, str(tmp_path)).filter(
        "agg = 'avg' AND year < 2021"
    )
    assert collect_sorted_rows(result_df.drop("agg")) == [
        ("a", "dated", 2019, 3, 1, None, None),
        ("a", "dated", 2020, None, 0, None, None),
        ("b", "manual", 2019, -2, 4, None, None),
        ("b", "manual", 2020, 1, 1, 3, 150),
    ]


def test_compare_uploads_uses_yearly_means_of_valid_rows(spark, output):
    rows = [
        "1/1/18,7",
        "1/1/19,0",
        "1/1/20,2 kg",
        "1/1/20,2 kg",
        "2/1/20,5",
        "3/1/21,6",
        "soon,9",
    ]
    result_df = compare_uploads(
        folder(spark, a=["when,what", *rows], b=["x,y", "no,data"]), output
    )
    assert collect_sorted_rows(result_df, "year", "value", "count", "diff", "pct") == [
        (2019, 0, 1, None, None),
        (2020, 3, 3, 3, None),
        (2021, 6, 1, 3, 100),
        *[(year, None, 0, None, None) for year in (2022, 2023, 2024)],
    ]


def test_explore_prices_reports_statistics_for_five_day_series(spark, output):
    # Forward-filled closes are 1, 2, 2, 2, 3: deviations -1, 0, 0, 0, 1 and returns 1, 0, 0, 0.5.
    closes = {0: 1.0, 1: 2.0, 3: NAN, 4: 3.0}
    bars_df = create_df(
        spark, "price_bars", [make_bar(i, "A", day(i), y) for i, y in closes.items()]
    )
    [report] = explore_prices(bars_df, output).collect()
    assert (report.n_days, report.n_missing, report.longest_gap) == (5, 2, 2)
    assert (report.acf_1, report.acf_7, report.weekly_swing) == (0, None, None)
    return_stats = (report.mean_return, report.std_return, report.median_return)
    assert return_stats == pytest.approx((0.375, (0.6875 / 3) ** 0.5, 0.25))
