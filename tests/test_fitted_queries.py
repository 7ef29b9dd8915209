"""Queries without a fixed result: their shape, bounds and accuracy on the sample tables."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
import regex

from tests.builders import run_concurrently
from tests.compare import run_sql
from tidecast.plans import (
    datasets,
    datasets_sql,
    diagnostics,
    features_sql,
    forecasting,
    readings_sql,
)
from tidecast.plans.shared_sql import CURRENT_BARS_CTE, SERIES_CTE

QUERIES = [
    forecasting.pooled_training_job,
    datasets.folder_summary_job,
    datasets.raw_folder_forecast_job,
    forecasting.boosted_early_stop,
    forecasting.forest_one_step,
    forecasting.additive_fit,
    forecasting.additive_forecast,
    forecasting.model_store_reload,
    forecasting.holdout_model_comparison,
    forecasting.backtest_recursive_resumable,
    forecasting.backtest_additive,
    forecasting.backtest_pooled,
    forecasting.series_summary_job,
    forecasting.pooled_forecast,
    forecasting.custom_model_job,
    forecasting.trend_changepoints,
    forecasting.shared_season_forecast,
    forecasting.pooled_forest_forecast,
    forecasting.recurrent_forecast,
    forecasting.recurrent_validation,
    diagnostics.return_quantiles_approx,
]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Look up a query's rows by its name."""

    def run(query):
        return query(spark, data_dir).toArrow().to_pandas(date_as_object=False)

    finished = run_concurrently(
        {query.__name__: partial(run, query) for query in QUERIES}
    )
    return lambda name: finished[name].result()


@pytest.fixture(scope="module")
def sql(data_dir):
    return lambda statement: run_sql(statement, data_dir).to_pandas(
        date_as_object=False
    )


def to_pandas_series(rows, key, time="ds", value="y"):
    return {
        name: own.set_index(time)[value].sort_index() for name, own in rows.groupby(key)
    }


def forward_fill_closes(bars, key, time="trade_date"):
    closes = to_pandas_series(bars, key, time, "close_price")
    return {name: values.asfreq("D").ffill() for name, values in closes.items()}


@pytest.fixture(scope="module")
def daily(sql):
    return to_pandas_series(sql(f"WITH {SERIES_CTE} FROM series"), "series_id")


@pytest.fixture(scope="module")
def closes(sql):
    wanted = "feed = 'primary' AND year(ds) BETWEEN 2015 AND 2023"
    bars = sql(f"WITH {CURRENT_BARS_CTE} FROM bars WHERE {wanted}")
    return forward_fill_closes(bars, "symbol", "ds")


def get_values_with_complete_lags(y, depth):
    """Return the values of the days that have one, as do the ``depth`` days before them."""
    return y[y.rolling(depth + 1).count() == depth + 1]


def get_long_nonconstant_series(series, n_days):
    return [
        name for name, y in series.items() if y.count() >= n_days and y.nunique() > 1
    ]


def assert_majority_true(outcomes):
    outcomes = list(outcomes)
    assert len(outcomes) >= 5 and np.mean(outcomes) > 0.5


def assert_near_range(forecasts, values):
    assert forecasts.between(
        2 * values.min() - values.max(), 2 * values.max() - values.min()
    ).all()


def assert_forecast_follows_history(forecast, history, horizon=30):
    assert list(forecast.index) == list(
        pd.date_range(history.index[-1], periods=horizon + 1)[1:]
    )
    assert np.isfinite(forecast).all()


def check_history_and_forecast(rows, key, expected, warm_up):
    actuals, forecasts = (
        to_pandas_series(rows, key, value=name) for name in ("actual", "forecast")
    )
    assert actuals.keys() == expected.keys()
    for name, y in expected.items():
        np.testing.assert_array_equal(actuals[name].iloc[: len(y)], y)
        future = forecasts[name].iloc[len(y) :]
        assert_forecast_follows_history(future, y, 30 if y.count() > warm_up else 0)
        assert_near_range(future, y)
    assert_majority_true(
        abs(forecasts[name].iloc[-30] - expected[name].iloc[-1])
        <= expected[name].std() / 2
        for name in get_long_nonconstant_series(expected, 365)
    )


def test_file_forecasts_continue_their_history(result, sql):
    expected = to_pandas_series(sql(datasets_sql.FOLDER_SERIES), "file_path")
    check_history_and_forecast(
        result("raw_folder_forecast_job"), "file_path", expected, warm_up=30
    )


def test_early_stopping_splits_like_the_training_table_and_beats_the_mean(
    result, sql, daily
):
    report = result("boosted_early_stop").set_index("series_id")
    split = {
        name: rows
        for name, rows in sql(features_sql.TRAINING_SPLIT).groupby("series_id")
    }
    assert set(report.index) == {name for name, rows in split.items() if len(rows) >= 2}
    for name, row in report.iterrows():
        train, valid = (
            split[name].y[split[name].is_validation == flag] for flag in (False, True)
        )
        assert (row.n_train, row.n_valid) == (len(train), len(valid))
        assert row.baseline_mae == pytest.approx(
            (valid - train.mean()).abs().mean(), abs=1e-9
        )
        assert 0 <= row.n_trees <= 500 and 0 <= row.valid_mae <= row.valid_rmse
    assert_majority_true(
        (report.valid_mae < report.baseline_mae)[
            get_long_nonconstant_series(daily, 365)
        ]
    )


def test_forest_predicts_the_later_days_within_its_targets(result, daily):
    wins = {}
    predictions = to_pandas_series(
        result("forest_one_step"), "series_id", value="prediction"
    )
    for name, predicted in predictions.items():
        complete = get_values_with_complete_lags(daily[name], 7)
        n_train = len(complete) * 4 // 5
        train = complete.iloc[:n_train]
        test = complete.iloc[n_train:]
        assert predicted.index.equals(test.index)
        assert predicted.between(train.min(), train.max()).all()
        wins[name] = (test - predicted).abs().mean() < (
            test - train.mean()
        ).abs().mean()
    assert_majority_true(wins[name] for name in get_long_nonconstant_series(daily, 365))


def test_additive_components_add_up_and_explain_most_variation(result, daily):
    rows, left_over = result("additive_fit"), {}
    np.testing.assert_allclose(rows.fitted, rows.trend + rows.weekly + rows.yearly)
    assert len(rows) == sum(y.count() for y in daily.values() if y.count() >= 2)
    for name, own in rows.groupby("series_id"):
        assert own.groupby(own.ds.dt.weekday).weekly.nunique().max() == 1
        left_over[name] = np.sqrt(np.square(own.y - own.fitted).mean())
        assert left_over[name] <= own.y.std(ddof=0)
    long = get_long_nonconstant_series(daily, 730)
    assert_majority_true(left_over[name] < 0.6 * daily[name].std() for name in long)


def check_first_week(rows, series, eligible, n_days, tolerance):
    forecasts = to_pandas_series(rows, "series_id", value="forecast")
    assert set(forecasts) == {name for name, y in series.items() if eligible(y)}
    for name, forecast in forecasts.items():
        assert_forecast_follows_history(forecast, series[name])
        assert series[name].nunique() > 1 or np.allclose(
            forecast, series[name].iloc[-1]
        )
    assert_majority_true(
        abs(forecasts[name].iloc[:7].mean() - series[name].iloc[-7:].mean())
        <= tolerance * series[name].std()
        for name in forecasts.keys() & get_long_nonconstant_series(series, n_days)
    )


def test_additive_forecasts_start_near_the_last_week(result, sql):
    grids = to_pandas_series(sql(readings_sql.DAILY_GRID), "series_id")
    check_first_week(
        result("additive_forecast"), grids, lambda y: y.count() >= 2, 730, 1.0
    )


@pytest.mark.parametrize(
    ("name", "depth"),
    [
        ("pooled_forecast", 30),
        ("pooled_forest_forecast", 7),
        ("recurrent_forecast", 30),
    ],
)
def test_shared_models_start_near_the_last_week(result, daily, name, depth):
    check_first_week(
        result(name), daily, lambda y: y.iloc[-depth:].count() == depth, 365, 0.5
    )


def test_the_trained_pooled_model_has_leafy_trees_and_beats_last_week(
    result, sql, daily
):
    rows = result("pooled_training_job")
    split = sql(features_sql.TRAINING_SPLIT)
    scales = split[~split.is_validation].groupby("series_id").y.agg(["std", "count"])
    validation = split[split.is_validation].join(scales, "series_id", how="inner")
    rows = rows.merge(
        validation, how="outer", on=["series_id", "ds", "y"], validate="1:1"
    )
    assert len(rows) == len(validation) and np.isfinite(rows.prediction).all()
    assert rows.n_trees.between(1, 500).all() and rows.max_leaves.between(16, 31).all()
    long = rows[(rows["count"] >= 365) & (rows["std"] > 0)]
    ours, naive = (
        ((long.y - long[n]) / long["std"]).abs().mean() for n in ("prediction", "lag_7")
    )
    assert ours < naive


def test_the_supplied_regression_covers_every_stage(result, daily):
    rows = result("custom_model_job")
    folds = result("backtest_pooled")
    assert np.isfinite(rows.prediction).all()
    assert not rows.duplicated(["stage", "series_id", "ds"]).any()
    sizes = rows.stage.value_counts()
    assert sizes["holdout"] == sum(
        min(30, max(1, len(y) // 10)) for y in daily.values()
    )
    assert (
        sizes["forecast"] == 30 * len(daily) and sizes["backtest"] >= folds.n_test.sum()
    )


def test_most_slope_changes_are_exactly_zero(result, daily):
    rows = result("trend_changepoints")
    n_bends = {name: min(25, y.count() * 4 // 5 - 1) for name, y in daily.items()}
    assert dict(rows.groupby("series_id").size()) == {
        k: n for k, n in n_bends.items() if n > 0
    }
    assert np.isfinite(rows[["trend", "slope", "slope_change"]]).all(axis=None)
    assert_majority_true(
        rows.slope_change[rows.series_id.isin(get_long_nonconstant_series(daily, 100))]
        == 0
    )


def test_all_series_share_one_weekly_season_in_their_own_units(result, daily):
    rows = result("shared_season_forecast")
    assert len(rows) == 30 * sum(y.count() >= 2 for y in daily.values())
    np.testing.assert_allclose(rows.forecast, rows.trend + rows.weekly + rows.yearly)
    rows = rows[rows.series_id.isin(get_long_nonconstant_series(daily, 2))]
    shared = rows.weekly / [daily[name].std() for name in rows.series_id]
    assert shared.groupby(rows.ds.dt.weekday).std().max() < 1e-9 < shared.std()


def test_the_network_beats_repeating_the_last_value_on_unseen_days(result, daily):
    scores = result("recurrent_validation").set_index("series_id")
    assert_majority_true(
        (scores.mae < scores.naive_mae)[get_long_nonconstant_series(daily, 365)]
    )


def test_stored_models_predict_what_the_fresh_ones_did(result, daily):
    rows = result("model_store_reload").set_index("series_id")
    sizes = {
        name: len(get_values_with_complete_lags(y, 7)) for name, y in daily.items()
    }
    assert dict(rows.n_train) == {
        name: size for name, size in sizes.items() if size >= 8
    }
    assert (
        rows.prediction.equals(rows.reloaded_prediction)
        and rows.prediction.notna().all()
    )
    assert set(rows.model_name) == {"boosted"} and rows.fallback_reason.isna().all()


def test_each_compared_model_beats_the_mean_and_the_best_is_marked(result, daily):
    rows = result("holdout_model_comparison")
    assert len(rows) == 3 * sum(y.count() >= 30 for y in daily.values())
    best = rows.sort_values(["mae", "model_name"]).groupby("series_id").head(1)
    assert (
        set(best.index) == set(rows.index[rows.is_best])
        and (rows.mae <= rows.rmse).all()
    )
    for _, own in rows.set_index("series_id").groupby("model_name"):
        assert_majority_true(
            (own.mae < own.baseline_mae)[get_long_nonconstant_series(daily, 730)]
        )


@pytest.mark.parametrize("name", ["backtest_recursive_resumable", "backtest_additive"])
def test_multi_step_backtests_cover_every_fold_and_beat_the_mean(result, daily, name):
    folds = result(name).set_index(["series_id", "fold_end"])
    known = {series: y.dropna() for series, y in daily.items()}
    baselines = {
        (series, end): (y.iloc[end : end + 30] - y.iloc[:end].mean()).abs().mean()
        for series, y in known.items()
        for end in range(1000, len(y) - 29, 90)
    }
    assert dict(folds.baseline_mae) == pytest.approx(baselines)
    assert_majority_true(folds.mae < folds.baseline_mae)


def test_pooled_backtest_cuts_all_series_at_the_same_dates(result, daily):
    folds = result("backtest_pooled").set_index(["cut_date", "series_id"])
    days = pd.concat(daily.values()).index
    expected = {}
    for cut in pd.date_range(days.min(), days.max())[1000:-29:90]:
        for name, y in daily.items():
            complete = get_values_with_complete_lags(y, 30)
            train = complete[complete.index < cut]
            test = complete[cut : cut + pd.Timedelta(days=29)]
            if len(train) and len(test):
                expected[cut, name] = (
                    len(train),
                    len(test),
                    (test - train.mean()).abs().mean(),
                )
    assert set(folds.index) == set(expected)
    stated = folds.loc[list(expected), ["n_train", "n_test", "baseline_mae"]]
    np.testing.assert_allclose(stated, list(expected.values()), atol=1e-9)
    assert_majority_true(folds.mae < folds.baseline_mae)


def test_series_summaries_score_the_eligible_series(result, sql):
    rows = result("series_summary_job").set_index("series_id").sort_index()
    counts = ["status", "n_points", "n_test"]
    eligibility = sql(features_sql.ELIGIBILITY).set_index("series_id").sort_index()
    assert rows[counts].equals(eligibility[counts])
    figures = rows.drop(columns=counts)
    assert figures[rows.status != "ok"].isna().all(axis=None)
    assert figures[rows.status == "ok"].notna().all(axis=None)
    grids = to_pandas_series(sql(readings_sql.DAILY_GRID), "series_id")
    wins = []
    for name in get_long_nonconstant_series(grids, 365):
        train = grids[name].iloc[:-30]
        test = grids[name].iloc[-30:]
        assert rows.recent_mean[name] == pytest.approx(test.mean())
        wins.append(rows.mae[name] < (test - train.mean()).abs().mean())
    assert_majority_true(wins)


def test_folder_overview_counts_each_type_in_its_own_way(result, sql):
    rows = result("folder_summary_job").set_index("file_path").sort_index()
    files = sql(datasets_sql.CATALOGUE).set_index("file_path").sort_index()
    assert rows[["name", "type"]].equals(files[["name", "type"]])
    plain = files.type.isin(["items", "table"])
    assert dict(rows["count"][plain]) == dict(files.n_rows[plain])
    ids = sql(datasets_sql.NORMALIZED_RATINGS).groupby("file_path").nunique()
    assert dict(rows["count"][rows.type == "ratings"]) == dict(ids.item_id)
    assert dict(rows.n_users.dropna()) == dict(ids.user_id)
    forecast = (rows.type == "time_series") & (rows.status == "ok")
    assert forecast.any() and forecast.equals(
        rows.trend.notna() & (rows.mae <= rows.rmse)
    )


def test_return_quantiles_are_within_a_thousandth_of_their_rank(result, sql):
    returns = sql(
        f"""WITH {CURRENT_BARS_CTE}
        SELECT year(ds) AS year,
            lag(close_price) OVER (PARTITION BY symbol ORDER BY ds) AS previous,
            close_price / nullif(previous, 0) - 1 AS r
        FROM bars WHERE feed = 'primary' AND close_price IS NOT NULL QUALIFY r IS NOT NULL"""
    )
    rows = result("return_quantiles_approx")
    assert len(rows) == 7 * returns.year.nunique()
    for row in rows.itertuples():
        own = returns.r[returns.year == row.year]
        wanted = row.n * row.percentile / 100
        slack = 0.001 * row.n + 1
        assert row.n == len(own) and (own == row.estimate).any()
        first_rank = (own < row.estimate).sum() + 1
        last_rank = (own <= row.estimate).sum()
        assert first_rank - slack <= wanted <= last_rank + slack
