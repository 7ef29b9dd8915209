"""Tests for per-series and shared models using synthetic signals and brute-force references."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.builders import KEY, day, collect_sorted_rows, series, weekly
from tidecast.jobs import shared_models
from tidecast.models.mllib import MLlibForecaster, random_forest
from tidecast.models.per_series import TreeForecaster
from tidecast.models.recurrent import RecurrentForecaster
from tidecast.models.trees import Boosting
from tidecast.operators.features import COMPACT, SHORT
from tidecast.operators.grids import future_dates
from tidecast.operators.splits import Folds, holdout_split

SMALL_BOOSTING = Boosting(n_trees=30, rate=0.3)


def pandas_features(values, features):
    """Build a feature matrix with pandas, including an extra row for the first forecast day."""
    lagged = pd.Series([*values, np.nan]).shift()
    columns = [
        *(lagged.shift(lag - 1) for lag in features.lags),
        *(lagged.rolling(window).mean() for window in features.means),
        *(lagged.rolling(window).std() for window in features.deviations),
    ]
    return np.column_stack(columns)


def fit_locally(values, features):
    x = pandas_features(values, features)
    return SMALL_BOOSTING.fit(
        [(x[features.depth : -1], np.array(values[features.depth :]))]
    )[0]


def collect_forecasts(forecast_df, series_id):
    series_df = forecast_df.where(col("series_id") == series_id)
    return [value for _, value in collect_sorted_rows(series_df, "step", "forecast")]


@pytest.mark.parametrize(("row", "from_end"), [("next", -1), ("last", -2)])
def test_tree_forecast_matches_recomputing_features_at_each_step(spark, row, from_end):
    history = list(weekly(150, noise=2))
    series_df = series(spark, a=history, b=weekly(90, 1))
    model = TreeForecaster(SHORT, [SMALL_BOOSTING], row)
    models_df = model.fit(model.prepare(series_df, KEY), KEY)
    forecast_df = model.forecast(
        models_df, series_df, future_dates(series_df, KEY, 12), KEY
    )

    trees = fit_locally(history, SHORT)
    for _ in range(12):
        history.append(trees.predict(pandas_features(history, SHORT)[[from_end]])[0])
    assert collect_forecasts(forecast_df, "a") == pytest.approx(history[150:])


def test_learner_fallback_applies_only_to_failed_series(spark):
    @dataclass
    class RowLimitedLearner:
        name: str
        most_rows: int

        def fit(self, samples):
            if max(len(y) for _, y in samples) > self.most_rows:
                raise RuntimeError("too long")
            return Boosting(5).fit(samples)

    series_df = series(spark, a=weekly(20), b=weekly(40), c=weekly(60))
    model = TreeForecaster(
        COMPACT, [RowLimitedLearner("first", 20), RowLimitedLearner("second", 40)]
    )
    models_df = model.fit(model.prepare(series_df, KEY), KEY)
    assert collect_sorted_rows(models_df, *KEY, "model_name", "fallback_reason") == [
        ("a", "first", None),
        ("b", "second", "first: too long"),
        ("c", None, "first: too long; second: too long"),
    ]
    forecast_df = model.forecast(
        models_df, series_df, future_dates(series_df, KEY, 1), KEY
    )
    assert collect_sorted_rows(forecast_df, *KEY) == [("a",), ("b",)]


@pytest.fixture(scope="module")
def two_scales(spark):
    """A weekly pattern at two very different scales, plus edge cases that must not affect it."""
    edge_cases = {
        "flat": [3] * 60,
        "gap": [*weekly(100), None, 1],
        "overflow": [1e308, -1e308] * 30,
    }
    return series(spark, a=weekly(700), b=1000 * weekly(700, 1), **edge_cases)


def assert_forecast_matches_pattern(forecast_df, horizon):
    expected = weekly(700 + horizon, noise=0)[700:]
    assert collect_forecasts(forecast_df, "a") == pytest.approx(expected, abs=2.5)
    assert collect_forecasts(forecast_df, "b") == pytest.approx(
        1000 * expected, abs=2500
    )
    assert collect_forecasts(forecast_df, "gap") == []


def test_pooled_trees_forecast_each_series_at_its_original_scale(two_scales, output):
    forecast_df = shared_models.forecast_pooled(
        two_scales, KEY, output, source="test", horizon=7
    )
    assert_forecast_matches_pattern(forecast_df, 7)
    assert collect_forecasts(forecast_df, "flat") == [3] * 7
    assert output.load_models("scales").count() == 5
    assert any(output.load_models("pooled_model").first().leaf_values)


def test_mllib_regressor_forecasts_and_can_be_reloaded(two_scales, output):
    model = MLlibForecaster(random_forest(n_trees=5, max_depth=4), COMPACT)
    forecast_df = shared_models.forecast_pooled(
        two_scales, KEY, output, source="test", horizon=7, model=model
    )
    assert_forecast_matches_pattern(forecast_df, 7)
    saved_model = PipelineModel.load(output.load_models("pooled_model").first().path)
    assert saved_model.stages[0].getNumTrees == 5


def test_recurrent_network_learns_weekly_pattern(two_scales, output):
    model = RecurrentForecaster(timesteps=14)
    forecast_df = shared_models.forecast_recurrent(
        two_scales, KEY, output, source="test", horizon=7, model=model
    )
    assert_forecast_matches_pattern(forecast_df, 7)
    assert collect_forecasts(forecast_df, "flat") == [3] * 7
