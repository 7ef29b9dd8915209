"""Queries that fit, apply, compare and backtest models on daily series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tidecast.jobs import shared_models
from tidecast.jobs.backtests import resumable_backtest
from tidecast.jobs.model_trial import try_model
from tidecast.jobs.series_summary import SERIES_METRICS, summarize_series
from tidecast.models import evaluation, origins
from tidecast.models.additive import PUBLISHED_PRIORS, AdditiveForecaster, changepoints
from tidecast.models.base import FEATURE_ROW_OFFSETS
from tidecast.models.least_squares import LeastSquares
from tidecast.models.mllib import MLlibForecaster, random_forest
from tidecast.models.per_series import TreeForecaster
from tidecast.models.pooled import PooledForecaster
from tidecast.models.rules import BASELINE, RuleForecaster, forecast_recursive
from tidecast.models.scaling import Anchored, Unscaled
from tidecast.models.shared_seasons import SharedSeasonForecaster
from tidecast.models.trees import Boosting, Forest
from tidecast.operators.features import (
    COMPACT,
    FULL,
    prediction_features,
    sequence_windows,
    training_rows,
)
from tidecast.operators.grids import resample
from tidecast.operators.splits import (
    MIN_POINTS,
    MIN_TRAINING_ROWS,
    QUARTERLY_FOLDS,
    filter_by_min_length,
)
from tidecast.plans.inputs import SERIES_KEYS, daily_series
from tidecast.session import materialize
from tidecast.sources.outputs import Output
from tidecast.sources.tables import read_table, table_path


def _read_non_null_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(spark, data_dir).filter(isnotnull("y"))


def forecast_recursive_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days with the baseline rule, once for each ``feature_row`` mode."""
    series = daily_series(spark, data_dir)
    forecasts = [
        forecast_recursive(
            series, SERIES_KEYS, RuleForecaster(feature_row=mode)
        ).select(*SERIES_KEYS, lit(mode).alias("feature_row"), "step", "ds", "forecast")
        for mode in FEATURE_ROW_OFFSETS
    ]
    return reduce(DataFrame.unionByName, forecasts)


def backtest_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline rule's one-step and multi-step errors in a rolling-origin backtest."""
    return origins.backtest_rule(
        daily_series(spark, data_dir), SERIES_KEYS, BASELINE, QUARTERLY_FOLDS
    )


def boosted_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees per series with early stopping on the validation set."""
    return evaluation.early_stopping_report(daily_series(spark, data_dir), SERIES_KEYS)


def forest_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest per series and make one-step-ahead predictions on the validation set."""
    model = TreeForecaster(COMPACT, (Forest(n_trees=100),))
    predictions = evaluation.predict_validation(
        daily_series(spark, data_dir), SERIES_KEYS, model
    )
    return predictions.select(
        *SERIES_KEYS, "ds", "y", col("forecast").alias("prediction")
    )


def additive_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an additive model per series; return its trend, weekly and yearly components."""
    series = _read_non_null_series(spark, data_dir)
    model = AdditiveForecaster()
    source = table_path(data_dir, "daily_series")
    models = Output.scratch(spark, "additive").save_models(
        model.fit(series, SERIES_KEYS), source
    )
    return model.components(models, series, SERIES_KEYS)


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each raw series and forecast 30 days from its trend and seasonality."""
    series = resample(
        read_table(spark, data_dir, "observations"), SERIES_KEYS, "ts", "reading"
    )
    model = AdditiveForecaster()
    return model.project(model.fit(series, SERIES_KEYS), SERIES_KEYS)


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each series' trend changepoints and the change in slope at each."""
    model = AdditiveForecaster(PUBLISHED_PRIORS)
    return changepoints(
        model.fit(daily_series(spark, data_dir), SERIES_KEYS), SERIES_KEYS
    )


def shared_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days using a per-series linear trend and seasonality shared across all series."""
    model = SharedSeasonForecaster()
    return model.project_components(
        model.fit(daily_series(spark, data_dir), SERIES_KEYS), SERIES_KEYS
    )


def model_store_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each series' next day with both the newly fitted model and its reloaded copy."""
    series = daily_series(spark, data_dir)
    model = TreeForecaster.boosted(COMPACT, 100, rate=0.1)
    train_rows = training_rows(model.prepare(series, SERIES_KEYS), COMPACT)
    fitted_models = materialize(
        model.fit(
            filter_by_min_length(train_rows, SERIES_KEYS, MIN_TRAINING_ROWS),
            SERIES_KEYS,
        )
    )
    output = Output.scratch(spark, "model_store")
    output.save_models(fitted_models, table_path(data_dir, "daily_series"))

    prediction_rows = prediction_features(series, SERIES_KEYS, COMPACT)
    models_by_col = {
        "prediction": fitted_models,
        "reloaded_prediction": output.load_models(),
    }
    for output_col, models in models_by_col.items():
        prediction_rows = model.predict(
            models, prediction_rows, SERIES_KEYS
        ).withColumnRenamed("forecast", output_col)
    with_metadata = prediction_rows.join(fitted_models, SERIES_KEYS)
    return with_metadata.select(
        *SERIES_KEYS, "ds", "n_train", "model_name", "fallback_reason", *models_by_col
    )


def holdout_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate boosted, random forest and additive models on each holdout set; flag the best."""
    models = [
        TreeForecaster(COMPACT, (Boosting(n_trees=200, rate=0.1),)),
        TreeForecaster(COMPACT, (Forest(n_trees=200),)),
        AdditiveForecaster(),
    ]
    series = filter_by_min_length(
        _read_non_null_series(spark, data_dir), SERIES_KEYS, MIN_POINTS
    )
    return evaluation.compare_models(series, SERIES_KEYS, models).select(
        *SERIES_KEYS,
        "model_name",
        "n_test",
        "baseline_mae",
        "mae",
        "rmse",
        "mape",
        "is_best",
    )


def backtest_recursive_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 30-day gradient-boosted forecasts per series, checkpointing completed folds."""
    output = Output.scratch(spark, "resumable_backtest")
    return resumable_backtest(
        _read_non_null_series(spark, data_dir), SERIES_KEYS, output
    )


def series_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample, evaluate and forecast each raw series; return its status and metrics."""
    summaries = summarize_series(
        read_table(spark, data_dir, "observations"),
        SERIES_KEYS,
        "ts",
        "reading",
        Output.scratch(spark, "series_summary"),
        source=table_path(data_dir, "observations"),
    )
    return summaries.select(
        *SERIES_KEYS, "status", "n_points", "n_test", *SERIES_METRICS
    )


def pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one gradient-boosted model across all series and forecast 30 days for each."""
    output = Output.scratch(spark, "pooled")
    source = table_path(data_dir, "daily_series")
    series = daily_series(spark, data_dir)
    return shared_models.forecast_pooled(series, SERIES_KEYS, output, source=source)


def backtest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a pooled gradient-boosted model, refitting at quarterly cutoff dates."""
    series = daily_series(spark, data_dir)
    model = PooledForecaster(features=FULL)
    scores = evaluation.backtest_by_date(series, SERIES_KEYS, model, QUARTERLY_FOLDS)
    return scores.select(
        "cut_date", *SERIES_KEYS, "n_train", "n_test", "baseline_mae", "mae"
    )


def pooled_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train pooled boosted trees with a high leaf count and validation-based early stopping."""
    output = Output.scratch(spark, "pooled_training")
    source = table_path(data_dir, "daily_series")
    predictions = shared_models.train_pooled(
        daily_series(spark, data_dir), SERIES_KEYS, output, source=source
    )
    return predictions.withColumnRenamed("forecast", "prediction")


def custom_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run holdout evaluation, backtesting and forecasting with a pooled linear regression."""
    output = Output.scratch(spark, "model_trial")
    source = table_path(data_dir, "daily_series")
    model = PooledForecaster(LeastSquares(), COMPACT, Unscaled())
    return try_model(
        daily_series(spark, data_dir), SERIES_KEYS, model, output, source=source
    )


def recurrent_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one LSTM on sliding windows from all series and forecast 30 days for each."""
    output = Output.scratch(spark, "recurrent")
    source = table_path(data_dir, "daily_series")
    series = daily_series(spark, data_dir)
    return shared_models.forecast_recurrent(series, SERIES_KEYS, output, source=source)


def recurrent_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the LSTM on the last 20% of each series, which is held out from training."""
    model = shared_models.RECURRENT_MODEL
    windows = materialize(
        sequence_windows(daily_series(spark, data_dir), SERIES_KEYS, model.timesteps)
    )
    return model.validate(model.fit(windows, SERIES_KEYS), windows, SERIES_KEYS)


def pooled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one MLlib random forest across all series and forecast 30 days for each."""
    output = Output.scratch(spark, "pooled_forest")
    source = table_path(data_dir, "daily_series")
    model = MLlibForecaster(
        random_forest(), COMPACT, Anchored(), output.folder("mllib")
    )
    series = daily_series(spark, data_dir)
    return shared_models.forecast_pooled(
        series, SERIES_KEYS, output, source=source, model=model
    )


def backtest_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the additive model's 30-day forecasts per series from quarterly rolling origins."""
    series = _read_non_null_series(spark, data_dir)
    model = AdditiveForecaster()
    return origins.backtest_additive(series, SERIES_KEYS, model, QUARTERLY_FOLDS)
