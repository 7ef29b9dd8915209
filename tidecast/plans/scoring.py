"""Queries that score stored forecasts against the daily series and explain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import metrics, summaries
from tidecast.plans.inputs import SERIES_KEYS
from tidecast.session import materialize
from tidecast.sources.outputs import Output
from tidecast.sources.tables import read_table


def _read_forecasts_and_actuals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    forecasts = read_table(spark, data_dir, "stored_forecasts")
    return forecasts, read_table(spark, data_dir, "daily_series")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and MAPE for each forecast run."""
    aligned = metrics.align_predictions(
        *_read_forecasts_and_actuals(spark, data_dir), SERIES_KEYS
    )
    return metrics.forecast_metrics(aligned, [*SERIES_KEYS, "model_name", "origin"])


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's MAE with a naive last-value baseline by forecast horizon."""
    return metrics.error_by_horizon(
        *_read_forecasts_and_actuals(spark, data_dir), SERIES_KEYS
    )


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and correlations to detect models that over- or under-forecast or lag actuals."""
    return metrics.forecast_bias(
        *_read_forecasts_and_actuals(spark, data_dir), SERIES_KEYS
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of per-series MAE for each model."""
    aligned = metrics.align_predictions(
        *_read_forecasts_and_actuals(spark, data_dir), SERIES_KEYS
    )
    scores = metrics.forecast_metrics(aligned, [*SERIES_KEYS, "model_name"])
    return metrics.error_histogram(materialize(scores), SERIES_KEYS)


def explain_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend of each forecast run and add a one-line explanation."""
    return summaries.explain_forecasts(
        *_read_forecasts_and_actuals(spark, data_dir), SERIES_KEYS
    )


def combine_actual_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union actuals with the latest forecast runs and export them as CSV by series."""
    forecasts, actuals = _read_forecasts_and_actuals(spark, data_dir)
    latest_runs = summaries.get_latest_runs(forecasts, SERIES_KEYS)
    unioned = summaries.combine_actual_forecast(
        actuals, latest_runs, SERIES_KEYS, ["model_name"]
    )
    combined = materialize(unioned)
    Output.scratch(spark, "combined").csv(
        "actual_and_forecast", combined, SERIES_KEYS, ["ds"]
    )
    return combined
