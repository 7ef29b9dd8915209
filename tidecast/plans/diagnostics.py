"""Time series diagnostic queries: gaps, seasonality, autocorrelation, returns and recent means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tidecast.operators import diagnostics
from tidecast.operators.prices import select_close_prices, load_prices
from tidecast.operators.summaries import level_summary
from tidecast.plans.inputs import SERIES_KEYS, daily_series
from tidecast.sources.outputs import Output
from tidecast.sources.tables import read_table


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null timestamps, missing values and date gaps for each raw series."""
    readings = read_table(spark, data_dir, "observations")
    return diagnostics.missing_report(readings, SERIES_KEYS, "ts", "reading")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each daily series into trend, weekly seasonality and residual."""
    return diagnostics.seasonal_decompose(daily_series(spark, data_dir), SERIES_KEYS)


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series at lags 1 to 30."""
    return diagnostics.autocorrelation(daily_series(spark, data_dir), SERIES_KEYS)


def return_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and summary statistics of each series' daily returns."""
    return diagnostics.return_distribution(daily_series(spark, data_dir), SERIES_KEYS)


def return_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns per year across all tickers."""
    series = select_close_prices(
        load_prices(read_table(spark, data_dir, "price_bars")), ["symbol"]
    )
    return diagnostics.yearly_return_quantiles(
        series.filter(isnotnull("y")), ["symbol"]
    )


def export_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each series' length, recent mean and last 500 days as JSON and read the output back."""
    summaries = level_summary(daily_series(spark, data_dir), SERIES_KEYS)
    return Output.scratch(spark, "series_json").json("summaries", summaries)
