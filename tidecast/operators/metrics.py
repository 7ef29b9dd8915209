"""Evaluate forecasts against actual values.

*Stored forecasts* have the series keys, ``model_name``, ``origin`` (the last day of data available
to the model), ``ds`` and ``forecast``. Duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    datediff,
    greatest,
    isnotnull,
    lag,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.grids import time_ordered_window
from tidecast.operators.histograms import histogram
from tidecast.operators.skew import salted_join

# Added to the MAPE denominator so a zero actual gives a very large error instead of failing.
MAPE_OFFSET = 1e-9


def _filter_finite(df: DataFrame, value_col: str) -> DataFrame:
    return df.filter(null_if_non_finite(value_col).isNotNull())


def align_predictions(
    forecasts_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join deduplicated forecasts to actuals on ``keys`` and ``ds``, keeping only finite values."""
    return (
        _filter_finite(forecasts_df, "forecast")
        .distinct()
        .join(_filter_finite(actuals_df, "y"), [*keys, "ds"])
    )


def mean_absolute_error(prediction_col: str = "forecast") -> Column:
    """Return an aggregate expression for the MAE between ``y`` and ``prediction_col``."""
    return avg(F.abs(col("y") - col(prediction_col)))


def root_mean_square(mse: Column, mae: Column) -> Column:
    """Return the RMSE, clamped to at least the MAE to guard against floating-point error."""
    return greatest(sqrt(mse), mae)


def error_metrics(prediction_col: str = "forecast") -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse`` and ``mape`` (a percentage)."""
    error = col("y") - col(prediction_col)
    relative_error = F.abs(try_divide(error, col("y") + MAPE_OFFSET))
    mae = mean_absolute_error(prediction_col)
    return [
        mae.alias("mae"),
        root_mean_square(avg(error * error), mae).alias("rmse"),
        when(count(relative_error) == count(error), 100 * avg(relative_error)).alias(
            "mape"
        ),
    ]


def forecast_metrics(
    aligned_df: DataFrame, group_cols: Sequence[str], prediction_col: str = "forecast"
) -> DataFrame:
    """Compute the number of forecast/actual pairs (``n``) and the ``error_metrics`` per group."""
    n_pairs = count(col("y") - col(prediction_col)).alias("n")
    return aligned_df.groupBy(*group_cols).agg(n_pairs, *error_metrics(prediction_col))


def error_by_horizon(
    forecasts_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare each model's MAE per ``step`` with a naive forecast that repeats the origin value."""
    naive_df = _filter_finite(actuals_df, "y").select(
        *keys, col("ds").alias("origin"), col("y").alias("_naive")
    )
    return (
        align_predictions(
            forecasts_df.filter(col("ds") > col("origin")), actuals_df, keys
        )
        .join(naive_df, [*keys, "origin"])
        .groupBy("model_name", datediff("ds", "origin").alias("step"))
        .agg(
            count("*").alias("n"),
            mean_absolute_error().alias("mae"),
            mean_absolute_error("_naive").alias("naive_mae"),
        )
        .withColumn("relative_mae", try_divide("mae", "naive_mae"))
    )


def _correlation_with_forecast(other_col: str) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` would raise."""
    forecast = when(isnotnull(other_col), col("forecast"))
    both_vary = (F.min(forecast) < F.max(forecast)) & (
        F.min(other_col) < F.max(other_col)
    )
    stddev_product = stddev_pop(forecast) * stddev_pop(other_col)
    return when(both_vary, try_divide(covar_pop(forecast, other_col), stddev_product))


def forecast_bias(
    forecasts_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute bias per series and model, plus correlations with actuals to detect a one-day lag."""
    window = time_ordered_window(keys)
    is_consecutive_day = datediff("ds", lag("ds").over(window)) == 1
    lagged_df = _filter_finite(actuals_df, "y").withColumn(
        "_previous", when(is_consecutive_day, lag("y").over(window))
    )
    return (
        align_predictions(forecasts_df, lagged_df, keys)
        .groupBy(*keys, "model_name")
        .agg(
            count("*").alias("n"),
            avg(col("forecast") - col("y")).alias("bias"),
            _correlation_with_forecast("y").alias("corr_actual"),
            _correlation_with_forecast("_previous").alias("corr_previous"),
        )
    )


def error_histogram(
    scores_df: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Build a histogram of per-series ``mae`` for each model, with counts in ``n_series``."""
    model_keys = ["model_name"]
    bounds_df = scores_df.groupBy(*model_keys).agg(
        F.min("mae").alias("lo"), F.max("mae").alias("hi"), count("*").alias("n_rows")
    )
    joined_df = salted_join(
        scores_df, bounds_df, model_keys, salt_by=keys, sizes=bounds_df
    )
    return histogram(joined_df, model_keys, "mae", bins).select(
        *model_keys, "bin", "bin_low", "bin_high", col("n").alias("n_series")
    )
