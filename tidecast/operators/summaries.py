"""Summaries of series and their forecasts for reporting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    isnull,
    last,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.functions.reporting import explain_forecast, trend_label
from tidecast.operators.grids import time_ordered_window
from tidecast.operators.metrics import mean_absolute_error, root_mean_square

RECENT_ROWS = 30
PREVIEW_ROWS = 500


def collect_dated_values(value_col: str, condition: Column | None = None) -> Column:
    """Return an aggregate expression that collects ``(date, value)`` structs, oldest first."""
    record = struct("ds", col(value_col).alias("value"))
    records = sort_array(
        collect_list(record if condition is None else when(condition, record))
    )
    return transform(
        records,
        lambda row: struct(
            row["ds"].cast("string").alias("date"), row["value"].alias("value")
        ),
    )


def level_summary(series_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' ``n_points``, ``recent_mean`` and a ``preview`` of its latest rows."""
    recency = col("_recency")
    recency_window = Window.partitionBy(*keys).orderBy(desc("ds"))
    return (
        series_df.withColumn("_recency", row_number().over(recency_window))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_points"),
            avg(when(recency <= RECENT_ROWS, col("y"))).alias("recent_mean"),
            collect_dated_values("y", recency <= PREVIEW_ROWS).alias("preview"),
        )
    )


def with_explanation(summary_df: DataFrame) -> DataFrame:
    """Add ``trend`` and ``explanation`` columns.

    Requires ``n_points``, ``recent_mean``, ``forecast_mean``, ``mae`` and ``rmse``.
    """
    labelled_df = summary_df.withColumn(
        "trend", trend_label("recent_mean", "forecast_mean")
    )
    return labelled_df.withColumn(
        "explanation", explain_forecast("n_points", "mae", "rmse", "trend")
    )


def combine_actual_forecast(
    series_df: DataFrame,
    forecasts_df: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str] = (),
) -> DataFrame:
    """Union actuals and forecasts, tagged by ``kind``, with null in the other kind's value column.

    ``label_cols`` lists the forecasts' string columns to keep; they are empty strings for actuals.
    """
    history_df = series_df.select(
        *keys,
        "ds",
        lit("actual").alias("kind"),
        *[lit("").alias(name) for name in label_cols],
        null_if_non_finite("y").alias("actual"),
    )
    future_df = forecasts_df.select(
        *keys,
        "ds",
        lit("forecast").alias("kind"),
        *label_cols,
        null_if_non_finite("forecast").alias("forecast"),
    )
    return history_df.unionByName(future_df, allowMissingColumns=True)


def get_latest_runs(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the deduplicated stored forecasts from the latest origin per series and model."""
    latest_df = forecasts_df.groupBy(*keys, "model_name").agg(
        F.max("origin").alias("origin")
    )
    return forecasts_df.distinct().join(latest_df, latest_df.columns, "left_semi")


def _get_levels_as_of(
    origins_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``n_points`` and ``recent_mean`` as of each origin, even if that date has no actual.

    Origins are unioned with the series rows and sorted, so the as-of lookup avoids a range join.
    """
    window = time_ordered_window(keys)
    level = struct(
        row_number().over(window).cast("bigint").alias("n_points"),
        avg(null_if_non_finite("y"))
        .over(window.rowsBetween(1 - RECENT_ROWS, 0))
        .alias("recent_mean"),
    )
    levels_df = actuals_df.select(
        *keys, col("ds").alias("origin"), level.alias("_level")
    )
    as_of_window = Window.partitionBy(*keys).orderBy("origin", isnull("_level"))
    return (
        levels_df.unionByName(
            origins_df.select(*keys, "origin").distinct(), allowMissingColumns=True
        )
        .withColumn("_latest", last("_level", ignorenulls=True).over(as_of_window))
        .filter(isnull("_level"))
        .select(*keys, "origin", "_latest.*")
        .fillna(0, ["n_points"])
    )


def explain_forecasts(
    forecasts_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each stored run's error metrics, trend from its origin and a one-line explanation."""
    run_keys = [*keys, "model_name", "origin"]
    error = col("y") - col("forecast")
    mae = mean_absolute_error()
    run_metrics_df = (
        forecasts_df.select(
            *run_keys, "ds", null_if_non_finite("forecast").alias("forecast")
        )
        .distinct()
        .join(
            actuals_df.select(*keys, "ds", null_if_non_finite("y").alias("y")),
            [*keys, "ds"],
            "left",
        )
        .groupBy(*run_keys)
        .agg(
            avg("forecast").alias("forecast_mean"),
            mae.alias("mae"),
            root_mean_square(avg(error * error), mae).alias("rmse"),
        )
    )
    return with_explanation(
        run_metrics_df.join(
            _get_levels_as_of(forecasts_df, actuals_df, keys), [*keys, "origin"]
        ).select(*run_keys, "n_points", "recent_mean", "forecast_mean", "mae", "rmse")
    )
