"""Pre-modelling series diagnostics: missing data, seasonality, autocorrelation and returns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    median,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from tidecast.functions.dates import day_of
from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.grids import time_ordered_window
from tidecast.operators.histograms import histogram
from tidecast.session import spread

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def missing_report(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Report null timestamps, missing values, missing days and the longest gap per raw series."""
    daily_df = df.groupBy(*keys, day_of(time_col).alias("ds")).agg(
        count("*").alias("n_rows"),
        count_if(null_if_non_finite(value_col).isNull()).alias("n_missing"),
    )
    days_to_next = datediff(lead("ds").over(time_ordered_window(keys)), "ds")
    gap = col("_gap")
    longest_then_earliest = when(gap > 0, struct(-gap, "ds"))
    return (
        daily_df.withColumn("_gap", coalesce(days_to_next - 1, lit(0)).cast("bigint"))
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(isnull("ds"), col("n_rows")).otherwise(0)).alias("n_undated"),
            F.sum("n_missing").alias("n_missing"),
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            F.sum(gap).alias("absent_days"),
            F.max(gap).alias("longest_gap"),
            date_add(min_by("ds", longest_then_earliest), 1).alias("gap_start"),
        )
    )


def seasonal_decompose(
    series: DataFrame, keys: Sequence[str], period: int = 7
) -> DataFrame:
    """Decompose ``y`` into ``trend``, ``seasonal`` and ``residual`` (classical additive model).

    The trend is a centred moving average, with half-weighted endpoints if the period is even. If
    any phase has no detrended value, ``seasonal`` is null for the whole series.
    """
    if period < 2:
        raise ValueError("period must be at least 2")
    ordered_window = time_ordered_window(keys)
    series_window = Window.partitionBy(*keys)

    def moving_average(start: int) -> Column:
        frame = ordered_window.rowsBetween(start, start + period - 1)
        return when(count("y").over(frame) == period, avg("y").over(frame))

    trend = moving_average(-(period // 2))
    if period % 2 == 0:
        trend = (trend + moving_average(1 - period // 2)) / 2
    detrended = col("y") - col("trend")
    phase_window = Window.partitionBy(*keys, col("_position") % period)
    first_cycle_means = when(col("_position") < period, col("_phase_mean"))
    seasonal = when(
        count(first_cycle_means).over(series_window) == period,
        col("_phase_mean") - avg(first_cycle_means).over(series_window),
    )
    return (
        spread(series, *keys)
        .withColumns(
            {"trend": trend, "_position": row_number().over(ordered_window) - 1}
        )
        .withColumn("_phase_mean", avg(detrended).over(phase_window))
        .withColumn("seasonal", seasonal)
        .withColumn("residual", detrended - col("seasonal"))
        .drop("_position", "_phase_mean")
    )


def autocorrelation(
    series: DataFrame, keys: Sequence[str], max_lag: int = 30
) -> DataFrame:
    """Compute the sample autocorrelation ``acf`` and ``n_pairs`` for lags 1 to ``max_lag``."""
    lags = range(1, max_lag + 1)
    centred = col("_centred")
    ordered_window = time_ordered_window(keys)
    products = {
        f"_product_{k}": centred * lag(centred, k).over(ordered_window) for k in lags
    }
    by_lag = [
        struct(
            lit(k).alias("lag"), count(name).alias("n_pairs"), F.sum(name).alias("_sum")
        )
        for k, name in zip(lags, products)
    ]
    sum_of_squares = when(F.min("y") < F.max("y"), F.sum(centred * centred))
    return (
        spread(series, *keys)
        .withColumn("_centred", col("y") - avg("y").over(Window.partitionBy(*keys)))
        .withColumns(products)
        .groupBy(*keys)
        .agg(array(*by_lag).alias("_by_lag"), sum_of_squares.alias("_squares"))
        .select(*keys, "_squares", inline("_by_lag"))
        .select(*keys, "lag", "n_pairs", try_divide("_sum", "_squares").alias("acf"))
    )


def returns(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the relative ``change`` from the previous row, dropping rows where it is null."""
    change = try_divide("y", lag("y").over(time_ordered_window(keys))) - 1
    return series.select(*keys, "ds", change.alias("change")).filter(
        isnotnull("change")
    )


def return_distribution(
    series: DataFrame, keys: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute the histogram, mean, standard deviation and exact median of each series' returns."""
    series_window = Window.partitionBy(*keys)
    returns_df = returns(spread(series, *keys), keys).withColumns(
        {
            "lo": F.min("change").over(series_window),
            "hi": F.max("change").over(series_window),
        }
    )
    return histogram(
        returns_df,
        keys,
        "change",
        bins,
        avg("change").alias("mean_return"),
        stddev_samp("change").alias("std_return"),
        median("change").alias("median_return"),
    ).select(*keys, "bin", "bin_low", "n", "mean_return", "std_return", "median_return")


def yearly_return_quantiles(
    series: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of each year's returns to within ``n / accuracy`` ranks.

    Each year aggregates all series, so tasks shuffle fixed-size sketches instead of raw returns.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile = get(lit(list(percentiles)), "_index")
    return (
        returns(series, keys)
        .groupBy(year("ds").alias("year"))
        .agg(
            count("*").alias("n"),
            percentile_approx("change", quantiles, accuracy).alias("_all"),
        )
        .select("year", "n", posexplode("_all").alias("_index", "estimate"))
        .select("year", percentile.alias("percentile"), "n", "estimate")
    )
