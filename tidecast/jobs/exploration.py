"""Exploratory analysis of each ticker's prices before model selection."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    stddev_samp,
    when,
)

from tidecast.operators import diagnostics
from tidecast.operators.grids import fill_calendar, time_ordered_window
from tidecast.operators.prices import select_close_prices, get_latest_bars
from tidecast.session import materialize, run_concurrently
from tidecast.sources.outputs import Output

REPORTED_LAGS = (1, 7, 30)
_KEYS = ["feed", "symbol"]


def explore_prices(bars: DataFrame, output: Output) -> DataFrame:
    """Profile daily close prices and write one ``report`` row per feed and symbol.

    Also writes the detail tables ``decomposition``, ``autocorrelation`` and ``returns``. Days
    without a finite observed close count as missing in the gap statistics; all other statistics
    use their filled values.
    """
    observed = select_close_prices(get_latest_bars(bars), _KEYS).withColumn(
        "close", col("y")
    )
    daily_prices = materialize(fill_calendar(observed, _KEYS))
    diagnostic_fns = {
        "decomposition": diagnostics.seasonal_decompose,
        "autocorrelation": diagnostics.autocorrelation,
        "returns": diagnostics.return_distribution,
    }
    series = daily_prices.drop("close")
    write_tasks = [
        partial(output.table, name, fn(series, _KEYS))
        for name, fn in diagnostic_fns.items()
    ]
    decomposition, autocorrelation, returns = run_concurrently(
        output.spark, write_tasks
    )

    metric_dfs = [
        decomposition.groupBy(*_KEYS).agg(
            (F.max("seasonal") - F.min("seasonal")).alias("weekly_swing"),
            stddev_samp("residual").alias("residual_std"),
        ),
        autocorrelation.groupBy(*_KEYS).agg(
            *[
                F.max(when(col("lag") == k, col("acf"))).alias(f"acf_{k}")
                for k in REPORTED_LAGS
            ]
        ),
        returns.filter(col("bin") == 0).drop("bin", "bin_low", "n"),
    ]
    report = reduce(
        lambda left, right: left.join(right, _KEYS, "left"),
        metric_dfs,
        _compute_gap_stats(daily_prices),
    )
    return output.table("report", report)


def _compute_gap_stats(daily_prices: DataFrame) -> DataFrame:
    running_window = time_ordered_window(_KEYS).rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_observed = F.max(when(isnotnull("close"), col("ds"))).over(running_window)
    gap_length = datediff(
        "ds", coalesce(last_observed, F.min("ds").over(running_window) - 1)
    )
    return (
        daily_prices.withColumn("run", gap_length.cast("bigint"))
        .groupBy(*_KEYS)
        .agg(
            count("*").alias("n_days"),
            count_if(isnull("close")).alias("n_missing"),
            F.max("run").alias("longest_gap"),
        )
    )
