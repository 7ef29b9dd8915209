"""Incremental merges of new and late-arriving rows into persisted daily tables.

A load only affects a series from its earliest date in that load onwards. A merge reads only the
months from that date on, shuffles only the affected series and writes only the changed rows. The
result is identical to a full rebuild.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from tidecast.operators.features import COMPACT, build_features
from tidecast.operators.grids import (
    fill_calendar,
    time_ordered_window,
    aggregate_by_slot,
)
from tidecast.operators.prices import SYMBOL_KEYS, load_prices
from tidecast.sources.daily_table import DailyTable


def has_changed(*columns: str) -> Column:
    """Check whether a merge changed any of ``columns``, treating a missing prior row as nulls."""
    return ~equal_null(
        struct(*columns), struct(*[f"before.{name}" for name in columns])
    )


def merge_daily_closes(
    table: DailyTable, bars: DataFrame, lookback_days: int
) -> DataFrame:
    """Merge primary bars into the stored daily ``bar_id``, ``close_price`` and filled close ``y``.

    Returns each affected symbol's rows, starting ``lookback_days`` before its first changed day.
    """
    incoming = load_prices(bars).select(
        *SYMBOL_KEYS, col("trade_date").alias("ds"), "bar_id", "close_price"
    )
    latest_close = max_by("close_price", "bar_id")
    merged = (
        table.stacked_with(incoming, lookback_days)
        .groupBy(*SYMBOL_KEYS, "ds")
        .agg(
            F.max("bar_id").alias("bar_id"),
            latest_close.alias("close_price"),
            F.max("before").alias("before"),
            coalesce(latest_close, F.max("carried")).alias("y"),
        )
    )
    return fill_calendar(merged, SYMBOL_KEYS)


class DailyGrid:
    """A persisted daily grid of ``n_readings``, ``total`` and the forward-filled mean ``y``.

    Storing each day's total lets late readings update the mean without reprocessing earlier ones.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self._table = DailyTable(spark, path, keys)

    def read(self) -> DataFrame:
        """Return the current snapshot of the grid."""
        return self._table.read()

    def merge(
        self, readings: DataFrame, time_col: str, value_col: str, load_id: str
    ) -> None:
        """Merge a batch of readings, skipping it if ``load_id`` has already been applied."""
        if self._table.has(load_id):
            return
        incoming = aggregate_by_slot(readings, self._keys, time_col, value_col)
        count, total = F.sum("n_readings"), F.sum("total")
        merged = (
            self._table.stacked_with(incoming, context=1)
            .groupBy(*self._keys, "ds")
            .agg(
                count.alias("n_readings"),
                total.alias("total"),
                F.max("before").alias("before"),
                coalesce(try_divide(total, count), F.max("carried")).alias("y"),
            )
        )
        grid = fill_calendar(merged, self._keys).fillna(0, ["n_readings"])
        self._table.write(grid, has_changed("n_readings", "y"), load_id)


class PriceFeatures:
    """A persisted table of the daily close ``y`` with ``lag_1``, ``lag_7`` and ``roll_7``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DailyTable(spark, path, SYMBOL_KEYS)

    def read(self, load_id: str) -> DataFrame:
        """Return the table with each row's ``change`` type for the latest load, ``load_id``.

        The type is ``new``, ``revised`` (a close that the row depends on changed) or ``same``.
        """
        change_type = when(col("load_id") == load_id, col("change")).otherwise("same")
        return self._table.read().select(
            *SYMBOL_KEYS,
            "ds",
            "y",
            "lag_1",
            "lag_7",
            "roll_7",
            change_type.alias("change"),
        )

    def merge(self, bars: DataFrame, load_id: str) -> None:
        """Merge a batch of bars, skipping it if ``load_id`` has already been applied."""
        if self._table.has(load_id):
            return
        lookback_window = time_ordered_window(SYMBOL_KEYS).rowsBetween(
            -COMPACT.depth, 0
        )
        change_type = (
            when(isnull("before"), "new")
            .when(F.max(has_changed("y")).over(lookback_window), "revised")
            .otherwise("same")
        )
        features = (
            build_features(
                merge_daily_closes(self._table, bars, COMPACT.depth),
                SYMBOL_KEYS,
                COMPACT,
            )
            .withColumns({"change": change_type, "load_id": lit(load_id)})
            .withColumnRenamed("roll_mean_7", "roll_7")
        )
        is_changed = (col("change") != "same") | has_changed("bar_id")
        self._table.write(features, is_changed, load_id)
