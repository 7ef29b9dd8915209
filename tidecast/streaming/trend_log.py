"""An append-only log of each series' daily forecast trend, written as new days arrive.

The streaming state holds the last few dozen values of each series, so a new day is forecast without
reading history. The stateful processor only tracks that window; the forecast is a column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    date_from_unix_date,
    lit,
    size,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.functions.reporting import trend_label
from tidecast.models.base import keyed_schema
from tidecast.models.rules import BASELINE, RuleForecaster
from tidecast.operators.grids import DEFAULT_HORIZON, validate_horizon

RECENT_ROWS = 30


@dataclass(frozen=True)
class LogStream:
    """A stream of ``entries`` appended exactly once by Spark's built-in Parquet sink."""

    entries: DataFrame
    path: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = self.entries.writeStream.option(
            "checkpointLocation", f"{self.path}/_progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            self.path, "parquet"
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the log."""
        self.start(availableNow=True).awaitTermination()
        return self.entries.sparkSession.read.schema(self.entries.schema).parquet(
            self.path
        )


class _RecentValuesTracker(StatefulProcessor):
    """Emit each new ``day`` of a series with its trailing ``recent`` values, newest first."""

    def __init__(self, keys: Sequence[str], depth: int) -> None:
        self._keys, self._depth = keys, depth

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._tail = handle.getValueState("tail", "last_day int, recent binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last_day, history_bytes = self._tail.get() or (
            -np.inf,
            np.full(self._depth, np.nan).tobytes(),
        )
        daily_pdf = (
            pd.concat(rows)
            .sort_values(["day", "y"], ascending=False)
            .drop_duplicates("day")
        )
        daily_pdf = daily_pdf[daily_pdf["day"] > last_day]
        if len(daily_pdf):
            values = np.append(
                daily_pdf["y"].to_numpy(float), np.frombuffer(history_bytes)
            )
            windows = sliding_window_view(values, self._depth)[: len(daily_pdf)]
            self._tail.update((int(daily_pdf["day"].iloc[0]), windows[0].tobytes()))
            yield daily_pdf[[*self._keys, "day"]].assign(recent=list(windows))


def stream_trend_log(
    daily_df: DataFrame,
    keys: Sequence[str],
    path: str,
    model: RuleForecaster = BASELINE,
    horizon: int = DEFAULT_HORIZON,
) -> LogStream:
    """Log the forecast trend for each ``origin`` with enough gap-free history for the model.

    Each entry has ``next_forecast``, the ``forecast_mean`` over the horizon, the ``recent_mean`` of
    the last 30 rows, and the ``trend`` from ``recent_mean`` to ``forecast_mean``. Days may arrive
    in any order within a batch. Entries are immutable, so a day on or before its series' latest day
    from an earlier batch is ignored. The session requires ``table_stream.ROCKSDB_STATE_SETTINGS``.
    """
    epoch_days_df = daily_df.select(
        *keys, unix_date("ds").alias("day"), null_if_non_finite("y").alias("y")
    )
    schema = keyed_schema(epoch_days_df, [*keys, "day"], "recent array<double>")
    processor = _RecentValuesTracker(list(keys), max(model.reach, RECENT_ROWS))
    entries_df = (
        epoch_days_df.groupBy(*keys)
        .transformWithStateInPandas(processor, schema, "append", "none")
        .where(size(_filter_finite(F.slice("recent", 1, model.reach))) == model.reach)
        .withColumn(
            "recent_mean",
            _array_mean(_filter_finite(F.slice("recent", 1, RECENT_ROWS))),
        )
        .withColumn("recent", F.slice("recent", 1, model.reach))
        .withColumn("path", model.path(lit(validate_horizon(horizon))))
        .select(
            *keys,
            date_from_unix_date("day").alias("origin"),
            col("path")[0].alias("next_forecast"),
            _array_mean(col("path")).alias("forecast_mean"),
            "recent_mean",
        )
        .withColumn("trend", trend_label("recent_mean", "forecast_mean"))
    )
    return LogStream(entries_df, path.rstrip("/"))


def _filter_finite(values: Column) -> Column:
    return F.filter(values, lambda value: null_if_non_finite(value).isNotNull())


def _array_mean(values: Column) -> Column:
    total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
    return try_divide(total, size(values))
