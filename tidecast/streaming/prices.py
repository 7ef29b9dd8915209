"""Current prices and forecasts over a stream of new, revised and redelivered bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.jobs.refresh import has_changed, merge_daily_closes
from tidecast.models.rules import BASELINE, RuleForecaster
from tidecast.operators.features import get_recent_values, filter_complete_history
from tidecast.operators.grids import DEFAULT_HORIZON, validate_horizon
from tidecast.operators.prices import (
    BAR_KEYS,
    PRICE_COLUMNS,
    SYMBOL_KEYS,
    get_latest_bars,
)
from tidecast.session import materialize
from tidecast.sources.daily_table import DailyTable
from tidecast.sources.stored_table import StoredTable
from tidecast.streaming.table_stream import TableStream


def stream_current_prices(bars_df: DataFrame, path: str) -> TableStream:
    """Maintain a table with the latest version of each bar.

    The table resolves versions by ``bar_id``, so the stream is stateless and bars may
    arrive in any order.
    """
    table = StoredTable(
        bars_df.sparkSession,
        path,
        BAR_KEYS,
        bucket_by=SYMBOL_KEYS,
        latest_by=["bar_id"],
    )

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(get_latest_bars(batch_df), label)

    return TableStream(
        bars_df.select(*BAR_KEYS, "bar_id", *PRICE_COLUMNS, "volume"),
        table,
        apply_batch,
    )


def stream_current_forecasts(
    bars_df: DataFrame,
    path: str,
    model: RuleForecaster = BASELINE,
    horizon: int = DEFAULT_HORIZON,
) -> TableStream:
    """Maintain a forecast for each symbol with no missing values in its lookback window.

    A revision can invalidate any closing price, so closes are persisted too. Each batch replaces
    the forecasts of the affected symbols and deletes those that can no longer be computed.
    """
    validate_horizon(horizon)
    closes_table = DailyTable(bars_df.sparkSession, f"{path}/closes", SYMBOL_KEYS)
    forecasts_table = StoredTable(bars_df.sparkSession, path, [*SYMBOL_KEYS, "step"])

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        daily_df = materialize(merge_daily_closes(closes_table, batch_df, model.reach))
        closes_table.write(daily_df, has_changed("bar_id", "y"), label)
        recent_df = materialize(get_recent_values(daily_df, SYMBOL_KEYS, model.reach))
        forecasts_df = model.project(
            filter_complete_history(recent_df, model.reach), SYMBOL_KEYS, horizon
        )
        forecasts_table.replace(recent_df.select(*SYMBOL_KEYS), forecasts_df, label)

    return TableStream(
        bars_df.select(*BAR_KEYS, "bar_id", "close_price"), forecasts_table, apply_batch
    )
