"""Select daily prices from stored bars.

A *bar* has ``bar_id``, ``feed``, ``symbol``, ``trade_date`` and prices. A revised bar has a higher
``bar_id``, and a bar may be delivered more than once. When the bars come from a ``price_store``,
partition pruning limits the scan to the requested feed and symbols.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    upper,
)

from tidecast.functions.text import secondary_symbol
from tidecast.operators.cleaning import (
    CLOSE_COLUMN_NAMES,
    coerce_numeric,
    select_target,
)
from tidecast.operators.grids import fill_calendar
from tidecast.operators.skew import salted_join
from tidecast.operators.upserts import get_latest_per_key
from tidecast.sources.price_store import LAYOUT, near_symbols, of_listed_symbols

PRIMARY = "primary"
LOCAL = "local"
SECONDARY = "secondary"
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "adj_close")
BAR_KEYS = ("feed", "symbol", "trade_date")
SYMBOL_KEYS = ["symbol"]

# Each request fans out to a full price history, so keep the number of requests per task low.
_REQUESTS_PER_SALT = 500


@dataclass(frozen=True)
class DateRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date = date(2015, 1, 1)
    end: date = date(2024, 1, 1)

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"the range from {self.start} up to {self.end} holds no day"
            )

    def contains(self, date_col: str) -> Column:
        """Return a range predicate on ``date_col`` that can be pushed down to a Parquet scan."""
        return (col(date_col) >= self.start) & (col(date_col) < self.end)


DEFAULT_DATE_RANGE = DateRange()


def get_latest_bars(bars_df: DataFrame) -> DataFrame:
    """Return the latest version of each dated bar, with non-finite prices set to null."""
    valid_df = bars_df.filter(isnotnull("trade_date")).drop(*LAYOUT)
    price_cols = [name for name in PRICE_COLUMNS if name in bars_df.columns]
    return coerce_numeric(
        get_latest_per_key(valid_df, BAR_KEYS, ["bar_id"]), price_cols
    )


def load_prices(
    bars_df: DataFrame,
    symbols: Sequence[str] | None = None,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Return the latest bars from the primary feed, by default for all symbols and dates."""
    filtered_df = bars_df.filter(col("feed") == PRIMARY)
    if symbols is not None:
        filtered_df = of_listed_symbols(filtered_df, symbols)
    if date_range is not None:
        filtered_df = filtered_df.filter(date_range.contains("trade_date"))
    return get_latest_bars(filtered_df)


def select_close_prices(prices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the closing price series from the latest bars; raise if there is no close column."""
    close_df = select_target(
        prices_df, [*keys, "trade_date"], names=("close_price", *CLOSE_COLUMN_NAMES)
    )
    return close_df.withColumnRenamed("trade_date", "ds")


def get_daily_close_prices(prices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill closing prices for every calendar day from a series' first bar to its last."""
    return fill_calendar(select_close_prices(prices_df, keys), keys)


def get_requested_prices(requests_df: DataFrame, bars_df: DataFrame) -> DataFrame:
    """Join requests to bars on ``symbol``, keeping trade dates in ``[start_date, end_date)``."""
    trade_date = col("trade_date")
    return salted_join(
        requests_df,
        load_prices(near_symbols(bars_df, requests_df)),
        ["symbol"],
        salt_by=requests_df.columns,
        rows_per_salt=_REQUESTS_PER_SALT,
    ).filter((trade_date >= col("start_date")) & (trade_date < col("end_date")))


def coalesce_sources(
    tickers_df: DataFrame,
    bars_df: DataFrame,
    date_range: DateRange = DEFAULT_DATE_RANGE,
) -> DataFrame:
    """Return each distinct ``ticker``'s history from the highest-priority source that has data.

    The fallback order is the primary feed, the local feed (symbol as given, uppercase, lowercase),
    then the secondary feed. Sources are never mixed. Local bars are not filtered by ``date_range``.
    """
    ticker = col("ticker")
    sources_by_priority = [
        (PRIMARY, ticker),
        (LOCAL, ticker),
        (LOCAL, upper(ticker)),
        (LOCAL, lower(ticker)),
        (SECONDARY, secondary_symbol(ticker)),
    ]
    candidates = array(
        *[
            struct(
                lit(-i).alias("priority"),
                lit(feed).alias("feed"),
                symbol.alias("symbol"),
            )
            for i, (feed, symbol) in enumerate(sources_by_priority)
        ]
    )
    source_keys = ["feed", "symbol"]
    valid_df = bars_df.filter(isnotnull("trade_date")).filter(
        (col("feed") == LOCAL) | date_range.contains("trade_date")
    )
    available_sources_df = tickers_df.select("ticker", inline(candidates)).join(
        valid_df.select(*source_keys).distinct(), source_keys
    )
    return (
        get_latest_per_key(available_sources_df, ["ticker"], ["priority"])
        .join(get_latest_bars(valid_df), source_keys)
        .withColumnRenamed("symbol", "source_symbol")
        .select("ticker", "trade_date", "feed", "source_symbol", "close_price")
    )
