"""Locale-independent formatting of numbers and labels for reports.

Differences are rounded to two decimals before formatting, so that ties round away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    regexp_replace,
    replace,
    when,
)

from tidecast.functions.columns import as_column

TREND_TOLERANCE = 0.02
MISSING_PLACEHOLDER = "-"
CAVEAT = "The model is a simple one, so check the forecast against the history before using it."


def format_fixed_point(number: Column | str, decimals: int) -> Column:
    """Format a number with exactly ``decimals`` decimal places and no thousands separators."""
    return replace(format_number(number, decimals), lit(","))


def format_diff(diff: Column | str) -> Column:
    """Format a difference with thousands separators and at most two decimals: ``-1,234.5``."""
    formatted = regexp_replace(format_number(F.round(diff, 2), 2), r"(\.00|0)\z", "")
    return coalesce(formatted, lit(MISSING_PLACEHOLDER))


def format_pct(pct: Column | str) -> Column:
    """Format a percentage with exactly two decimals: ``16.67%``."""
    return coalesce(
        concat(format_fixed_point(F.round(pct, 2), 2), lit("%")),
        lit(MISSING_PLACEHOLDER),
    )


def trend_label(recent_mean: Column | str, forecast_mean: Column | str) -> Column:
    """Label a forecast ``increase``, ``decrease`` or ``similar`` (within 2% of the recent mean)."""
    change = as_column(forecast_mean) - as_column(recent_mean)
    tolerance = TREND_TOLERANCE * F.abs(recent_mean)
    return (
        when(change > tolerance, "increase")
        .when(change < -tolerance, "decrease")
        .when(change.isNotNull(), "similar")
    )


def explain_forecast(
    n_points: Column | str, mae: Column | str, rmse: Column | str, trend: Column | str
) -> Column:
    """Build a one-line forecast explanation, omitting null metrics."""

    def format_sentence(prefix: str, value: Column) -> Column:
        return concat(lit(prefix), value, lit("."))

    return concat_ws(
        " ",
        format_sentence("MAE ", format_fixed_point(mae, 3)),
        format_sentence("RMSE ", format_fixed_point(rmse, 3)),
        format_sentence("Days of history: ", as_column(n_points).cast("string")),
        format_sentence("Outlook against the recent level: ", as_column(trend)),
        lit(CAVEAT),
    )
