"""Align raw rows to a regular calendar, by resampling or by exact timestamp match."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    last,
    last_day,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    raise_error,
    sequence,
    try_divide,
    weekday,
    when,
)

from tidecast.functions.dates import day_of, hour_of
from tidecast.functions.numbers import null_if_non_finite
from tidecast.session import spread

DEFAULT_HORIZON = 30
MAX_HORIZON = 365

_FRIDAY = 4


@dataclass(frozen=True)
class Calendar:
    """Time slots spaced one ``unit`` apart and filtered by the ``keeps`` predicate."""

    unit: str
    keeps: Callable[[Column], Column] = isnotnull


CALENDARS = {
    "hour": Calendar("hour"),
    "day": Calendar("day"),
    "business_day": Calendar("day", lambda ds: weekday(day_of(ds)) <= _FRIDAY),
    "week": Calendar("day", lambda ds: weekday(day_of(ds)) == _FRIDAY),
    "month": Calendar("day", lambda ds: last_day(day_of(ds)) == day_of(ds)),
}
_TRUNCATIONS = {"hour": hour_of, "day": day_of}


def time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``ds`` ascending."""
    return Window.partitionBy(*keys).orderBy("ds")


def last_non_null(value_col: str, keys: Sequence[str]) -> Column:
    """Return the latest non-null ``value_col`` of a series up to the current row."""
    cumulative_window = time_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return last(value_col, ignorenulls=True).over(cumulative_window)


def _unit_interval(unit: str) -> Column:
    return expr(f"INTERVAL 1 {unit}")


def _explode_slots(
    df: DataFrame, slot_col: str, start_col: str, end_col: str, unit: str
) -> DataFrame:
    """Explode each time range into one row per slot, by day first to limit array size."""
    daily_df = df.withColumn(
        slot_col, explode(sequence(start_col, end_col, _unit_interval("day")))
    )
    return daily_df if unit == "day" else _explode_hours(daily_df, slot_col, end_col)


def _explode_hours(df: DataFrame, slot_col: str, end_col: str) -> DataFrame:
    day_end = least(col(slot_col) + expr("INTERVAL 23 HOURS"), end_col)
    return df.withColumn(
        slot_col, explode(sequence(slot_col, day_end, _unit_interval("hour")))
    )


def fill_calendar(df: DataFrame, keys: Sequence[str], unit: str = "day") -> DataFrame:
    """Add the missing slots between each series' first and last ``ds`` and forward-fill ``y``.

    Leading nulls are preserved, and other columns are null in added rows. Each row is exploded
    over the gap that follows it, which avoids a join with a calendar table.
    """
    gap_end = lead("ds").over(time_ordered_window(keys)) - _unit_interval(unit)
    other_cols = [name for name in df.columns if name not in (*keys, "ds", "y")]
    ranges_df = spread(df, *keys).withColumns(
        {"y": last_non_null("y", keys), "_until": coalesce(gap_end, "ds")}
    )
    return _explode_slots(ranges_df, "_slot", "ds", "_until", unit).select(
        *keys,
        col("_slot").alias("ds"),
        *[
            when(col("_slot") == col("ds"), col(name)).alias(name)
            for name in other_cols
        ],
        "y",
    )


def aggregate_by_slot(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, unit: str = "day"
) -> DataFrame:
    """Compute the count (``n_readings``) and sum (``total``) of finite values per day or hour."""
    if unit not in _TRUNCATIONS:
        raise ValueError(f"unit must be one of {', '.join(_TRUNCATIONS)}")
    return (
        df.filter(isnotnull(time_col))
        .groupBy(*keys, _TRUNCATIONS[unit](time_col).alias("ds"))
        .agg(
            count(null_if_non_finite(value_col)).alias("n_readings"),
            F.sum(null_if_non_finite(value_col)).alias("total"),
        )
    )


def resample(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, unit: str = "day"
) -> DataFrame:
    """Average raw rows per day or hour into a gap-free series: ``ds``, ``n_readings``, ``y``."""
    totals_df = aggregate_by_slot(df, keys, time_col, value_col, unit)
    means_df = totals_df.withColumn("y", try_divide("total", "n_readings")).drop(
        "total"
    )
    return fill_calendar(means_df, keys, unit).fillna(0, ["n_readings"])


def regularize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    freqs: Sequence[str] = ("day",),
    latest_by: str | None = None,
) -> DataFrame:
    """Align rows to calendars by exact timestamp, returning ``freq``, ``ds``, ``matched``, ``y``.

    Slots run from a series' first timestamp to its last and keep the first row's time of day. Rows
    between slots are dropped, and nothing is averaged or filled. Duplicate timestamps resolve to
    the row with the highest ``latest_by``, or raise an error if ``latest_by`` is not set.
    """
    if not freqs or not set(freqs) <= set(CALENDARS):
        raise ValueError(f"freqs must be among {', '.join(CALENDARS)}")
    if latest_by:
        deduped_value = max_by(value_col, latest_by)
    else:
        duplicate_error = raise_error(
            "a series has several rows at one time; pass latest_by to choose"
        )
        deduped_value = when(count("*") == 1, F.max(value_col)).otherwise(
            duplicate_error
        )
    valid_df = df.filter(isnotnull(time_col))
    points_df = valid_df.groupBy(*keys, col(time_col).alias("ds")).agg(
        lit(True).alias("matched"), null_if_non_finite(deduped_value).alias("y")
    )
    ranges_df = valid_df.groupBy(*keys).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    return (
        _calendar_slots(spread(ranges_df, *keys), keys, freqs)
        .join(points_df, [*keys, "ds"], "left")
        .select(*keys, "freq", "ds", isnotnull("matched").alias("matched"), "y")
    )


def _calendar_slots(
    ranges_df: DataFrame, keys: Sequence[str], freqs: Sequence[str]
) -> DataFrame:
    def build_slots(unit: str) -> DataFrame:
        unit_freqs = [freq for freq in freqs if CALENDARS[freq].unit == unit]
        matching_freqs = array(
            *[when(CALENDARS[freq].keeps(col("ds")), freq) for freq in unit_freqs]
        )
        slots_df = _explode_slots(ranges_df, "ds", "_first", "_last", "day")
        if unit == "hour":
            # A mistyped year can produce millions of hours, so repartition by day to avoid skew.
            slots_df = _explode_hours(spread(slots_df, *keys, "ds"), "ds", "_last")
        return slots_df.select(*keys, "ds", explode(matching_freqs).alias("freq"))

    units = sorted({CALENDARS[freq].unit for freq in freqs})
    return reduce(DataFrame.union, map(build_slots, units)).filter(isnotnull("freq"))


def validate_horizon(horizon: int) -> int:
    """Return ``horizon``, or raise ValueError if it is not between 1 and ``MAX_HORIZON`` days."""
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be between 1 and {MAX_HORIZON}, not {horizon}")
    return horizon


def future_dates(
    series_df: DataFrame, keys: Sequence[str], horizon: int | str = DEFAULT_HORIZON
) -> DataFrame:
    """Generate the calendar days after each series' last row as ``step`` (from 1) and ``ds``.

    ``horizon`` is the number of days, or the name of a column that holds it for each series.
    """
    n_steps = (
        F.max(horizon) if isinstance(horizon, str) else lit(validate_horizon(horizon))
    )
    return (
        series_df.groupBy(*keys)
        .agg(F.max("ds").alias("_last"), n_steps.alias("_steps"))
        .withColumn("step", explode(sequence(lit(1), "_steps")))
        .select(*keys, "step", date_add("_last", "step").alias("ds"))
    )


def explode_forecasts(
    df: DataFrame, keys: Sequence[str], forecast_array: Column
) -> DataFrame:
    """Explode the array of forecasts after ``last_day`` into ``step``, ``ds``, ``forecast``."""
    step = col("_index") + 1
    return df.select(
        *keys, "last_day", posexplode(forecast_array).alias("_index", "forecast")
    ).select(
        *keys, step.alias("step"), date_add("last_day", step).alias("ds"), "forecast"
    )
