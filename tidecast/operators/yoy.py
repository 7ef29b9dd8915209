"""Year-over-year comparison of dated rows or of yearly totals.

A *yearly table* has at most one row per key and ``year``, with ``value`` and ``count``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    make_date,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from tidecast.functions.dates import day_of
from tidecast.functions.numbers import null_if_non_finite
from tidecast.functions.reporting import format_diff, format_pct

AGGREGATIONS = ("avg", "sum", "last")


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of years to compare."""

    first: int = 2019
    last: int = 2024

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the year range {self.first} to {self.last} ends before it starts"
            )

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))


DEFAULT_YEARS = YearRange()


@dataclass(frozen=True)
class Period:
    """An inclusive date range that recurs every year.

    Each bound is ``MM-DD`` or a date whose year is ignored. In non-leap years, 29 February is
    treated as 1 March. The period is empty if ``start`` is after ``end``.
    """

    start: str | date
    end: str | date

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            _parse_month_day(bound)

    def contains(self, time_col: str) -> Column:
        """Return a boolean column that is true if ``time_col`` is within that year's period."""

        def resolve_bound(bound: str | date) -> Column:
            month, day = _parse_month_day(bound)
            return date_add(make_date(year(time_col), lit(month), lit(1)), day - 1)

        return day_of(time_col).between(
            resolve_bound(self.start), resolve_bound(self.end)
        )


def _parse_month_day(bound: str | date) -> tuple[int, int]:
    match = re.fullmatch(r"(?:\d{4}-)?(\d{2})-(\d{2})", str(bound))
    if not match:
        raise ValueError(f"a period bound must be MM-DD or a date, not {bound!r}")
    leap_year_date = date(2000, int(match[1]), int(match[2]))
    return leap_year_date.month, leap_year_date.day


def _build_aggregation_array(
    agg_exprs: Mapping[str, Column], aggs: Sequence[str]
) -> Column:
    if not aggs or not set(aggs) <= set(AGGREGATIONS):
        raise ValueError(f"aggregations must be among {', '.join(AGGREGATIONS)}")
    return array(
        *[struct(lit(agg).alias("agg"), agg_exprs[agg].alias("value")) for agg in aggs]
    )


def aggregate_by_year(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    aggs: Sequence[str] = ("avg",),
    latest_by: str | None = None,
    periods: Mapping[str, Period] | None = None,
) -> DataFrame:
    """Aggregate dated, finite values into a yearly table per ``agg`` in ``aggs``, in one pass.

    ``last`` is the value at the latest timestamp, with ties broken by the highest ``latest_by``.
    If ``periods`` is given, results are also grouped by ``period``, and a year whose rows all fall
    outside a period has count 0 for it.
    """
    valid_rows = df.filter(
        isnotnull(time_col) & null_if_non_finite(value_col).isNotNull()
    )
    group_cols = list(keys)
    value_expr = col(value_col)
    if periods:
        period_flags = [
            struct(
                lit(name).alias("period"), period.contains(time_col).alias("_inside")
            )
            for name, period in periods.items()
        ]
        valid_rows = valid_rows.select("*", inline(array(*period_flags)))
        group_cols = [*keys, "period"]
        value_expr = when(col("_inside"), value_expr)
    sort_key = when(value_expr.isNotNull(), struct(time_col, latest_by or value_col))
    agg_exprs = {
        "avg": avg(value_expr),
        "sum": F.sum(value_expr),
        "last": max_by(value_expr, sort_key),
    }
    return (
        valid_rows.groupBy(*group_cols, year(time_col).alias("year"))
        .agg(
            _build_aggregation_array(agg_exprs, aggs).alias("_values"),
            F.count(value_expr).alias("count"),
        )
        .select(*group_cols, "year", inline("_values"), "count")
    )


def yearly_from_totals(
    totals: DataFrame, keys: Sequence[str], aggs: Sequence[str] = ("avg",)
) -> DataFrame:
    """Convert yearly totals to a yearly table per ``agg``; only ``avg`` divides by the count.

    A count below 1 is treated as 1, and a year with a null value gets count 0.
    """
    total = col("value")
    count = greatest("count", lit(1))
    return totals.select(
        *keys,
        "year",
        inline(
            _build_aggregation_array(
                {"avg": total / count, "sum": total, "last": total}, aggs
            )
        ),
        when(total.isNotNull(), count).otherwise(0).alias("count"),
    )


def merge_dated_and_manual(
    dated: DataFrame, manual: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Take each series from ``dated``, falling back to ``manual``; ``basis`` records the source."""
    combined = dated.withColumn("basis", lit("dated")).unionByName(
        manual.withColumn("basis", lit("manual"))
    )
    is_dated = col("basis") == "dated"
    return (
        combined.withColumn(
            "_has_dated", F.max(is_dated).over(Window.partitionBy(*keys))
        )
        .filter(is_dated == col("_has_dated"))
        .drop("_has_dated")
    )


def fill_missing_years(
    yearly: DataFrame, keys: Sequence[str], years: YearRange
) -> DataFrame:
    """Return one row per key and year in the range; missing years get a null value and count 0."""
    in_range = col("year").between(years.first, years.last)
    map_entry = when(in_range, struct("year", struct("value", "count")))
    year_stats = col("_by_year")[col("year")]
    return (
        yearly.groupBy(*keys)
        .agg(map_from_entries(collect_list(map_entry)).alias("_by_year"))
        .withColumn("year", explode(sequence(lit(years.first), lit(years.last))))
        .select(
            *keys,
            "year",
            year_stats["value"].alias("value"),
            coalesce(year_stats["count"], lit(0)).cast("bigint").alias("count"),
        )
    )


def _yoy_change_columns(keys: Sequence[str]) -> dict[str, Column]:
    previous_value = lag("value").over(Window.partitionBy(*keys).orderBy("year"))
    diff = col("value") - previous_value
    return {"diff": diff, "pct": try_divide(100 * diff, F.abs(previous_value))}


def add_yoy_change(yearly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``diff`` and ``pct`` against the previous row's value; ``pct`` is null if that is 0."""
    return yearly.withColumns(_yoy_change_columns(keys))


def compare_years(
    yearly: DataFrame, keys: Sequence[str], years: YearRange = DEFAULT_YEARS
) -> DataFrame:
    """Compute the year-over-year change for each year in the range.

    The change is null for both a missing year and the year after it.
    """
    return add_yoy_change(fill_missing_years(yearly, keys, years), keys)


def recalculate_yoy(edited: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Recompute ``diff`` and ``pct`` after edits, preserving them on rows flagged ``manual``."""
    return edited.withColumns(
        {
            name: when(col("manual"), col(name)).otherwise(computed)
            for name, computed in _yoy_change_columns(keys).items()
        }
    )


def format_yoy(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``diff`` and ``pct`` with formatted ``diff_text`` and ``pct_text`` columns."""
    return comparison.select(
        *keys,
        "year",
        "value",
        "count",
        format_diff("diff").alias("diff_text"),
        format_pct("pct").alias("pct_text"),
    )
