"""Daily means and year-over-year tables over streams of readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.cleaning import clean_observations
from tidecast.operators.grids import aggregate_by_slot
from tidecast.operators.yoy import DEFAULT_YEARS, YearRange, add_yoy_change
from tidecast.sources.stored_table import StoredTable
from tidecast.streaming.table_stream import TableStream


def daily_means(
    readings_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    path: str,
) -> TableStream:
    """Maintain ``n_readings`` and the mean ``y`` per day, upserting the days each batch changes."""
    totals_df = aggregate_by_slot(
        readings_df.filter(null_if_non_finite(value_col).isNotNull()),
        keys,
        time_col,
        value_col,
    )
    means_df = totals_df.withColumn("y", col("total") / col("n_readings")).drop("total")
    table = StoredTable(readings_df.sparkSession, path, [*keys, "ds"], bucket_by=keys)
    return TableStream(means_df, table, table.upsert, "update")


def stream_year_over_year(
    raw_df: DataFrame, keys: Sequence[str], path: str, years: YearRange = DEFAULT_YEARS
) -> TableStream:
    """Maintain year-over-year changes in each series' mean from ``date_text`` and ``value_text``.

    All years of a series share one state row. A late record therefore re-emits the whole series,
    which corrects the following year's change without reading the table.
    """

    def aggregate_year(year: int) -> Column:
        value = when(F.year("ts") == year, col("value"))
        return struct(
            lit(year).alias("year"),
            avg(value).alias("value"),
            count(value).alias("count"),
        )

    yearly_df = (
        clean_observations(raw_df, "date_text", "value_text")
        .groupBy(*keys)
        .agg(array(*map(aggregate_year, years)).alias("years"))
        .select(*keys, inline("years"))
    )
    table = StoredTable(raw_df.sparkSession, path, [*keys, "year"], bucket_by=keys)

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        table.upsert(add_yoy_change(batch_df, keys), label)

    return TableStream(yearly_df, table, apply_batch, "update")
