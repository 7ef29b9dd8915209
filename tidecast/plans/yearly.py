"""Year-over-year (YoY) queries on timestamped rows, uploads and manually entered totals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tidecast.jobs import yearly
from tidecast.operators import year_edits, yoy
from tidecast.plans.inputs import SERIES_KEYS, read_csv_datasets
from tidecast.sources import yearly as yearly_files
from tidecast.sources.outputs import Output
from tidecast.sources.tables import read_table

PERIODS = {
    "early": yoy.Period("01-01", "02-29"),
    "summer": yoy.Period(date(2020, 6, 15), date(2020, 9, 15)),
}
ORDER_YEARS = yoy.YearRange(1995, 2002)


def _aggregate_readings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_table(spark, data_dir, "observations")
    return yoy.aggregate_by_year(
        readings, SERIES_KEYS, "ts", "reading", aggs=yoy.AGGREGATIONS, latest_by="seq"
    )


def _read_yearly_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yearly_entries")


def yoy_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY changes in average order value for each order priority."""
    group_keys = ["o_orderpriority"]
    orders = read_table(spark, data_dir, "orders").filter(isnotnull(*group_keys))
    yearly_values = yoy.aggregate_by_year(
        orders, group_keys, "o_orderdate", "o_totalprice"
    )
    return yoy.compare_years(yearly_values, group_keys, ORDER_YEARS)


def yoy_full_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY changes in the average, sum and last value of each series."""
    return yoy.compare_years(
        _aggregate_readings_by_year(spark, data_dir), [*SERIES_KEYS, "agg"]
    )


def yoy_partial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY changes for the early-year and summer periods."""
    readings = read_table(spark, data_dir, "observations")
    yearly_values = yoy.aggregate_by_year(
        readings, SERIES_KEYS, "ts", "reading", periods=PERIODS
    )
    return yoy.compare_years(yearly_values, [*SERIES_KEYS, "period"])


def upsert_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate manual totals and upsert them into a stored yearly table."""
    return yearly.merge_entries(
        _read_yearly_entries(spark, data_dir),
        SERIES_KEYS,
        Output.scratch(spark, "entries"),
    )


def yoy_dated_or_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY changes from observations, falling back to manual totals if a series has none."""
    totals = year_edits.upsert_years(_read_yearly_entries(spark, data_dir), SERIES_KEYS)
    manual_values = yoy.yearly_from_totals(totals, SERIES_KEYS, yoy.AGGREGATIONS)
    yearly_values = yoy.merge_dated_and_manual(
        _aggregate_readings_by_year(spark, data_dir), manual_values, SERIES_KEYS
    )
    return yoy.compare_years(yearly_values, [*SERIES_KEYS, "agg", "basis"])


def format_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the YoY comparison of manual totals and return the formatted result."""
    totals = year_edits.upsert_years(_read_yearly_entries(spark, data_dir), SERIES_KEYS)
    comparison = yoy.compare_years(
        yoy.yearly_from_totals(totals, SERIES_KEYS, ["sum"]), SERIES_KEYS
    )
    exported = yearly.export_comparison(
        comparison, SERIES_KEYS, Output.scratch(spark, "yoy")
    )
    return yoy.format_yoy(exported, SERIES_KEYS)


def yoy_upload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute YoY changes for each uploaded CSV file, regardless of its schema."""
    return yearly.compare_uploads(
        read_csv_datasets(spark, data_dir), Output.scratch(spark, "uploads")
    )


def yoy_yearly_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded yearly totals per series and compute YoY changes."""
    lines = read_table(spark, data_dir, "yearly_lines")
    return yearly.import_yearly(
        lines, SERIES_KEYS, Output.scratch(spark, "yearly_import")
    )


def read_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded yearly files into year, value and count columns."""
    return yearly_files.read_yearly(
        read_table(spark, data_dir, "yearly_lines"), SERIES_KEYS
    )


def yoy_edit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the edit log on the manual totals and write the result."""
    edits = read_table(spark, data_dir, "year_edits")
    output = Output.scratch(spark, "year_edits")
    return yearly.replay_edits(
        _read_yearly_entries(spark, data_dir), edits, SERIES_KEYS, output
    )
