"""Queries that parse, sort, forward-fill and resample raw readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tidecast.functions.dates import parse_date
from tidecast.functions.numbers import edited_number, leading_number, strict_number
from tidecast.jobs import preparation
from tidecast.jobs.refresh import DailyGrid
from tidecast.operators import grids, ordering
from tidecast.plans.inputs import READING_ORDER, SERIES_KEYS, read_dated_readings
from tidecast.session import materialize, scratch_path
from tidecast.sources.outputs import Output
from tidecast.sources.tables import read_table

INCREMENTAL_LOAD_DATE = date(2024, 1, 1)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw date strings in ISO or day-first format."""
    raw_readings = read_table(spark, data_dir, "raw_readings")
    return raw_readings.select("seq", parse_date("date_text").alias("ts"))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw values three ways: strictly, by numeric prefix, and ignoring ``,`` and ``%``."""
    return read_table(spark, data_dir, "raw_readings").select(
        "seq",
        strict_number("value_text").alias("strict_number"),
        leading_number("value_text").alias("leading_number"),
        edited_number("value_text").alias("edited_number"),
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw readings, write the valid rows and report counts of dropped rows."""
    raw_readings = read_table(spark, data_dir, "raw_readings")
    return preparation.clean_readings(
        raw_readings, SERIES_KEYS, Output.scratch(spark, "clean_readings")
    )


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the observations of each series chronologically and write them in sorted order."""
    numbered = ordering.sort_series(
        read_dated_readings(spark, data_dir), SERIES_KEYS, READING_ORDER
    )
    readings = materialize(
        numbered.select(*SERIES_KEYS, "position", "seq", "ts", "reading")
    )
    return Output.scratch(spark, "sort_series").table(
        "sorted", readings, [*SERIES_KEYS, "position"]
    )


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 200 observations for each series."""
    latest = ordering.get_latest_rows(
        read_dated_readings(spark, data_dir), SERIES_KEYS, READING_ORDER, 200
    )
    return latest.select(*SERIES_KEYS, "recency", "seq", "ts", "reading")


def forward_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing readings within each series."""
    readings = read_dated_readings(spark, data_dir).withColumnRenamed("reading", "y")
    return ordering.forward_fill(readings, SERIES_KEYS, READING_ORDER)


def resample_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily means and forward-fill gaps."""
    return grids.resample(
        read_table(spark, data_dir, "observations"), SERIES_KEYS, "ts", "reading"
    )


def resample_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each user's event values to hourly means and forward-fill gaps."""
    events = read_table(spark, data_dir, "events").filter(isnotnull("user_id"))
    hourly = grids.resample(events, ["user_id"], "ts", "value", unit="hour")
    return hourly.withColumnRenamed("n_readings", "n_values")


def regularize_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align observations to a daily grid by exact timestamp, without averaging or filling."""
    readings = read_table(spark, data_dir, "observations")
    return grids.regularize(
        readings, SERIES_KEYS, "ts", "reading", latest_by="seq"
    ).drop("freq")


def refresh_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily grid for rows loaded before 2024, then incrementally merge the rest."""
    readings = read_table(spark, data_dir, "observations")
    is_incremental = col("loaded_on") >= INCREMENTAL_LOAD_DATE
    grid = DailyGrid(spark, scratch_path(spark, "daily_grid"), SERIES_KEYS)
    grid.merge(readings.filter(~is_incremental), "ts", "reading", "first")
    initial_counts = grid.read().select(
        *SERIES_KEYS, "ds", col("n_readings").alias("n_before")
    )
    grid.merge(readings.filter(is_incremental), "ts", "reading", "second")
    merged = grid.read().join(initial_counts, [*SERIES_KEYS, "ds"], "left")
    return merged.select(*SERIES_KEYS, "ds", "y", "n_readings", "n_before")
