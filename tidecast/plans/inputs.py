"""Input table readers shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tidecast.functions.numbers import null_if_non_finite
from tidecast.sources.datasets import Datasets
from tidecast.sources.tables import read_table

SERIES_KEYS = ["series_id"]
READING_ORDER = ["ts", "seq"]


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prepared daily series, replacing non-finite values with null."""
    return read_table(spark, data_dir, "daily_series").withColumn(
        "y", null_if_non_finite("y")
    )


def read_dated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read observations with a non-null timestamp, replacing non-finite readings with null."""
    observations = read_table(spark, data_dir, "observations").filter(isnotnull("ts"))
    return observations.select(
        "seq", "series_id", "ts", null_if_non_finite("reading").alias("reading")
    )


def read_csv_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Read the CSV files stored in ``csv_lines`` as one row per line."""
    return Datasets(read_table(spark, data_dir, "csv_lines"))
