"""Queries that profile, classify and normalize a folder of CSV datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.jobs import exports, file_forecasts, folder, preparation
from tidecast.operators import extraction, triage
from tidecast.plans.inputs import read_csv_datasets
from tidecast.session import materialize
from tidecast.sources.datasets import FILE_KEYS
from tidecast.sources.outputs import Output
from tidecast.sources.tables import table_path


def _profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.triage_profile(read_csv_datasets(spark, data_dir))


def dataset_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file with its status, type and row count."""
    return triage.catalogue(read_csv_datasets(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty, numeric and date values per file and column."""
    return triage.profile_columns(read_csv_datasets(spark, data_dir))


def classify_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as a time series, ratings, items or a generic table."""
    classified = triage.classify_datasets(_profile_datasets(spark, data_dir))
    return classified.select(
        *FILE_KEYS, "type", "date_position", "value_position", "text_position"
    )


def dataset_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, row count and share of files per dataset type."""
    return triage.dataset_type_counts(
        triage.classify_datasets(_profile_datasets(spark, data_dir))
    )


def detect_price_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's date column and the price column to forecast."""
    return triage.detect_price_columns(read_csv_datasets(spark, data_dir))


def sniff_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's date and value columns from its first 80 rows."""
    return triage.sniff_roles(read_csv_datasets(spark, data_dir))


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the two-level headers of downloaded price files and return their cells."""
    return extraction.flatten_headers(read_csv_datasets(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all ratings files into a single table."""
    datasets = read_csv_datasets(spark, data_dir)
    profile = materialize(triage.triage_profile(datasets))
    return extraction.normalize_ratings(
        datasets, profile, triage.classify_datasets(profile)
    )


def normalize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all item files into a single table of item ids and text."""
    datasets = read_csv_datasets(spark, data_dir)
    profile = materialize(triage.triage_profile(datasets))
    return extraction.normalize_items(
        datasets, profile, triage.classify_datasets(profile)
    )


def export_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 500 rows of every file as quoted CSV and as JSON."""
    return exports.export_previews(
        read_csv_datasets(spark, data_dir), Output.scratch(spark, "previews")
    )


def preprocess_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each file with date and price columns to a daily series."""
    output = Output.scratch(spark, "folder_series")
    return preparation.preprocess_folder(read_csv_datasets(spark, data_dir), output)


def raw_folder_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model for each file with date and price columns, then forecast 30 days."""
    output = Output.scratch(spark, "file_forecasts")
    source = table_path(data_dir, "csv_lines")
    return file_forecasts.forecast_files(
        read_csv_datasets(spark, data_dir), output, source=source
    )


def folder_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each file according to its dataset type and return one summary row per file."""
    summaries = folder.summarize_datasets(
        read_csv_datasets(spark, data_dir),
        Output.scratch(spark, "folder_summary"),
        source=table_path(data_dir, "csv_lines"),
    )
    return summaries.drop("model", "explanation")
