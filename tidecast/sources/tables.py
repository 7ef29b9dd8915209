"""Schemas and readers for the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "observations": (
        "seq bigint, series_id string, ts timestamp_ntz, reading double, loaded_on date"
    ),
    "raw_readings": "seq bigint, series_id string, date_text string, value_text string",
    "price_bars": (
        "bar_id bigint, feed string, symbol string, trade_date date, open_price double, "
        "high_price double, low_price double, close_price double, adj_close double, "
        "volume bigint, loaded_on date"
    ),
    "forecast_requests": (
        "request_id bigint, symbol string, start_date date, end_date date, horizon int, "
        "model_choice string"
    ),
    "daily_series": "series_id string, ds date, y double",
    "stored_forecasts": (
        "series_id string, model_name string, origin date, ds date, forecast double"
    ),
    "csv_lines": "file_path string, line_no bigint, line_text string",
    "yearly_lines": "upload_id bigint, line_no bigint, series_id string, line_text string",
    "yearly_entries": (
        "entry_id bigint, series_id string, entry_year int, entry_value double, entry_count bigint"
    ),
    "year_edits": (
        "edit_id bigint, series_id string, edit_kind string, edit_year int, new_year int, "
        "new_value double, new_count bigint, new_diff double, new_pct double"
    ),
    "ratings": "seq bigint, user_id bigint, item_id bigint, rating double",
    "item_texts": "seq bigint, item_id bigint, title string, description string",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
    "orders": (
        "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
