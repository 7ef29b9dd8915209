"""Jobs that turn raw inputs into typed tables and gap-free series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from tidecast.operators import cleaning, prices
from tidecast.operators.extraction import dated_values_of
from tidecast.operators.grids import regularize
from tidecast.operators.ordering import forward_fill
from tidecast.operators.triage import detect_price_columns
from tidecast.session import materialize
from tidecast.sources.datasets import FILE_KEYS, Datasets
from tidecast.sources.outputs import Output


def preprocess_prices(bars: DataFrame, output: Output) -> DataFrame:
    """Write a gap-free daily close price series for each feed and symbol as ``processed``."""
    keys = ["feed", "symbol"]
    series = materialize(
        prices.get_daily_close_prices(prices.get_latest_bars(bars), keys)
    )
    output.csv("processed", series, keys, ["ds"])
    return series


def preprocess_csv(
    datasets: Datasets, output: Output, freqs: Sequence[str] = ("day",)
) -> DataFrame:
    """Reindex each file's ``Close`` column to every frequency in ``freqs``.

    The first column is the timestamp, and ``Close`` is located from each file's header. Timestamps
    must match the grid exactly, duplicates are resolved by keeping the last line, and gaps are
    forward-filled. Writes ``processed`` and ``problems``.
    """
    close_position = array_position(F.slice("header", 2, size("header")), "Close").cast(
        "int"
    )
    positions = datasets.readable().withColumns(
        {"date_position": lit(0), "value_position": close_position}
    )
    readings = materialize(
        dated_values_of(datasets, positions.filter(close_position > 0))
    )
    grid = regularize(
        readings, FILE_KEYS, "ts", "value", freqs=freqs, latest_by="line_no"
    )
    series = _write_filled(grid, [*FILE_KEYS, "freq"], output)
    dated_readings = readings.filter(isnotnull("ts"))
    output.json(
        "problems",
        _get_skipped_files(
            datasets.scan(), dated_readings, close_position == 0, "no_close_column"
        ),
    )
    return series


def _get_skipped_files(
    files: DataFrame, processed: DataFrame, is_value_missing: Column, reason: str
) -> DataFrame:
    problem = (
        when(col("status") != "ok", col("status"))
        .when(col("n_rows") == 0, "empty")
        .when(is_value_missing, reason)
        .otherwise("no_dates")
    )
    skipped_files = files.join(
        processed.select(*FILE_KEYS).distinct(), FILE_KEYS, "left_anti"
    )
    return skipped_files.select(*FILE_KEYS, problem.alias("problem"))


def _write_filled(grid: DataFrame, keys: Sequence[str], output: Output) -> DataFrame:
    filled = forward_fill(materialize(grid.select(*keys, "ds", "y")), keys, ["ds"])
    series = materialize(filled.drop("was_filled"))
    output.csv("processed", series, keys, ["ds"])
    return series


def extract_prices(requests: DataFrame, bars: DataFrame, output: Output) -> DataFrame:
    """Write each request's bars as ``extracts``, and unmatched requests as ``problems``."""
    request_ranges = requests.select("request_id", "symbol", "start_date", "end_date")
    extracts = output.through_csv(
        "extracts",
        prices.get_requested_prices(request_ranges, bars).select(
            "request_id", "trade_date", "symbol", "close_price", "volume"
        ),
    )
    unmatched = request_ranges.join(
        extracts.select("request_id").distinct(), "request_id", "left_anti"
    )
    output.json("problems", unmatched.withColumn("problem", lit("no_data")))
    return extracts


def preprocess_folder(datasets: Datasets, output: Output) -> DataFrame:
    """Write the ``folder_series`` result as ``processed``, and skipped files as ``problems``."""
    series, problems = folder_series(datasets, output)
    output.json("problems", problems)
    return series


def folder_series(datasets: Datasets, output: Output) -> tuple[DataFrame, DataFrame]:
    """Detect each file's date and price columns and write its daily series as ``processed``.

    Rows are matched to the daily grid by exact timestamp, without averaging, and gaps are
    forward-filled. Returns the series and the ``problem`` for each skipped file.
    """
    detected_columns = materialize(detect_price_columns(datasets))
    positions = detected_columns.withColumnRenamed("target_position", "value_position")
    readings = materialize(
        dated_values_of(datasets, positions.filter(isnotnull("value_position")))
    )
    grid = regularize(readings, FILE_KEYS, "ts", "value", latest_by="line_no")
    series = _write_filled(grid, FILE_KEYS, output)
    files = datasets.scan().join(detected_columns, FILE_KEYS, "left")
    is_target_missing = isnotnull("date_position") & isnull("target_position")
    return series, _get_skipped_files(
        files, series, is_target_missing, "no_numeric_column"
    )


def clean_readings(
    raw_readings: DataFrame, keys: Sequence[str], output: Output
) -> DataFrame:
    """Write rows with a parseable date and value as ``readings``, and a ``report`` on all rows."""
    output.table(
        "readings", cleaning.clean_observations(raw_readings, "date_text", "value_text")
    )
    parsed = cleaning.parse_observations(raw_readings, "date_text", "value_text")
    return output.table("report", cleaning.cleaning_report(parsed, keys))
