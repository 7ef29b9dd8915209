"""Export jobs for users and downstream systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    format_string,
    lit,
    ltrim,
    map_from_arrays,
    transform,
    when,
)

from tidecast.functions.cells import to_quoted_csv_line
from tidecast.functions.text import safe_folder_name
from tidecast.operators.cleaning import coerce_numeric
from tidecast.operators.extraction import previews
from tidecast.operators.prices import PRICE_COLUMNS
from tidecast.session import materialize, spread
from tidecast.sources.datasets import FILE_KEYS, Datasets
from tidecast.sources.outputs import Output


def export_bars(bars: DataFrame, output: Output) -> DataFrame:
    """Write all bar versions to the CSV ``bars``, partitioned by feed, and read them back."""
    if bars.isEmpty():
        raise ValueError("there are no bars to export")
    export_columns = (
        "bar_id",
        "feed",
        "symbol",
        "trade_date",
        *PRICE_COLUMNS,
        "volume",
    )
    versions = coerce_numeric(bars.select(*export_columns), PRICE_COLUMNS).distinct()
    return output.through_csv("bars", versions, by=["feed"])


def _as_record() -> Column:
    """Map column names to a row's cells, suffixing empty or duplicate names with their position."""
    header = col("header")

    def deduplicate_name(name: Column, position: Column) -> Column:
        is_valid_key = (name != "") & (array_position(header, name) == position + 1)
        # Header cells are trimmed, so a leading space avoids collisions with existing names.
        fallback_name = concat(lit(" "), ltrim(format_string("%s #%d", name, position)))
        return when(is_valid_key, name).otherwise(fallback_name)

    values = transform("cells", lambda cell: when(cell != "", cell))
    return map_from_arrays(transform(header, deduplicate_name), values)


def export_previews(datasets: Datasets, output: Output) -> DataFrame:
    """Write each file's first rows as quoted CSV (``previews``) and as JSON (``preview_records``).

    Headers differ, so each CSV preview is a separate file. Returns the written ``csv_line`` rows.
    """
    rows = materialize(previews(datasets))
    output.json(
        "preview_records",
        rows.select(*FILE_KEYS, "row_no", _as_record().alias("record")),
    )

    lines = rows.select(
        *FILE_KEYS, "row_no", to_quoted_csv_line("cells").alias("csv_line")
    )
    headers = datasets.readable().select(
        *FILE_KEYS, lit(0), to_quoted_csv_line("header")
    )
    (
        spread(lines.union(headers), *FILE_KEYS)
        .withColumn("by_file_path", safe_folder_name("file_path"))
        .sortWithinPartitions("by_file_path", "row_no")
        .select("csv_line", "by_file_path")
        .write.partitionBy("by_file_path")
        .text(output.new_path("previews"))
    )
    return lines
