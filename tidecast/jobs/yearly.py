"""Jobs that maintain yearly tables and export their year-over-year comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tidecast.functions.numbers import leading_number
from tidecast.operators import year_edits, yoy
from tidecast.operators.cleaning import is_valid_observation
from tidecast.operators.extraction import dated_values_of
from tidecast.operators.triage import sniff_roles
from tidecast.operators.upserts import get_latest_per_key
from tidecast.session import materialize
from tidecast.sources.datasets import FILE_KEYS, Datasets
from tidecast.sources.outputs import Output
from tidecast.sources.stored_table import StoredTable
from tidecast.sources.yearly import read_yearly

# Column names of an exported comparison, following the series key columns.
EXPORT_HEADER = ("Year", "Value", "Count", "Diff", "Pct")
# A series has only a few years, so creating its partition costs far more than writing its rows.
MAX_SERIES_FOLDERS = 1_000


def export_comparison(
    comparison_df: DataFrame, keys: Sequence[str], output: Output
) -> DataFrame:
    """Write the formatted comparison to the ``yoy`` CSV and return the unformatted DataFrame.

    The output is partitioned by series if there are at most ``MAX_SERIES_FOLDERS`` series.
    Otherwise it is unpartitioned and sorted by series and year, with the same header and rows.
    """
    comparison_df = materialize(comparison_df)
    formatted_df = yoy.format_yoy(comparison_df, keys).toDF(*keys, *EXPORT_HEADER)
    if comparison_df.select(*keys).distinct().count() <= MAX_SERIES_FOLDERS:
        output.csv("yoy", formatted_df, keys, ["Year"])
    else:
        output.csv("yoy", formatted_df, order=[*keys, "Year"])
    return comparison_df


def compare_uploads(
    datasets: Datasets,
    output: Output,
    *,
    years: yoy.YearRange = yoy.DEFAULT_YEARS,
    agg: str = "avg",
    periods: Mapping[str, yoy.Period] | None = None,
) -> DataFrame:
    """Infer each file's date and value columns and export its year-over-year comparison.

    The ``valid_rows`` report counts the rows in each file that have both a date and a number.
    """
    values_df = dated_values_of(
        datasets, materialize(sniff_roles(datasets)), leading_number
    )
    valid_df = materialize(values_df.filter(is_valid_observation()))
    counts_df = valid_df.groupBy(*FILE_KEYS).agg(count("*").alias("n_valid"))
    report_df = (
        datasets.scan()
        .drop("header")
        .join(counts_df, FILE_KEYS, "left")
        .fillna(0, ["n_valid"])
    )
    output.json("valid_rows", report_df)

    keys = [*FILE_KEYS, "period"] if periods else FILE_KEYS
    yearly_df = yoy.aggregate_by_year(
        valid_df,
        FILE_KEYS,
        "ts",
        "value",
        aggs=[agg],
        latest_by="line_no",
        periods=periods,
    )
    return export_comparison(yoy.compare_years(yearly_df, keys, years), keys, output)


def import_yearly(
    lines_df: DataFrame,
    keys: Sequence[str],
    output: Output,
    *,
    years: yoy.YearRange = yoy.DEFAULT_YEARS,
    agg: str = "avg",
) -> DataFrame:
    """Upsert uploaded yearly totals into the ``totals`` table and export its comparison.

    The last line of the latest upload is kept for each series and year, so uploads can arrive
    out of order or more than once.
    """
    upsert_keys = [*keys, "year"]
    order_cols = ["upload_id", "line_no"]
    table = StoredTable(
        output.spark, output.folder("totals"), upsert_keys, latest_by=order_cols
    )
    table.upsert(
        get_latest_per_key(read_yearly(lines_df, keys), upsert_keys, order_cols),
        output.stamp,
    )
    yearly_df = yoy.yearly_from_totals(table.read(), keys, [agg])
    return export_comparison(yoy.compare_years(yearly_df, keys, years), keys, output)


def merge_entries(
    entries_df: DataFrame, keys: Sequence[str], output: Output
) -> DataFrame:
    """Upsert valid entries into the ``entries`` table and return its contents.

    Rejected entries are written to the ``problems`` report.
    """
    upsert_keys = [*keys, "year"]
    table = StoredTable(
        output.spark, output.folder("entries"), upsert_keys, latest_by=["entry_id"]
    )
    table.upsert(year_edits.upsert_years(entries_df, keys), output.stamp)
    rejected_df = year_edits.get_rejected_entries(entries_df)
    output.json(
        "problems",
        rejected_df.select("entry_id", *keys, col("reason").alias("problem")),
    )
    return table.read()


def replay_edits(
    entries_df: DataFrame, edits_df: DataFrame, keys: Sequence[str], output: Output
) -> DataFrame:
    """Apply the full edit log to the entries, then update and export the ``corrected`` table.

    Every series in the inputs is overwritten, including rows that were deleted or moved, so
    the job is idempotent.
    """
    table = StoredTable(output.spark, output.folder("corrected"), [*keys, "year"])
    corrected_df = year_edits.apply_edits(
        year_edits.upsert_years(entries_df, keys), edits_df, keys
    )
    series_df = entries_df.select(*keys).union(edits_df.select(*keys)).distinct()
    table.replace(series_df, corrected_df, output.stamp)
    return export_comparison(table.read(), keys, output)
