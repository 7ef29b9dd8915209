"""Tests that reads of partitioned tables scan only the required partitions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.builders import KEY, make_bar, day, create_df, collect_with_partition_counts
from tidecast.jobs.refresh import DailyGrid
from tidecast.operators.prices import get_requested_prices
from tidecast.sources.daily_table import DailyTable
from tidecast.sources.stored_table import StoredTable

FEEDS = ("primary", "local")
SYMBOLS = [*(f"S{i}" for i in range(60)), "", "s1", "A/B = 100%"]


@pytest.fixture(scope="module")
def bars(spark):
    bar_args = [
        (symbol, day(offset), 1.0, feed)
        for symbol in SYMBOLS
        for offset in (0, 1, 1)
        for feed in FEEDS
    ]
    return create_df(
        spark,
        "price_bars",
        [make_bar(bar_id, *args) for bar_id, args in enumerate(bar_args)],
    )


def test_single_month_batch_scans_one_partition_per_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["name", "month"], bucket_by=col("month"))
    for version in range(2):
        rows = [(name, month, version) for name in SYMBOLS for month in range(12)]
        table.upsert(
            create_df(spark, "name string, month int, y int", rows), f"load{version}"
        )
    keys_df = create_df(
        spark, "name string, month int", [(name, 5) for name in SYMBOLS]
    )
    assert collect_with_partition_counts(table.read(keys_df)) == (
        sorted((name, 5, 1) for name in SYMBOLS),
        [2],
    )


@pytest.fixture(scope="module")
def year_of_days(spark, tmp_path_factory):
    """Daily series from 1 January to 20 December, plus a dormant series that ends on 10 March."""
    path = str(tmp_path_factory.mktemp("grid"))
    end_dates = dict.fromkeys(SYMBOLS, date(2021, 12, 20)) | {
        "dormant": date(2021, 3, 10)
    }
    rows = [
        (name, ds, 1.0)
        for name, end in end_dates.items()
        for ds in (date(2021, 1, 1), end)
    ]
    DailyGrid(spark, path, KEY).merge(
        create_df(spark, "daily_series", rows), "ds", "y", "year"
    )
    return DailyTable(spark, path, KEY)


@pytest.mark.parametrize(
    ("names", "ds", "n_days", "n_months"),
    [
        (SYMBOLS, date(2021, 12, 21), len(SYMBOLS), 1),
        ([*SYMBOLS, "dormant", "unseen"], date(2022, 2, 1), len(SYMBOLS) + 1, 2),
        (["S1"], date(2021, 11, 1), 1 + 30 + 20, 3),
    ],
    ids=["the next day of all", "a dormant series wakes", "a late day"],
)
def test_incremental_load_scans_only_required_months(
    spark, year_of_days, names, ds, n_days, n_months
):
    schema = "series_id string, ds date, n_readings long, total double"
    load_df = create_df(spark, schema, [(name, ds, 1, 2.0) for name in names])
    stored_df = year_of_days.stacked_with(load_df, context=1).filter(
        isnotnull("before")
    )
    rows, partition_counts = collect_with_partition_counts(stored_df.select(*KEY, "ds"))
    assert (len(rows), partition_counts) == (n_days, [n_months])
