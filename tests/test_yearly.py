"""Tests for year-over-year tables, edit replay and the yearly jobs."""

import csv
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.builders import KEY, create_df, collect_sorted_rows
from tidecast.jobs import yearly
from tidecast.operators import ordering, yoy
from tidecast.operators.year_edits import apply_edits
from tidecast.session import get_target_parallelism

YEARLY_SCHEMA = "series_id string, year int, value double, count bigint"


@pytest.fixture(scope="module")
def readings(spark):
    points = [
        (2019, 6, -50.0),
        (2020, 6, 0.0),
        (2021, 3, 10.0),
        (2021, 9, 30.0),
        (2023, 6, 40.0),
    ]
    rows = [("a", datetime(year, month, 1), value) for year, month, value in points]
    return create_df(spark, "series_id string, ts timestamp_ntz, value double", rows)


def test_yoy_change_after_negative_zero_and_missing_years(readings):
    yearly_df = yoy.aggregate_by_year(readings, KEY, "ts", "value")
    assert collect_sorted_rows(
        yoy.compare_years(yearly_df, KEY, yoy.YearRange(2019, 2023))
    ) == [
        ("a", 2019, -50, 1, None, None),
        ("a", 2020, 0, 1, 50, 100),
        ("a", 2021, 20, 2, 20, None),
        ("a", 2022, None, 0, None, None),
        ("a", 2023, 40, 1, None, None),
    ]


def test_period_rolls_over_leap_day_and_is_empty_when_reversed(readings):
    periods = {
        "early": yoy.Period("01-01", "02-29"),
        "reversed": yoy.Period("12-01", "2020-09-30"),
    }
    yearly_df = yoy.aggregate_by_year(
        readings, KEY, "ts", "value", aggs=["last"], periods=periods
    )
    assert collect_sorted_rows(
        yearly_df.filter("year = 2021"), "period", "value", "count"
    ) == [
        ("early", 10, 1),
        ("reversed", None, 0),
    ]


def test_rejects_invalid_arguments(readings):
    with pytest.raises(ValueError, match="ends before"):
        yoy.YearRange(2024, 2019)
    with pytest.raises(ValueError):
        yoy.Period("02-30", "03-01")
    with pytest.raises(ValueError, match="aggregations"):
        yoy.aggregate_by_year(readings, KEY, "ts", "value", aggs=["median"])


def reference_replay_edits(initial_rows, edits):
    """Apply edits sequentially to a dictionary, then recompute year-over-year changes."""
    table = {
        (name, year): (value, count, None) for name, year, value, count in initial_rows
    }
    for _, name, kind, year, new_year, value, count, diff, pct in sorted(edits):
        if kind == "clear":
            table = {key: row for key, row in table.items() if key[0] != name}
        elif kind in ("save", "delete") and year is not None:
            prev_override = table.pop((name, year), (None, None, None))[2]
            if kind == "save":
                override = (
                    prev_override if diff is None and pct is None else (diff, pct)
                )
                table[name, new_year or year] = (value, count or 0, override)
    rows, last_values = [], {}
    for (name, year), (value, count, override) in sorted(table.items()):
        prev_value, last_values[name] = last_values.get(name), value
        diff = None if None in (value, prev_value) else value - prev_value
        pct = 100 * diff / abs(prev_value) if diff is not None and prev_value else None
        rows.append(
            (name, year, value, count, *(override or (diff, pct)), override is not None)
        )
    return rows


def test_join_based_edits_match_sequential_replay(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 10)
    rng, years = random.Random(2), range(2019, 2024)

    def sample_or_none(probability, value):
        return value if rng.random() < probability else None

    names = ["hot"] * 40 + [f"s{n}" for n in range(80)]
    initial_rows = [
        (name, year, float(year - 2020), 1) for name in set(names) for year in years[:3]
    ]
    edits = [
        (
            edit_id,
            rng.choice(names),
            rng.choice(["save"] * 24 + ["delete"] * 4 + ["clear", "undo", None]),
            sample_or_none(0.95, rng.choice(years)),
            sample_or_none(0.5, rng.choice(years)),
            sample_or_none(0.9, float(rng.randrange(-3, 4))),
            sample_or_none(0.5, 7),
            sample_or_none(0.15, float(edit_id)),
            sample_or_none(0.15, -float(edit_id)),
        )
        for edit_id in rng.sample(range(10_000), 1500)
    ]
    chained_edits = [
        (
            10_000 + year,
            "chain",
            "save",
            year,
            year + 1,
            1.0,
            1,
            None if year else 42.0,
            None,
        )
        for year in range(20)
    ]
    edits_df = create_df(spark, "year_edits", edits + chained_edits)
    result_df = apply_edits(
        create_df(spark, YEARLY_SCHEMA, initial_rows), edits_df, KEY
    )
    result = collect_sorted_rows(result_df)
    assert result == reference_replay_edits(initial_rows, edits + chained_edits)
    assert ("chain", 20, 1.0, 1, 42.0, None, True) in result


def test_export_is_partitioned_by_series_and_round_trips_cells(spark, output):
    totals = [("a", 2019, 100.0, 1), ("a", 2020, 1334.5, 2), ("b", 2019, 1.0, 1)]
    yearly_df = create_df(spark, YEARLY_SCHEMA, totals)
    yearly.export_comparison(
        yoy.compare_years(yearly_df, KEY, yoy.YearRange(2019, 2021)), KEY, output
    )
    parts = sorted(Path(output.path("yoy"), "by_series_id=a").glob("*.csv"))
    files = [list(csv.reader(part.read_text().splitlines())) for part in parts]
    assert {tuple(lines[0]) for lines in files} == {
        ("series_id", *yearly.EXPORT_HEADER)
    }
    assert [line for lines in files for line in lines[1:]] == [
        ["a", "2019", "100.0", "1", "-", "-"],
        ["a", "2020", "1334.5", "2", "1,234.5", "1234.50%"],
        ["a", "2021", "", "0", "-", "-"],
    ]


def test_merge_entries_handles_out_of_order_batches_and_reports_rejected_rows(
    spark, output
):
    newer_batch = [(3, "a", 2020, 30.0, None), (4, "a", 2021, None, 1)]
    older_batch = [(1, "a", 2020, 10.0, 5), (2, "a", 2021, 20.0, 0)]
    for batch in (newer_batch, older_batch, newer_batch):
        merged_df = yearly.merge_entries(
            create_df(spark, "yearly_entries", batch), KEY, output
        )
    assert collect_sorted_rows(merged_df) == [
        ("a", 2020, 30.0, 1, 3),
        ("a", 2021, 20.0, 0, 2),
    ]
    rejected_df = spark.read.json(output.path("problems"))
    assert collect_sorted_rows(rejected_df, "entry_id", "problem") == [(4, "no_value")]


def test_late_arriving_upload_does_not_overwrite_newer_data(spark, output):
    def import_lines(*lines):
        uploads_df = create_df(spark, "yearly_lines", lines)
        years = yoy.YearRange(2019, 2020)
        return yearly.import_yearly(uploads_df, KEY, output, years=years, agg="sum")

    import_lines((2, 1, "a", "2020,300,3"))
    result_df = import_lines((1, 1, "a", "2019,100"), (1, 2, "a", "2020,1"))
    assert collect_sorted_rows(result_df, "year", "value", "pct") == [
        (2019, 100, None),
        (2020, 300, 200),
    ]


def test_replaying_new_edits_removes_stale_rows(spark, output):
    entries_df = create_df(
        spark, "yearly_entries", [(1, "a", 2019, 1.0, 1), (2, "b", 2019, 2.0, 1)]
    )
    edits = [
        (1, "a", "save", 2019, 2020, 5.0, 1, None, None),
        (2, "b", "clear", *[None] * 6),
    ]
    yearly.replay_edits(entries_df, create_df(spark, "year_edits", []), KEY, output)
    stored_df = yearly.replay_edits(
        entries_df, create_df(spark, "year_edits", edits), KEY, output
    )
    assert collect_sorted_rows(stored_df) == [("a", 2020, 5.0, 1, None, None, False)]


def read_combined_export(output):
    """Return the data rows, in file order, of an export with multiple series per file."""
    parts = sorted(Path(output.path("yoy")).rglob("*.csv"))
    assert len(parts) <= get_target_parallelism(output.spark)
    files = [list(csv.reader(part.read_text().splitlines())) for part in parts]
    assert {tuple(lines[0]) for lines in files} == {
        ("series_id", *yearly.EXPORT_HEADER)
    }
    return [line for lines in files for line in lines[1:]]


def test_high_cardinality_replay_exports_combined_sorted_files(spark, output):
    names = [f"s{i:04d}" for i in range(1_001)]
    entries = [(i, name, 2019, 100.0, 1) for i, name in enumerate(names)]
    edits = [
        (i, name, "save", 2020, None, 1334.5, 2, None, None)
        for i, name in enumerate(names)
    ]
    tables = create_df(spark, "yearly_entries", entries), create_df(
        spark, "year_edits", edits
    )
    yearly.replay_edits(*tables, KEY, output)
    expected = [
        ["2019", "100.0", "1", "-", "-"],
        ["2020", "1334.5", "2", "1,234.5", "1234.50%"],
    ]
    assert read_combined_export(output) == [
        [name, *row] for name in names for row in expected
    ]


def test_high_cardinality_import_exports_combined_sorted_files(spark, output):
    names = [f"s{i:04d}" for i in range(1_001)]
    lines = [(upload_id, 1, name, "2019,100,1") for upload_id, name in enumerate(names)]
    years = yoy.YearRange(2019, 2020)
    yearly.import_yearly(
        create_df(spark, "yearly_lines", lines), KEY, output, years=years
    )
    expected = [["2019", "100.0", "1", "-", "-"], ["2020", "", "0", "-", "-"]]
    assert read_combined_export(output) == [
        [name, *row] for name in names for row in expected
    ]
