"""Tests for streaming queries that are stopped and restarted with new input files."""

from datetime import datetime
from itertools import count
from pathlib import Path

import pytest

from tests.builders import KEY, make_bar, day, create_df, collect_sorted_rows
from tidecast.sources.stored_table import StoredTable
from tidecast.sources.tables import stream_table
from tidecast.streaming import accuracy, folder, prices, readings, year_edits
from tidecast.streaming.table_stream import ROCKSDB_STATE_SETTINGS
from tidecast.streaming.trend_log import stream_trend_log


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that writes a file to a table's input directory and returns its stream."""
    file_ids = count()

    def append_rows(table_name, *rows):
        create_df(spark, table_name, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{table_name}/{next(file_ids)}"
        )
        return stream_table(spark, f"{tmp_path}/{table_name}", table_name)

    return append_rows


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def crash_after_writing(monkeypatch):
    """Provide a helper that crashes a stream after it writes a batch, before Spark commits it."""

    def run_until_crash(build_stream):
        original_change = StoredTable._change

        def write_then_crash(table, *args):
            original_change(table, *args)
            if table is stream.table:
                raise RuntimeError("made-up crash")

        stream = build_stream()
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(StoredTable, "_change", write_then_crash)
            stream.catch_up()

    return run_until_crash


def test_daily_means_include_arbitrarily_late_readings(arrive, path):
    def run_stream(*rows):
        stream_df = arrive(
            "observations",
            *[(seq, "a", datetime(year, 1, 1), y) for seq, year, y in rows],
        )
        return readings.daily_means(stream_df, KEY, "ts", "reading", path).catch_up()

    run_stream((1, 2010, 1.0), (2, 2024, 5.0), (3, 2015, None))
    assert collect_sorted_rows(run_stream((4, 2010, 3.0)), "n_readings", "y") == [
        (1, 5),
        (2, 2),
    ]


def test_late_reading_updates_yoy_for_following_year(arrive, path):
    def run_stream(*rows):
        stream_df = arrive("raw_readings", *[(0, "a", *row) for row in rows])
        return readings.stream_year_over_year(stream_df, KEY, path).catch_up()

    run_stream(("1/1/19", "10"), ("1/1/20", "30"), ("never", "1"))
    yoy_rows = collect_sorted_rows(
        run_stream(("2/1/19", "30 kg")), "year", "count", "diff", "pct"
    )
    assert yoy_rows[:3] == [
        (2019, 2, None, None),
        (2020, 1, 10, 50),
        (2021, 0, None, None),
    ]


def test_older_bar_does_not_overwrite_newer_bar(arrive, path):
    prices.stream_current_prices(
        arrive("price_bars", make_bar(2, "A", day(0), None)), path
    ).catch_up()
    late_df = arrive(
        "price_bars", make_bar(1, "A", day(0), 1.0), make_bar(3, "A", None, 1.0)
    )
    prices_df = prices.stream_current_prices(late_df, path).catch_up()
    assert collect_sorted_rows(prices_df, "bar_id", "close_price") == [(2, None)]


def test_revising_close_price_to_null_removes_forecast(arrive, path):
    def run_stream(*rows):
        stream = prices.stream_current_forecasts(
            arrive("price_bars", *rows), path, horizon=1
        )
        return collect_sorted_rows(stream.catch_up(), "symbol", "ds", "forecast")

    initial_bars = [
        make_bar(10 * ord(symbol) + offset, symbol, day(offset), 3.0)
        for symbol in "AB"
        for offset in (0, 6)
    ]
    assert run_stream(*initial_bars) == [("A", day(7), 3), ("B", day(7), 3)]
    assert run_stream(make_bar(9999, "A", day(0), None)) == [("B", day(7), 3)]


def test_forecast_actual_pairs_count_once_despite_crash_and_duplicates(
    arrive, path, crash_after_writing
):
    def make_forecast(offset, value):
        return ("a", "boosted", day(0), day(offset), value)

    def build_stream():
        return accuracy.stream_monthly_errors(forecasts_df, actuals_df, KEY, path)

    forecasts_df = arrive(
        "stored_forecasts", make_forecast(1, 11.0), make_forecast(2, 17.0)
    )
    actuals_df = arrive("daily_series", ("a", day(1), 10.0), ("a", day(3), 10.0))
    crash_after_writing(build_stream)
    arrive("stored_forecasts", make_forecast(1, 11.0), make_forecast(3, 5.0))
    arrive("daily_series", ("a", day(2), 10.0))
    assert collect_sorted_rows(build_stream().catch_up(), "n", "mae", "rmse") == [
        pytest.approx((3, 13 / 3, 5))
    ]
    assert not Path(path, "_progress/state").exists()


def test_each_new_file_is_catalogued_once(spark, tmp_path, path):
    input_dir = tmp_path / "inbox"
    (input_dir / "data").mkdir(parents=True)
    (input_dir / "data/_old").mkdir()
    contents = {
        "data/a.csv": "item_id,text\n1,x\n",
        "data/b.csv": 'a\n"open\n',
        "data/e.csv": "",
    }
    contents |= dict.fromkeys(
        ["data/.c.csv", "data/_b.csv", "data/_old/d.csv"], "h\n1\n"
    )
    for name, text in contents.items():
        (input_dir / name).write_text(text)
        catalogue_df = folder.watch_folder(spark, str(input_dir), path).catch_up()
    assert collect_sorted_rows(catalogue_df) == [
        ("data/.c.csv", ".c", "ok", "table", 1),
        ("data/_b.csv", "_b", "ok", "table", 1),
        ("data/_old/d.csv", "d", "ok", "table", 1),
        ("data/a.csv", "a", "ok", "items", 1),
        ("data/b.csv", "b", "unreadable", None, None),
        ("data/e.csv", "e", "unreadable", None, None),
    ]


def test_late_edit_is_applied_in_log_order(spark, arrive, path, crash_after_writing):
    def build_stream():
        return year_edits.stream_corrected_years(entries_df, edits_df, KEY, path)

    entry_rows = [(1, "a", 2019, 1.0, 1), (2, "unedited", 2019, 2.0, 1)]
    entries_df = create_df(spark, "yearly_entries", entry_rows)
    edits_df = arrive("year_edits", (20, "a", "save", 2019, 2021, 5.0, 1, None, None))
    crash_after_writing(build_stream)
    arrive("year_edits", (10, "a", "save", 2019, None, 9.0, 1, 77.0, None))
    assert collect_sorted_rows(build_stream().catch_up()) == [
        ("a", 2021, 5.0, 1, 77.0, None, True),
        ("unedited", 2019, 2.0, 1, None, None, False),
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path, path):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_table(spark, str(tmp_path / "inbox"), "price_bars")
    assert prices.stream_current_prices(stream_df, path).catch_up().count() == 0


def test_trend_log_resumes_from_state_without_rereading_input(spark, tmp_path, path):
    values = [10.0, 12, 11, 15, 14, 18, 17, 21, float("inf"), *range(40, 5, -1)]
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    for name, value in ROCKSDB_STATE_SETTINGS.items():
        session.conf.set(name, value)

    def run_stream(*offsets):
        rows = [("a", day(offset), float(values[offset])) for offset in offsets] + [
            ("b", day(max(offsets)), 1.0)
        ]
        create_df(spark, "daily_series", rows).write.parquet(str(input_dir), "append")
        stream_df = stream_table(session, str(input_dir), "daily_series")
        log_rows = collect_sorted_rows(
            stream_trend_log(stream_df, KEY, path, horizon=5).catch_up()
        )
        for processed_file in input_dir.glob("*.parquet"):
            processed_file.write_text(
                "made-up damage, so that history cannot be read again"
            )
        return log_rows

    expected = []
    for offset in [6, 7, *range(15, len(values))]:
        history = values[: offset + 1]
        recent = [y for y in history[-30:] if y < float("inf")]
        for _ in range(5):
            history = [
                *history,
                (history[-1] + history[-7] + sum(history[-7:]) / 7) / 3,
            ]
        forecast_mean = sum(history[-5:]) / 5
        recent_mean = sum(recent) / len(recent)
        direction = "increase" if forecast_mean > recent_mean else "decrease"
        trend = "similar" if abs(forecast_mean / recent_mean - 1) <= 0.02 else direction
        metrics = map(pytest.approx, (history[-5], forecast_mean, recent_mean))
        expected.append(("a", day(offset), *metrics, trend))
    assert run_stream(2, 0, 1) == []
    assert run_stream(*range(19, 2, -1)) == expected[:7]
    assert run_stream(19, 20, *range(20, len(values))) == expected
