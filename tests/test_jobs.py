"""Tests for batch job outputs, status reporting and error handling."""

import json
from pathlib import Path

import pytest

from tests.builders import (
    KEY,
    make_bar,
    bars,
    day,
    make_csv_line_rows,
    create_df,
    collect_sorted_rows,
    series,
    weekly,
)
from tidecast.jobs import (
    exports,
    folder,
    preparation,
    recommendations,
    requests,
    series_summary,
)
from tidecast.models.per_series import TreeForecaster
from tidecast.models.trees import Boosting
from tidecast.operators.features import COMPACT
from tidecast.operators.splits import Folds
from tidecast.sources.datasets import Datasets
from tidecast.sources.files import read_csv

QUICK_MODEL = TreeForecaster.boosted(COMPACT, n_trees=10, rate=0.5)


def read_json_records(output, name):
    """Read a JSON output with the standard library, which also checks that it is valid JSON."""
    parts = Path(output.path(name)).glob("*.json")
    lines = [
        line for part in parts for line in part.read_text(encoding="utf-8").splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in sorted(lines)]


def create_datasets(spark, files):
    return Datasets(create_df(spark, "csv_lines", make_csv_line_rows(files)))


def test_processed_prices_are_partitioned_by_feed_and_symbol(spark, output):
    bars_df = create_df(
        spark,
        "price_bars",
        [make_bar(1, "A", day(0), 1.0), make_bar(2, "A", day(2), 3.0)],
    )
    result_df = preparation.preprocess_prices(bars_df, output)
    partition_path = f"{output.path('processed')}/by_feed=primary/by_symbol=A"
    written_df = read_csv(spark, partition_path, result_df.schema)
    assert collect_sorted_rows(written_df) == collect_sorted_rows(result_df) and [
        y for *_, y in collect_sorted_rows(written_df)
    ] == [1, 1, 3]
    with pytest.raises(ValueError, match="no close column"):
        preparation.preprocess_prices(bars_df.drop("close_price"), output)


def test_each_request_gets_its_own_status_and_horizon(spark, output):
    cases = [
        (("A", day(0), day(32), 2, "boosted"), "ok", 2),
        (("A", day(0), day(32), None, "boosted"), "ok", 30),
        (("A", day(0), day(2), 365, "additive"), "ok", 365),
        (("A", day(0), day(31), 2, "boosted"), "too_short", 0),
        (("A", day(0), day(1), 2, "additive"), "too_short", 0),
        (("a", day(0), day(40), 2, "boosted"), "no_data", 0),
        (("A", day(9), day(0), 2, "boosted"), "no_data", 0),
        (("A", day(0), None, 2, "boosted"), "invalid", 0),
        (("A", day(0), day(32), -1, "boosted"), "invalid", 0),
        (("A", day(0), day(32), 2, None), "invalid", 0),
    ]
    requests_df = create_df(
        spark, "forecast_requests", [(i, *case[0]) for i, case in enumerate(cases)]
    )
    result_df = requests.process_forecast_requests(
        requests_df, bars(spark, A=weekly(60)), output
    )
    responses = collect_sorted_rows(result_df)
    assert [row[:3] for row in responses] == [
        (i, step, status)
        for i, (_, status, steps) in enumerate(cases)
        for step in range(min(steps, 1), steps + 1)
    ]
    assert [row[1:] for row in responses[:2]] == [row[1:] for row in responses[2:4]]
    assert responses[0][3] == day(32)
    partition_df = read_csv(
        spark, f"{output.path('forecast')}/by_request_id=0", result_df.schema
    )
    assert collect_sorted_rows(partition_df) == responses[:2]


def test_failed_refit_falls_back_to_holdout_model(spark, output):
    class FailOnRefitLearner:
        name = "boosted"

        def fit(self, samples):
            if max(len(y) for _, y in samples) > 90:
                raise MemoryError
            return Boosting(5).fit(samples)

    summary_df = series_summary.summarize_series(
        series(spark, flat=[4] * 100, short=[1] * 49),
        KEY,
        "ds",
        "y",
        output,
        source="test",
        horizon=6,
        min_points=50,
        model=TreeForecaster(COMPACT, [FailOnRefitLearner()]),
    )
    assert collect_sorted_rows(
        summary_df, *KEY, "status", "n_test", "mae", "forecast_mean", "trend"
    ) == [
        ("flat", "ok", 6, 0, 4, "similar"),
        ("short", "too_short", 4, None, None, None),
    ]
    flat_summary = read_json_records(output, "series_summaries")[0]
    assert flat_summary["forecast"][0] == {"date": str(day(100)), "value": 4}
    assert len(flat_summary["preview"]) == 100


def test_preprocess_folder_reports_files_without_a_series(spark, output):
    files = {
        "data/good.csv": ["date,Close", "2021-01-01,1"],
        "data/empty.csv": ["date,Close"],
        "data/no_dates.csv": ["date,Close", "soon,1"],
        "data/no_numeric_column.csv": ["date,note", "2021-01-01,x"],
        "data/unreadable.csv": [""],
    }
    assert (
        preparation.preprocess_folder(create_datasets(spark, files), output).count()
        == 1
    )
    problems = {
        row["file_path"]: row["problem"]
        for row in read_json_records(output, "problems")
    }
    assert problems == {path: Path(path).stem for path in list(files)[1:]}


def test_folder_summary_routes_each_file_to_its_processor(spark, output):
    files = {
        "data/series.csv": ["ds,y", *(f"{day(offset)},7" for offset in range(40))],
        "data/ratings.csv": [
            "user_id,item_id,rating",
            "1,1,5",
            "2,1,4",
            "2,02,3",
            "2,2,3",
        ],
        "data/unrated.csv": ["user_id,item_id,rating"],
        "data/items.csv": ["item_id,title", "1,red hat", "2,red car", "2,red car"],
        "data/table.csv": ["a,b", "1"],
        "data/broken.csv": ["a", "1,2"],
    }
    overview_df = folder.summarize_datasets(
        create_datasets(spark, files), output, source="test"
    )
    assert collect_sorted_rows(
        overview_df, "name", "type", "status", "count", "n_users", "forecast_mean"
    ) == [
        ("broken", None, "unreadable", None, None, None),
        ("items", "items", "ok", 3, None, None),
        ("ratings", "ratings", "ok", 2, 2, None),
        ("series", "time_series", "ok", 40, None, 7),
        ("table", "table", "ok", 1, None, None),
        ("unrated", "ratings", "ok", 0, 0, None),
    ]
    [recommendation] = read_json_records(output, "recommendations")
    assert (recommendation["user_id"], recommendation["item_id"]) == ("1", "2")
    similar_items = [
        row["similar"] for row in read_json_records(output, "similar_items")
    ]
    assert [similar[0]["similar_item_id"] for similar in similar_items] == ["2", "1"]
    summaries = {row["name"]: row for row in read_json_records(output, "summaries")}
    assert summaries["table"]["preview"] == [["1", ""]]
    assert "MAE 0.000" in summaries["series"]["explanation"]
    for name in ("series", "ratings", "items"):
        saved_model = spark.read.parquet(summaries[name]["model"]).first()
        assert (saved_model.source, saved_model.trained_at) == ("test", output.stamp)
    written_df = read_csv(spark, output.path("overview"))
    assert written_df.columns[:5] == ["type", "name", "count", "model", "explanation"]


def test_previews_are_written_with_source_headers(spark, output):
    files = {"data/a.csv": ["x,x,", '1,"é,""b"""', "2"]}
    exports.export_previews(create_datasets(spark, files), output)
    [file] = Path(output.path("previews")).glob("*/*.txt")
    assert file.read_text(encoding="utf-8").splitlines() == [
        '"x","x",',
        '"1","é,""b""",',
        '"2",,',
    ]
    first_row = read_json_records(output, "preview_records")[0]
    assert first_row["record"] == {"x": "1", " x #1": 'é,"b"', " #2": None}


def test_rejects_inputs_with_missing_columns_or_no_rows(spark, output):
    with pytest.raises(ValueError, match="lack the columns rating"):
        recommendations.summarize_ratings(
            create_df(spark, "ratings", []).drop("rating"), output
        )
    with pytest.raises(ValueError, match="no text column"):
        recommendations.summarize_items(
            create_df(spark, "seq long, item_id long", []), output
        )
    with pytest.raises(ValueError, match="no bars"):
        exports.export_bars(create_df(spark, "price_bars", []), output)
