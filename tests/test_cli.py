"""End-to-end CLI tests covering argument parsing, output files and exit codes."""

import pytest

from tests.builders import bars, day, collect_sorted_rows, series, weekly
from tidecast import cli
from tidecast.sources.files import read_csv

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "job", [job_fn.__name__.replace("_", "-") for job_fn in cli.JOBS]
)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_forecast_accepts_tickers_date_range_and_horizon(spark, tmp_path, output):
    bars(spark, A=weekly(90), B=weekly(90)).write.parquet(f"{tmp_path}/bars")
    args = f"--bars {tmp_path}/bars --tickers A --end 2021-03-01 --horizon 2"
    assert cli.main(["forecast", *args.split(), "--output", output.root]) == 0
    forecast_df = read_csv(spark, output.path("forecast")).filter(
        "forecast IS NOT NULL"
    )
    assert collect_sorted_rows(forecast_df, "symbol", "ds") == [
        ("A", "2021-03-01"),
        ("A", "2021-03-02"),
    ]


def test_preprocess_csv_resamples_prices_to_requested_frequency(
    spark, tmp_path, output
):
    (tmp_path / "a.csv").write_text("Date,Open,Close\n2024-01-09,1,3\n2024-01-05,1,2\n")
    args = [
        "--csv",
        f"{tmp_path}/a.csv",
        "--freq",
        "business_day",
        "--output",
        output.root,
    ]
    assert cli.main(["preprocess-csv", *args]) == 0
    rows = collect_sorted_rows(read_csv(spark, output.path("processed")), "ds", "y")
    assert [(ds[:10], y) for ds, y in rows] == [
        ("2024-01-05", "2.0"),
        ("2024-01-08", "2.0"),
        ("2024-01-09", "3.0"),
    ]


def test_preprocesses_and_backtests_files_with_reordered_columns(
    spark, tmp_path, output
):
    (tmp_path / "raw").mkdir()
    layouts = {"a": ("Date,Open,Close", "{},1,7"), "b": ("Date,Close,Open", "{},9,1")}
    for name, (header, row_template) in layouts.items():
        lines = [header, *(row_template.format(day(i)) for i in range(45))]
        (tmp_path / f"raw/{name}.csv").write_text("\n".join(lines))
    (tmp_path / "raw/c.csv").write_text("Date,Open\n2024-01-01,1")
    assert (
        cli.main(
            ["preprocess-csv", "--csv", f"{tmp_path}/raw", "--output", output.root]
        )
        == 0
    )
    closes_df = (
        read_csv(spark, output.path("processed")).select("file_path", "y").distinct()
    )
    assert collect_sorted_rows(closes_df) == [("a.csv", "7.0"), ("b.csv", "9.0")]
    assert collect_sorted_rows(spark.read.json(output.path("problems"))) == [
        ("c.csv", "no_close_column")
    ]

    backtest_args = ["--initial", "40", "--horizon", "5", "--output", output.root]
    assert (
        cli.main(["backtest-csv", "--csv", output.folder("processed"), *backtest_args])
        == 0
    )
    results_df = read_csv(spark, output.path("results"), infer_types=True)
    assert collect_sorted_rows(results_df) == [
        (f"{name}.csv/day", 40, day(40), 10, 5, 0, 0) for name in "ab"
    ]
    assert (
        cli.main(["backtest-csv", "--csv", f"{tmp_path}/raw/a.csv", *backtest_args])
        == 1
    )


def test_forecast_folder_parses_extended_date_formats_when_enabled(
    spark, tmp_path, output
):
    rows = [f"{day(i):%m/%d/%Y} 16:00:00.5-05:00,3" for i in range(35)]
    (tmp_path / "a.csv").write_text("\n".join(["Date,Close", *rows]))
    args = f"--folder {tmp_path}/a.csv --horizon 1 --month-first --any-dates".split()
    assert cli.main(["forecast-folder", *args, "--output", output.root]) == 0
    forecast_df = read_csv(spark, output.path("forecast")).filter(
        "forecast IS NOT NULL"
    )
    assert collect_sorted_rows(forecast_df, "ds", "forecast") == [
        ("2021-02-05T21:00:00.500000", "3.0")
    ]
    run_info = spark.read.json(output.path("run_info")).first()
    assert (run_info.file_path, run_info.horizon, run_info.model_used) == (
        "a.csv",
        1,
        "boosted",
    )


def test_summarize_folder_succeeds_on_empty_directory(spark, tmp_path, output):
    (tmp_path / "empty").mkdir()
    args = ["--folder", f"{tmp_path}/empty", "--output", output.root]
    assert cli.main(["summarize-folder", *args]) == 0
    assert read_csv(spark, output.path("overview"), allow_empty=True).count() == 0


@pytest.mark.parametrize(
    "arguments",
    [
        "forecast-any-feed --requests missing --bars missing",
        "yoy --folder . --from-year 2030",
    ],
)
def test_failed_job_returns_nonzero_exit_code(arguments, output):
    assert cli.main([*arguments.split(), "--output", output.root]) == 1


def test_backtest_csv_ignores_unrecognized_columns_when_deriving_series_id(
    spark, tmp_path, output
):
    (tmp_path / "in").mkdir()
    layouts = {"a": ("y,ds", "{0},{1}", 45), "b": (",ds,y", "{0},{1},7", 45)}
    for name, (header, row_template, n_rows) in (
        layouts | {"c": ("ds,y", "{1},1", 3)}
    ).items():
        lines = [header, *(row_template.format(i, day(i)) for i in range(n_rows))]
        (tmp_path / f"in/{name}.csv").write_text("\n".join(lines))
    args = f"--csv {tmp_path}/in --initial 40 --horizon 5 --output {output.root}"
    assert cli.main(["backtest-csv", *args.split()]) == 0
    results_df = read_csv(spark, output.path("results"))
    assert collect_sorted_rows(results_df, "series_id", "fold_end") == [
        ("a", "40"),
        ("b", "40"),
    ]
    assert collect_sorted_rows(spark.read.json(output.path("problems"))) == [
        (3, "too_short", "c")
    ]


def test_forecast_reads_requested_tickers_from_price_store(spark, tmp_path, output):
    bars(spark, A=weekly(60), B=weekly(60)).write.parquet(f"{tmp_path}/bars")
    assert (
        cli.main(f"store-prices --bars {tmp_path}/bars --output {output.root}".split())
        == 0
    )
    args = f"--bars {output.folder('price_store')} --tickers B --output {output.root}"
    assert cli.main(["forecast", *args.split()]) == 0
    assert (
        collect_sorted_rows(read_csv(spark, output.path("forecast")), "symbol")
        == [("B",)] * 90
    )


def test_try_model_loads_model_from_import_path(spark, tmp_path, output):
    series(spark, a=[2] * 20).write.parquet(f"{tmp_path}/series")
    args = (
        f"--series {tmp_path}/series --model tidecast.models.rules:BASELINE --horizon 1"
    )
    assert cli.main(["try-model", *args.split(), "--output", output.root]) == 0
    assert collect_sorted_rows(
        read_csv(spark, output.path("forecast")), "forecast"
    ) == [("2.0",)]
