"""Command-line interface: ``python -m tidecast <job> --output <folder> ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property, partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidecast.functions.dates import parse_any_date, parse_date
from tidecast.functions.numbers import null_if_non_finite
from tidecast.jobs import (
    backtests,
    exploration,
    exports,
    file_forecasts,
    folder,
    model_trial,
    preparation,
    recommendations,
    refresh,
    requests,
    series_summary,
    shared_models,
    tickers,
    yearly,
)
from tidecast.models.additive import PUBLISHED_PRIORS, AdditiveForecaster, changepoints
from tidecast.models.least_squares import LeastSquares
from tidecast.models.mllib import MLlibForecaster, random_forest
from tidecast.models.per_series import TreeForecaster
from tidecast.models.pooled import PooledForecaster
from tidecast.models.shared_seasons import SharedSeasonForecaster
from tidecast.operators.features import STANDARD
from tidecast.operators.grids import CALENDARS, DEFAULT_HORIZON
from tidecast.operators.prices import DEFAULT_DATE_RANGE, DateRange
from tidecast.operators.splits import MIN_POINTS, QUARTERLY_FOLDS, Folds
from tidecast.operators.yoy import AGGREGATIONS, DEFAULT_YEARS, Period, YearRange
from tidecast.plans.inputs import SERIES_KEYS
from tidecast.session import build_session
from tidecast.sources.datasets import DATA_ROOTS, Datasets, DateParser
from tidecast.sources.outputs import Output
from tidecast.sources.price_store import N_BUCKETS, write_price_store
from tidecast.sources.tables import stream_table
from tidecast.sources.versions import VersionedFolder
from tidecast.streaming import accuracy, prices, readings, year_edits
from tidecast.streaming.folder import watch_folder
from tidecast.streaming.table_stream import ROCKSDB_STATE_SETTINGS, TableStream
from tidecast.streaming.trend_log import LogStream, stream_trend_log

log = logging.getLogger("tidecast")


def _table(description: str) -> dict:
    return {
        "required": True,
        "metavar": "PATH",
        "help": f"Parquet files of {description}",
    }


MODELS = {
    "boosted": lambda out: TreeForecaster.boosted(STANDARD, n_trees=200, rate=0.05),
    "additive": lambda out: AdditiveForecaster(),
    "pooled-boosted": lambda out: PooledForecaster(),
    "pooled-forest": lambda out: MLlibForecaster(
        random_forest(), folder=out.folder("mllib")
    ),
    "pooled-linear": lambda out: PooledForecaster(LeastSquares()),
    "shared-seasons": lambda out: SharedSeasonForecaster(),
}
OPTIONS = {
    "bars": _table("price bars"),
    "requests": _table("forecast requests"),
    "readings": _table("observations"),
    "cells": _table("date and value cells as text"),
    "series": _table("daily series"),
    "forecasts": _table("stored forecasts"),
    "ratings": _table("ratings"),
    "items": _table("item texts"),
    "uploads": _table("the lines of yearly uploads"),
    "entries": _table("hand-entered yearly totals"),
    "edits": _table("corrections to yearly totals"),
    "data": {"required": True, "metavar": "PATH", "help": "a folder of Parquet tables"},
    "name": {
        "required": True,
        "help": "module and query, such as diagnostics.autocorrelation",
    },
    "csv": {
        "required": True,
        "metavar": "PATH",
        "help": "a CSV file, or a folder of them",
    },
    "month-first": {
        "action": "store_true",
        "help": "read 3/4/21 as 4 March, not as 3 April",
    },
    "any-dates": {
        "action": "store_true",
        "help": "also read 2021/4/3, fractions and zone offsets",
    },
    "folder": {
        "required": True,
        "metavar": "PATH",
        "help": "a folder of CSV files of any layout",
    },
    "roots": {
        "nargs": "+",
        "default": DATA_ROOTS,
        "help": "subfolders to search; '' for all",
    },
    "tickers": {"nargs": "+", "help": "the tickers to process, instead of all"},
    "start": {
        "type": date.fromisoformat,
        "default": DEFAULT_DATE_RANGE.start,
        "help": "first day",
    },
    "end": {
        "type": date.fromisoformat,
        "default": DEFAULT_DATE_RANGE.end,
        "help": "day after the last",
    },
    "horizon": {"type": int, "default": DEFAULT_HORIZON, "help": "days to forecast"},
    "min-points": {
        "type": int,
        "default": MIN_POINTS,
        "help": "days that a series needs",
    },
    "initial": {
        "type": int,
        "default": QUARTERLY_FOLDS.initial,
        "help": "rows of the first fold",
    },
    "step": {
        "type": int,
        "default": QUARTERLY_FOLDS.step,
        "help": "rows between origins",
    },
    "freq": {
        "nargs": "+",
        "choices": list(CALENDARS),
        "default": ["day"],
        "help": "calendars",
    },
    "from-year": {
        "type": int,
        "default": DEFAULT_YEARS.first,
        "help": "first year to compare",
    },
    "to-year": {
        "type": int,
        "default": DEFAULT_YEARS.last,
        "help": "last year to compare",
    },
    "agg": {
        "choices": AGGREGATIONS,
        "default": "avg",
        "help": "how a year is summed up",
    },
    "period": {
        "nargs": 2,
        "metavar": "MM-DD",
        "help": "compare only this span of each year",
    },
    "model": {
        "required": True,
        "help": f"one of {', '.join(MODELS)}, or your own module:object",
    },
    "buckets": {"type": int, "default": N_BUCKETS, "help": "partitions for each feed"},
    "load-id": {
        "required": True,
        "help": "names the load, so that it is merged only once",
    },
    "every": {"help": "keep running with this trigger interval, such as '1 minute'"},
}
DATE_FORMS = ("month-first", "any-dates")
FOLDER = ("folder", "roots", *DATE_FORMS)


class Run(argparse.Namespace):
    """Parsed CLI arguments and the library objects built from them."""

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, created on first use."""
        overrides = dict(setting.split("=", 1) for setting in self.conf)
        return build_session(self.master, {**ROCKSDB_STATE_SETTINGS, **overrides})

    @cached_property
    def out(self) -> Output:
        """The output writer for this run."""
        return Output(self.spark, self.output)

    @property
    def dates(self) -> DateRange:
        """The date range to load."""
        return DateRange(self.start, self.end)

    @property
    def years(self) -> YearRange:
        """The year range to compare."""
        return YearRange(self.from_year, self.to_year)

    @property
    def folds(self) -> Folds:
        """The fold configuration for a rolling-origin backtest."""
        return Folds(self.initial, self.horizon, self.step)

    def read(self, path: str) -> DataFrame:
        """Read a Parquet input with its stored schema, so missing columns are not silently null."""
        return self.spark.read.parquet(self.current(path))

    def current(self, path: str) -> str:
        """Resolve a versioned job output to its latest version; return other paths unchanged."""
        versioned_folder = VersionedFolder(self.spark, path)
        return versioned_folder.current_path() if versioned_folder.exists() else path

    def daily_series(self) -> DataFrame:
        """Read the daily series, replacing non-finite values with null."""
        return self.read(self.series).withColumn("y", null_if_non_finite("y"))

    @property
    def read_date(self) -> DateParser:
        """The date parser for CSV inputs."""
        parse = parse_any_date if self.any_dates else parse_date
        return partial(parse, day_first=not self.month_first)

    def datasets(self) -> Datasets:
        """Read the folder of CSV files."""
        return Datasets.in_folder(self.spark, self.folder, self.roots, self.read_date)

    def follow(self, stream: TableStream | LogStream) -> None:
        """Run a stream until it has caught up, or indefinitely if a trigger interval is set."""
        if self.every:
            stream.start(processingTime=self.every).awaitTermination()
        else:
            stream.catch_up()


Job = Callable[[Run], None]
JOBS: dict[Job, Sequence[str]] = {}


def job(*options: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand that accepts the named ``OPTIONS``."""

    def register(job_fn: Job) -> Job:
        JOBS[job_fn] = options
        return job_fn

    return register


@job("name", "data")
def query(ctx: Run) -> None:
    """Run a predefined query from tidecast.plans and write the result as Parquet."""
    module, _, name = ctx.name.partition(".")
    plan = getattr(import_module(f"tidecast.plans.{module}"), name)
    ctx.out.table(name, plan(ctx.spark, ctx.data))


@job("bars", "buckets")
def store_prices(ctx: Run) -> None:
    """Partition price bars by feed and symbol to enable partition pruning in downstream jobs."""
    write_price_store(ctx.read(ctx.bars), ctx.out.new_path("price_store"), ctx.buckets)


@job("bars")
def preprocess_prices(ctx: Run) -> None:
    """Convert price bars to gap-filled daily closing price series."""
    preparation.preprocess_prices(ctx.read(ctx.bars), ctx.out)


@job("bars")
def explore_prices(ctx: Run) -> None:
    """Profile the gaps, weekly seasonality, autocorrelation and returns of each ticker."""
    exploration.explore_prices(ctx.read(ctx.bars), ctx.out)


@job("csv", "freq", *DATE_FORMS)
def preprocess_csv(ctx: Run) -> None:
    """Resample price files with dates in the first column into regular closing price series."""
    datasets = Datasets.in_folder(ctx.spark, ctx.csv, [""], ctx.read_date)
    preparation.preprocess_csv(datasets, ctx.out, ctx.freq)


@job(*FOLDER)
def preprocess_folder(ctx: Run) -> None:
    """Convert CSV files with unknown schemas to daily series."""
    preparation.preprocess_folder(ctx.datasets(), ctx.out)


@job("cells")
def clean_readings(ctx: Run) -> None:
    """Parse text cells into typed readings and report the dropped rows."""
    preparation.clean_readings(ctx.read(ctx.cells), SERIES_KEYS, ctx.out)


@job("requests", "bars")
def extract_prices(ctx: Run) -> None:
    """Extract the prices for each request."""
    preparation.extract_prices(ctx.read(ctx.requests), ctx.read(ctx.bars), ctx.out)


@job("bars", "tickers", "start", "end", "horizon")
def forecast(ctx: Run) -> None:
    """Fit boosted trees to each ticker and forecast it."""
    tickers.forecast_tickers(
        ctx.read(ctx.bars),
        ctx.out,
        tickers=ctx.tickers,
        dates=ctx.dates,
        horizon=ctx.horizon,
    )


@job("bars", "tickers", "start", "end", "horizon")
def forecast_split(ctx: Run) -> None:
    """Forecast each ticker with a model trained on the first 80 percent of its history."""
    tickers.forecast_from_early_history(
        ctx.read(ctx.bars),
        ctx.out,
        tickers=ctx.tickers,
        dates=ctx.dates,
        horizon=ctx.horizon,
    )


@job("requests", "bars", "start", "end", "horizon")
def forecast_any_feed(ctx: Run) -> None:
    """Forecast each requested ticker from the first feed that contains it."""
    tickers.forecast_from_any_feed(
        ctx.read(ctx.requests),
        ctx.read(ctx.bars),
        ctx.out,
        dates=ctx.dates,
        horizon=ctx.horizon,
    )


@job(*FOLDER, "horizon")
def forecast_folder(ctx: Run) -> None:
    """Forecast every raw price file in a folder, regardless of schema."""
    file_forecasts.forecast_files(
        ctx.datasets(), ctx.out, source=ctx.folder, horizon=ctx.horizon
    )


@job("series", "horizon")
def forecast_pooled(ctx: Run) -> None:
    """Forecast all series with one boosted model."""
    shared_models.forecast_pooled(
        ctx.daily_series(), SERIES_KEYS, ctx.out, source=ctx.series, horizon=ctx.horizon
    )


@job("series")
def train_pooled(ctx: Run) -> None:
    """Train one boosted model on all series, tuning its size on a time-based validation split."""
    shared_models.train_pooled(
        ctx.daily_series(), SERIES_KEYS, ctx.out, source=ctx.series
    )


@job("series", "horizon")
def forecast_shared_seasons(ctx: Run) -> None:
    """Forecast with a per-series linear trend and seasonality shared across all series."""
    model = SharedSeasonForecaster()
    models = ctx.out.save_models(model.fit(ctx.daily_series(), SERIES_KEYS), ctx.series)
    ctx.out.table(
        "forecast", model.project_components(models, SERIES_KEYS, ctx.horizon)
    )


@job("series")
def find_changepoints(ctx: Run) -> None:
    """Detect trend changepoints in each series."""
    models = AdditiveForecaster(PUBLISHED_PRIORS).fit(ctx.daily_series(), SERIES_KEYS)
    ctx.out.table(
        "changepoints",
        changepoints(ctx.out.save_models(models, ctx.series), SERIES_KEYS),
    )


@job("series", "model", "initial", "horizon", "step")
def try_model(ctx: Run) -> None:
    """Evaluate any model with a holdout and a backtest, then refit it and forecast."""
    module, _, name = ctx.model.rpartition(":")
    model = getattr(import_module(module), name) if module else MODELS[name](ctx.out)
    settings = {"source": ctx.series, "horizon": ctx.horizon, "folds": ctx.folds}
    model_trial.try_model(ctx.daily_series(), SERIES_KEYS, model, ctx.out, **settings)


@job("series", "horizon")
def forecast_recurrent(ctx: Run) -> None:
    """Forecast all series with one recurrent network."""
    shared_models.forecast_recurrent(
        ctx.daily_series(), SERIES_KEYS, ctx.out, source=ctx.series, horizon=ctx.horizon
    )


@job("requests", "bars")
def answer_requests(ctx: Run) -> None:
    """Process each forecast request with its own date range, horizon and model."""
    requests.process_forecast_requests(
        ctx.read(ctx.requests), ctx.read(ctx.bars), ctx.out
    )


@job("bars", "tickers", "start", "end", "initial", "horizon", "step")
def backtest(ctx: Run) -> None:
    """Measure each ticker's one-step error with a rolling-origin backtest."""
    backtests.backtest_tickers(
        ctx.read(ctx.bars),
        ctx.out,
        tickers=ctx.tickers,
        dates=ctx.dates,
        folds=ctx.folds,
    )


@job("csv", "initial", "horizon", "step")
def backtest_csv(ctx: Run) -> None:
    """Measure the one-step error on processed CSV files, or on a job's latest processed output."""
    datasets = Datasets.in_folder(ctx.spark, ctx.current(ctx.csv), [""])
    backtests.backtest_files(datasets, ctx.out, source=ctx.csv, folds=ctx.folds)


@job("series", "initial", "horizon", "step")
def backtest_recursive(ctx: Run) -> None:
    """Measure multi-step error with a rolling-origin backtest; rerun to resume."""
    series = ctx.daily_series().filter(F.isnotnull("y"))
    backtests.resumable_backtest(series, SERIES_KEYS, ctx.out, folds=ctx.folds)


@job("readings", "horizon", "min-points")
def summarize_series(ctx: Run) -> None:
    """Score, forecast and explain every raw series."""
    series_summary.summarize_series(
        ctx.read(ctx.readings),
        SERIES_KEYS,
        "ts",
        "reading",
        ctx.out,
        source=ctx.readings,
        horizon=ctx.horizon,
        min_points=ctx.min_points,
    )


@job(*FOLDER, "horizon", "min-points")
def summarize_folder(ctx: Run) -> None:
    """Classify every CSV file in a folder and process it according to its type."""
    folder.summarize_datasets(
        ctx.datasets(),
        ctx.out,
        source=ctx.folder,
        horizon=ctx.horizon,
        min_points=ctx.min_points,
    )


@job(*FOLDER)
def export_previews(ctx: Run) -> None:
    """Export the first rows of every CSV file in a folder."""
    exports.export_previews(ctx.datasets(), ctx.out)


@job("ratings")
def recommend(ctx: Run) -> None:
    """Save a nearest-neighbour model and recommend items to the first users."""
    recommendations.summarize_ratings(ctx.read(ctx.ratings), ctx.out, ctx.ratings)


@job("items")
def similar_items(ctx: Run) -> None:
    """List the most similar items for each item."""
    recommendations.summarize_items(ctx.read(ctx.items), ctx.out, ctx.items)


@job(*FOLDER, "from-year", "to-year", "agg", "period")
def yoy(ctx: Run) -> None:
    """Compute year-over-year changes for every CSV file of dates and values."""
    periods = {" to ".join(ctx.period): Period(*ctx.period)} if ctx.period else None
    years = ctx.years
    yearly.compare_uploads(
        ctx.datasets(), ctx.out, years=years, agg=ctx.agg, periods=periods
    )


@job("uploads", "from-year", "to-year", "agg")
def yoy_import(ctx: Run) -> None:
    """Upsert uploaded yearly totals into the stored table and compute year-over-year changes."""
    yearly.import_yearly(
        ctx.read(ctx.uploads), SERIES_KEYS, ctx.out, years=ctx.years, agg=ctx.agg
    )


@job("entries", "edits")
def yoy_edit(ctx: Run) -> None:
    """Replay corrections over manually entered totals and export the result."""
    yearly.replay_edits(
        ctx.read(ctx.entries), ctx.read(ctx.edits), SERIES_KEYS, ctx.out
    )


@job("readings", "load-id")
def refresh_grid(ctx: Run) -> None:
    """Merge a batch of observations into a stored daily grid."""
    grid = refresh.DailyGrid(ctx.spark, ctx.output, SERIES_KEYS)
    grid.merge(ctx.read(ctx.readings), "ts", "reading", ctx.load_id)


@job("bars", "load-id")
def refresh_features(ctx: Run) -> None:
    """Merge a batch of price bars into a stored feature table."""
    refresh.PriceFeatures(ctx.spark, ctx.output).merge(ctx.read(ctx.bars), ctx.load_id)


@job("readings", "every")
def stream_daily_means(ctx: Run) -> None:
    """Update daily means from a file stream of observations."""
    stream_df = stream_table(ctx.spark, ctx.readings, "observations")
    ctx.follow(
        readings.daily_means(stream_df, SERIES_KEYS, "ts", "reading", ctx.output)
    )


@job("cells", "from-year", "to-year", "every")
def stream_yoy(ctx: Run) -> None:
    """Update a year-over-year table from a file stream of text cells."""
    stream_df = stream_table(ctx.spark, ctx.cells, "raw_readings")
    ctx.follow(
        readings.stream_year_over_year(stream_df, SERIES_KEYS, ctx.output, ctx.years)
    )


@job("bars", "every")
def stream_prices(ctx: Run) -> None:
    """Maintain the latest version of each bar from a file stream of price bars."""
    ctx.follow(
        prices.stream_current_prices(
            stream_table(ctx.spark, ctx.bars, "price_bars"), ctx.output
        )
    )


@job("bars", "horizon", "every")
def stream_forecasts(ctx: Run) -> None:
    """Update each ticker's baseline forecast from a file stream of price bars."""
    stream_df = stream_table(ctx.spark, ctx.bars, "price_bars")
    ctx.follow(
        prices.stream_current_forecasts(stream_df, ctx.output, horizon=ctx.horizon)
    )


@job("series", "horizon", "every")
def stream_trends(ctx: Run) -> None:
    """Log each series' forecast trend direction from a file stream of daily values."""
    stream_df = stream_table(ctx.spark, ctx.series, "daily_series")
    ctx.follow(
        stream_trend_log(stream_df, SERIES_KEYS, ctx.output, horizon=ctx.horizon)
    )


@job("forecasts", "series", "every")
def stream_errors(ctx: Run) -> None:
    """Update monthly forecast errors from streams of forecasts and actuals."""
    forecasts = stream_table(ctx.spark, ctx.forecasts, "stored_forecasts")
    actuals = stream_table(ctx.spark, ctx.series, "daily_series")
    ctx.follow(
        accuracy.stream_monthly_errors(forecasts, actuals, SERIES_KEYS, ctx.output)
    )


@job(*FOLDER, "every")
def stream_folder(ctx: Run) -> None:
    """Catalogue CSV files as they arrive in a folder."""
    ctx.follow(watch_folder(ctx.spark, ctx.folder, ctx.output, roots=ctx.roots))


@job("entries", "edits", "every")
def stream_edits(ctx: Run) -> None:
    """Update the corrected yearly table from a file stream of edits."""
    stream_df = stream_table(ctx.spark, ctx.edits, "year_edits")
    ctx.follow(
        year_edits.stream_corrected_years(
            ctx.read(ctx.entries), stream_df, SERIES_KEYS, ctx.output
        )
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tidecast", description="Time-series jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job_fn, options in JOBS.items():
        command = subparsers.add_parser(
            job_fn.__name__.replace("_", "-"),
            help=job_fn.__doc__,
            description=job_fn.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(job=job_fn)
        for option in options:
            command.add_argument(f"--{option}", **OPTIONS[option])
        command.add_argument(
            "--output", required=True, metavar="PATH", help="folder for results"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on failure."""
    ctx = build_parser().parse_args(argv, namespace=Run())
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        ctx.job(ctx)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
