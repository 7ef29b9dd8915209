"""Summarize a data folder in one pass per dataset type, regardless of the number of files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tidecast.jobs.recommendations import (
    recommend_to_first_users,
    build_item_similarities,
)
from tidecast.jobs.series_summary import SERIES_METRICS, summarize_series
from tidecast.operators import extraction
from tidecast.operators.grids import DEFAULT_HORIZON, validate_horizon
from tidecast.operators.splits import MIN_POINTS
from tidecast.operators.triage import classify_datasets, triage_profile
from tidecast.recommend.texts import item_texts
from tidecast.session import materialize, run_concurrently
from tidecast.sources.datasets import FILE_KEYS, Datasets
from tidecast.sources.outputs import Output

OVERVIEW_COLUMNS = ("type", "name", "count", "model", "explanation")


def summarize_datasets(
    datasets: Datasets,
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    min_points: int = MIN_POINTS,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Classify each file, process it by dataset type and return one summary row per file.

    Forecasts time series, builds recommendations from ratings and item texts, and counts the rows
    of other files. In addition to each step's outputs, writes the JSON ``summaries``, which
    includes a preview of each file, and the CSV ``overview``.
    """
    settings = {"horizon": validate_horizon(horizon), "min_points": min_points}
    profile = materialize(triage_profile(datasets))
    classified = materialize(classify_datasets(profile, type_overrides))

    series_files = classified.filter(col("type") == "time_series")
    readings = extraction.dated_values_of(datasets, series_files)
    ratings = extraction.normalize_ratings(datasets, profile, classified)
    items = extraction.normalize_items(datasets, profile, classified)
    processors = [
        partial(_process_series, readings, output, source, **settings),
        partial(_process_ratings, ratings, output, source),
        partial(_process_items, items, output, source),
    ]
    results = run_concurrently(output.spark, processors)

    overview = materialize(dataset_overview(datasets, classified, results))
    output.json(
        "summaries", overview.join(_build_previews(datasets), FILE_KEYS, "left")
    )
    output.csv(
        "overview", overview.select(*OVERVIEW_COLUMNS, *FILE_KEYS), order=FILE_KEYS
    )
    return overview


def _process_series(
    readings: DataFrame, output: Output, source: str, **settings: int
) -> DataFrame:
    summaries = summarize_series(
        materialize(readings),
        FILE_KEYS,
        "ts",
        "value",
        output,
        source=source,
        **settings,
    )
    return summaries.select(
        *FILE_KEYS,
        col("status").alias("series_status"),
        col("n_points").alias("count"),
        _model_path(output, "models", isnotnull("model_name")),
        *SERIES_METRICS,
        "explanation",
    )


def _process_ratings(ratings: DataFrame, output: Output, source: str) -> DataFrame:
    ratings = materialize(ratings)
    recommendations = recommend_to_first_users(
        ratings, output, source, FILE_KEYS, "line_no"
    )
    output.json("recommendations", recommendations)
    counts = ratings.groupBy(*FILE_KEYS).agg(
        count_distinct("item_id").alias("count"),
        count_distinct("user_id").alias("n_users"),
    )
    return counts.select("*", _model_path(output, "ratings_model", col("n_users") > 1))


def _process_items(items: DataFrame, output: Output, source: str) -> DataFrame:
    similarities = build_item_similarities(
        item_texts(items, FILE_KEYS, "line_no"), output, source, FILE_KEYS
    )
    return similarities.select(
        *FILE_KEYS, _model_path(output, "term_weights", lit(True))
    ).distinct()


def _model_path(output: Output, name: str, has_model: Column) -> Column:
    return when(has_model, output.path(name)).alias("model")


def dataset_overview(
    datasets: Datasets, classified: DataFrame, results: Sequence[DataFrame]
) -> DataFrame:
    """Join each file to its processing results; a null ``count`` defaults to the row count."""
    all_results = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), results
    )
    return (
        datasets.scan()
        .join(classified.select(*FILE_KEYS, "type"), FILE_KEYS, "left")
        .join(all_results, FILE_KEYS, "left")
        .select(
            *FILE_KEYS,
            "name",
            "type",
            coalesce("series_status", "status").alias("status"),
            coalesce("count", "n_rows").alias("count"),
            when(col("type") == "ratings", coalesce("n_users", lit(0))).alias(
                "n_users"
            ),
            *SERIES_METRICS,
            "model",
            "explanation",
        )
    )


def _build_previews(datasets: Datasets) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct("row_no", "cells")))["cells"]
    return (
        extraction.previews(datasets)
        .groupBy(*FILE_KEYS, "header")
        .agg(sorted_rows.alias("preview"))
    )
