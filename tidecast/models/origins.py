"""Rolling-origin backtests for rule-based and additive models, without a per-fold row shuffle.

Each series is collected into one row, bounded in size by its date range, and its folds are array
slices of that row. Both model types predict with column expressions, so Spark forecasts and scores
each fold within its partition. The metrics match the model-agnostic ``evaluation.backtest``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.models.additive import MODEL_FIELDS, AdditiveForecaster, with_components
from tidecast.models.base import keyed_schema
from tidecast.models.rules import RuleForecaster
from tidecast.operators.grids import time_ordered_window
from tidecast.operators.metrics import error_metrics, mean_absolute_error
from tidecast.operators.splits import Folds
from tidecast.session import spread

FITS_PER_GROUP = 32


def backtest_rule(
    series: DataFrame, keys: Sequence[str], model: RuleForecaster, fold_config: Folds
) -> DataFrame:
    """Compute ``n_test``, ``one_step_mae`` and ``recursive_mae`` per series and ``fold_end``.

    Test rows with a null value are not counted, and a fold with only nulls has null errors. Series
    too short for one fold are omitted. The backtest needs a single shuffle and no Python UDFs.
    """

    def build_fold(fold_end: Column) -> Column:
        lookback = least(_training_size(fold_end, fold_config), lit(model.reach))
        recent = reverse(F.slice("rows", fold_end - lookback + 1, lookback)["y"])
        return _build_test_fold(fold_end, fold_config).withField("recent", recent)

    prepared = model.prepare(spread(series, *keys), keys)
    predictions = model.predict(model.fit(prepared, keys), prepared, keys)
    test_rows = arrays_zip(
        "tests.y", "tests.forecast", model.path(lit(fold_config.horizon))
    )
    return (
        _collect_series_rows(predictions, keys, fold_config, "forecast")
        .select(*keys, inline(transform(_fold_ends(fold_config), build_fold)))
        .select(
            *keys, "fold_end", inline(test_rows).alias("y", "one_step", "recursive")
        )
        .groupBy(*keys, "fold_end")
        .agg(
            count("y").alias("n_test"),
            mean_absolute_error("one_step").alias("one_step_mae"),
            mean_absolute_error("recursive").alias("recursive_mae"),
        )
    )


def backtest_additive(
    series: DataFrame,
    keys: Sequence[str],
    model: AdditiveForecaster,
    fold_config: Folds,
) -> DataFrame:
    """Compute the ``evaluation.Evaluation`` metrics per series and ``fold_end``.

    Rows with a null value count toward fold boundaries but are neither fitted nor scored. A fold
    without a fitted model has null errors, and series too short for one fold are omitted.
    """
    fold_keys = [*keys, "fold_end", "test_start"]
    first_test = get("tests", 0)
    test_rows = (
        _fit_groups(_build_fold_groups(series, keys, fold_config), keys, model)
        .withColumns({"test_start": first_test.ds, "baseline": first_test.earlier_mean})
        .select("*", inline("tests"))
    )
    return (
        with_components(test_rows, [*fold_keys, "y", "baseline"])
        .groupBy(*fold_keys)
        .agg(
            count("y").alias("n_test"),
            mean_absolute_error("baseline").alias("baseline_mae"),
            *error_metrics("fitted"),
        )
    )


def _collect_series_rows(
    series: DataFrame, keys: Sequence[str], fold_config: Folds, extra_col: str
) -> DataFrame:
    rows = sort_array(collect_list(struct("ds", "y", extra_col))).alias("rows")
    return (
        series.groupBy(*keys)
        .agg(rows)
        .where(size("rows") >= fold_config.initial + fold_config.horizon)
    )


def _fold_ends(fold_config: Folds) -> Column:
    return sequence(
        lit(fold_config.initial),
        size("rows") - fold_config.horizon,
        lit(fold_config.step),
    )


def _training_size(fold_end: Column, fold_config: Folds) -> Column:
    return (
        fold_end
        if fold_config.max_train is None
        else least(fold_end, lit(fold_config.max_train))
    )


def _build_test_fold(fold_end: Column, fold_config: Folds) -> Column:
    test_rows = F.slice("rows", fold_end + 1, fold_config.horizon)
    return struct(fold_end.cast("bigint").alias("fold_end"), test_rows.alias("tests"))


def _build_fold_groups(
    series: DataFrame, keys: Sequence[str], fold_config: Folds
) -> DataFrame:
    """Split each series' folds into groups for parallel fitting, each with its ``ds`` and ``y``."""

    def build_fold(fold_end: Column) -> Column:
        return _build_test_fold(fold_end, fold_config).withField(
            "train_start", fold_end - _training_size(fold_end, fold_config)
        )

    frame_start = (
        Window.unboundedPreceding
        if fold_config.max_train is None
        else -fold_config.max_train
    )
    trailing_mean = avg("y").over(
        time_ordered_window(keys).rowsBetween(frame_start, -1)
    )
    group_starts = sequence(lit(1), size(_fold_ends(fold_config)), lit(FITS_PER_GROUP))
    group_fold_ends = F.slice(_fold_ends(fold_config), col("group"), FITS_PER_GROUP)
    return (
        _collect_series_rows(
            series.withColumn("earlier_mean", trailing_mean),
            keys,
            fold_config,
            "earlier_mean",
        )
        .withColumn("group", explode(group_starts))
        .select(
            *keys,
            "group",
            "rows.ds",
            "rows.y",
            transform(group_fold_ends, build_fold).alias("folds"),
        )
    )


def _fit_groups(
    groups: DataFrame, keys: Sequence[str], model: AdditiveForecaster
) -> DataFrame:
    """Fit one model per fold. The model fields are null for folds that cannot be fitted."""
    fold_schema = groups.schema["folds"].dataType.elementType
    schema = StructType(
        [*keyed_schema(groups, keys, MODEL_FIELDS), *fold_schema]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, key in enumerate(batch.select(keys).to_pylist()):
                rows = pa.table(
                    {name: batch[name][row_index].values for name in ("ds", "y")}
                )
                records = [
                    key
                    | fold
                    | model.fit_series(rows[fold["train_start"] : fold["fold_end"]])
                    for fold in batch["folds"][row_index].as_py()
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return spread(groups, *keys, "group").mapInArrow(fit_partition, schema)
