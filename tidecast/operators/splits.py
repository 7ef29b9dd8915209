"""Time-based train/test splits and cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from tidecast.functions.dates import day_of
from tidecast.functions.numbers import null_if_non_finite
from tidecast.operators.grids import (
    DEFAULT_HORIZON,
    validate_horizon,
    time_ordered_window,
)
from tidecast.session import spread

TRAIN_FRACTION = 0.8
MIN_POINTS = 30
MIN_TRAINING_ROWS = 8
CUTOFF_DATE_COL = "cut_date"

_ROWS_PER_CHUNK = 512


def _position(keys: Sequence[str]) -> Column:
    return row_number().over(time_ordered_window(keys)).cast("bigint") - 1


def _length(keys: Sequence[str]) -> Column:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return count("*").over(time_ordered_window(keys).rowsBetween(*unbounded_frame))


def chronological_split(
    series_df: DataFrame, keys: Sequence[str], train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``is_validation``, true for rows after the first ``train_fraction`` of each series."""
    return series_df.withColumn(
        "is_validation", _position(keys) >= floor(_length(keys) * train_fraction)
    )


def holdout_size(n_rows: Column, horizon: int) -> Column:
    """Return the holdout size: 10% of the series, clamped between one row and ``horizon``."""
    target_size = greatest(floor(n_rows / 10), lit(1))
    return least(target_size, lit(validate_horizon(horizon)), n_rows)


def holdout_split(
    series_df: DataFrame, keys: Sequence[str], horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Add ``is_test``, true for the last ``holdout_size`` rows of each series."""
    n_rows = _length(keys)
    return series_df.withColumn(
        "is_test", _position(keys) >= n_rows - holdout_size(n_rows, horizon)
    )


@dataclass(frozen=True)
class Folds:
    """Configuration for rolling-origin cross-validation.

    Origins start at row ``initial`` and are ``step`` rows apart. Each fold tests on ``horizon``
    rows and trains on all earlier rows, or only on the last ``max_train`` if set.
    """

    initial: int = 1000
    horizon: int = DEFAULT_HORIZON
    step: int = 30
    max_train: int | None = None

    def __post_init__(self) -> None:
        if min(self.initial, self.horizon, self.step) < 1:
            raise ValueError("initial, horizon and step must be at least 1")


QUARTERLY_FOLDS = Folds(step=90)


def rolling_origin_folds(
    series_df: DataFrame, keys: Sequence[str], config: Folds
) -> DataFrame:
    """Replicate each row for every fold that uses it, adding ``fold_end`` and ``is_test``.

    ``fold_end`` is the position of the fold's first test row. The range of folds is computed per
    row, which avoids both a join and generating rows that would later be filtered out.
    """
    offset = col("_position") - config.initial
    first_fold = greatest(floor((offset - config.horizon) / config.step) + 1, lit(0))
    last_fold = floor((col("_length") - config.initial - config.horizon) / config.step)
    if config.max_train is not None:
        last_fold = least(last_fold, floor((offset + config.max_train) / config.step))
    fold_end = config.initial + col("_fold") * config.step
    indexed_df = spread(series_df, *keys).withColumns(
        {"_position": _position(keys), "_length": _length(keys)}
    )
    if config.max_train is None:
        # Expanding-window output is quadratic in series length, so repartition it in chunks.
        indexed_df = spread(
            indexed_df, *keys, floor(col("_position") / _ROWS_PER_CHUNK)
        )
    fold_ids = when(first_fold <= last_fold, sequence(first_fold, last_fold))
    return indexed_df.withColumn("_fold", explode(fold_ids)).select(
        *keys,
        fold_end.alias("fold_end"),
        *[name for name in series_df.columns if name not in keys],
        (col("_position") >= fold_end).alias("is_test"),
    )


def get_cutoff_dates(series_df: DataFrame, config: Folds) -> range:
    """Return cutoffs as epoch days, with ``config`` in days from the table's earliest date."""
    first_day, last_day = series_df.agg(
        unix_date(F.min("ds")), unix_date(F.max("ds"))
    ).first()
    if first_day is None:
        return range(0)
    return range(first_day + config.initial, last_day - config.horizon + 2, config.step)


def assign_folds_by_date(df: DataFrame, cutoffs: range, config: Folds) -> DataFrame:
    """Replicate each row for every cutoff that uses it, adding ``cut_date`` and ``is_test``."""
    offset = unix_date("ds") - cutoffs.start
    first_fold = greatest(floor((offset - config.horizon) / cutoffs.step) + 1, lit(0))
    last_fold = lit(len(cutoffs) - 1)
    if config.max_train is not None:
        last_fold = least(last_fold, floor((offset + config.max_train) / cutoffs.step))
    cutoff_date = date_from_unix_date(
        (cutoffs.start + col("_fold") * cutoffs.step).cast("int")
    )
    return (
        df.withColumn(
            "_fold",
            explode(when(first_fold <= last_fold, sequence(first_fold, last_fold))),
        )
        .withColumns(
            {CUTOFF_DATE_COL: cutoff_date, "is_test": col("ds") >= cutoff_date}
        )
        .drop("_fold")
    )


def check_series_eligibility(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    warm_up: int,
    horizon: int = DEFAULT_HORIZON,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Check which raw series have enough data to be modelled.

    Returns ``n_points``, ``n_test``, ``n_train`` and ``status`` per series. A forward-filled daily
    grid has no nulls after its first finite reading, so the counts are derived from three dates per
    series without building the grid. ``warm_up`` is the days of history a training row requires.
    """
    n_points = coalesce(datediff("_last", "_first") + 1, lit(0)).cast("bigint")
    n_non_null = datediff("_last", "_first_known") + 1
    status = (
        when(col("n_points") < min_points, "too_short")
        .when(col("n_train") < MIN_TRAINING_ROWS, "insufficient_features")
        .otherwise("ok")
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.min(day_of(time_col)).alias("_first"),
            F.min(
                when(null_if_non_finite(value_col).isNotNull(), day_of(time_col))
            ).alias("_first_known"),
            F.max(day_of(time_col)).alias("_last"),
        )
        .withColumns({"n_points": n_points, "n_test": holdout_size(n_points, horizon)})
        .withColumn("n_train", greatest(n_non_null - col("n_test") - warm_up, lit(0)))
        .select(*keys, "n_points", "n_test", "n_train", status.alias("status"))
    )


def filter_by_min_length(
    series_df: DataFrame, keys: Sequence[str], min_rows: int
) -> DataFrame:
    """Keep the series that have at least ``min_rows`` rows."""
    with_length_df = series_df.withColumn("_length", _length(keys))
    return with_length_df.filter(col("_length") >= min_rows).drop("_length")
