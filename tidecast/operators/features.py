"""Lag and rolling features. Every feature is computed from preceding rows only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    date_add,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    nanvl,
    size,
    sort_array,
    struct,
    when,
)

from tidecast.functions.rolling import rolling_mean, rolling_std
from tidecast.operators.grids import time_ordered_window
from tidecast.operators.ordering import get_latest_rows, with_lookback
from tidecast.operators.splits import chronological_split
from tidecast.session import spread

_LAG_PREFIX = "_back_"


@dataclass(frozen=True)
class FeatureSet:
    """Lag offsets, and window sizes for rolling means and sample standard deviations.

    A rolling feature is null unless its window is full and contains no nulls.
    """

    lags: tuple[int, ...] = ()
    means: tuple[int, ...] = ()
    deviations: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if min((*self.lags, *self.means, *self.deviations), default=0) < 1:
            raise ValueError(
                "a feature set needs lags or windows, all of at least one row"
            )
        if 1 in self.deviations:
            raise ValueError("a deviation needs at least two rows")

    @property
    def names(self) -> list[str]:
        """The feature column names: lags, then means, then standard deviations."""
        return [
            *(f"lag_{k}" for k in self.lags),
            *(f"roll_mean_{m}" for m in self.means),
            *(f"roll_std_{m}" for m in self.deviations),
        ]

    @property
    def depth(self) -> int:
        """The maximum lookback, in rows."""
        return max((*self.lags, *self.means, *self.deviations))

    def lags_needed(self, window: WindowSpec, value_col: str) -> dict[str, Column]:
        """Return the intermediate lag columns from which ``from_lags`` computes the features."""
        offsets = sorted(
            {*self.lags, *range(1, max((0, *self.means, *self.deviations)) + 1)}
        )
        return {f"{_LAG_PREFIX}{k}": lag(value_col, k).over(window) for k in offsets}

    def from_lags(self, df: DataFrame) -> DataFrame:
        """Replace the ``lags_needed`` columns with the feature columns."""
        lag_cols = [name for name in df.columns if name.startswith(_LAG_PREFIX)]
        return df.withColumns(self._columns(lambda k: col(f"{_LAG_PREFIX}{k}"))).drop(
            *lag_cols
        )

    def after(self, recent: Column, skip: int = 0) -> dict[str, Column]:
        """Return the next row's features from ``recent``, an array sorted newest first.

        The newest ``skip`` values are ignored.
        """
        return self._columns(lambda k: get(recent, skip + k - 1))

    def _columns(self, get_lag: Callable[[int], Column]) -> dict[str, Column]:
        lags = [get_lag(k) for k in range(1, self.depth + 1)]
        columns = [
            *(lags[k - 1] for k in self.lags),
            *(rolling_mean(lags[:m]) for m in self.means),
            *(rolling_std(lags[:m]) for m in self.deviations),
        ]
        return dict(zip(self.names, columns))


FULL = FeatureSet((1, 2, 3, 7, 14, 30), (3, 7, 14, 30), (3, 7, 14, 30))
STANDARD = FeatureSet((1, 2, 3, 7, 14, 30), (3, 7, 14), (3, 7, 14))
MEANS = FeatureSet((1, 2, 3, 7, 14, 30), (3, 7, 14))
SHORT = FeatureSet((1, 2, 3, 7), (3, 7), (3, 7))
COMPACT = FeatureSet((1, 7), (7,))

PRESETS = {
    "full": FULL,
    "standard": STANDARD,
    "means": MEANS,
    "short": SHORT,
    "compact": COMPACT,
}


def build_features(
    series: DataFrame, keys: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Add the features of ``y`` to every row of a series, with one shuffle and one sort."""
    lags = features.lags_needed(time_ordered_window(keys), "y")
    return features.from_lags(spread(series, *keys).withColumns(lags))


def build_raw_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    features: FeatureSet,
) -> DataFrame:
    """Add the features of ``value_col`` to raw rows, supporting any number of rows per key."""
    lagged_df = with_lookback(
        df,
        keys,
        order_by,
        features.depth,
        lambda window: features.lags_needed(window, value_col),
    )
    return features.from_lags(lagged_df)


def training_rows(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Filter to complete rows, which drops each series' warm-up period."""
    return df.filter(is_complete(features))


def is_complete(features: FeatureSet) -> Column:
    """Return a predicate that is true when ``y`` and all features are neither null nor NaN."""
    # Spark recomputes expressions used in a filter, so check only the columns that imply the rest.
    max_mean_window = max(features.means, default=0)
    required_cols = [
        *(f"lag_{k}" for k in features.lags),
        *(f"roll_mean_{m}" for m in features.means if m == max_mean_window),
        *(f"roll_std_{m}" for m in features.deviations if m > max_mean_window),
    ]
    return reduce(
        and_, (isnotnull(nanvl(name, lit(None))) for name in ("y", *required_cols))
    )


def fill_features(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Fill missing features with 0, as at prediction time, and count them in ``n_missing``."""
    n_missing = reduce(add, (isnull(name).cast("int") for name in features.names))
    return df.withColumn("n_missing", n_missing).fillna(0.0, features.names)


def get_recent_values(series: DataFrame, keys: Sequence[str], depth: int) -> DataFrame:
    """Return each series' ``last_day`` and ``recent``, its last ``depth`` values newest first."""
    newest_first = sort_array(collect_list(struct("ds", "y")), asc=False)
    return (
        get_latest_rows(series.select(*keys, "ds", "y"), keys, ["ds"], depth)
        .groupBy(*keys)
        .agg(F.max("ds").alias("last_day"), newest_first["y"].alias("recent"))
    )


def filter_complete_history(recent_df: DataFrame, depth: int) -> DataFrame:
    """Filter the output of ``get_recent_values`` to series with ``depth`` non-null values."""
    return recent_df.filter(size(array_compact("recent")) == depth)


def prediction_features(
    series: DataFrame, keys: Sequence[str], features: FeatureSet
) -> DataFrame:
    """Build the zero-filled feature row for the day after each series' last row."""
    next_day_df = get_recent_values(series, keys, features.depth).select(
        *keys,
        date_add("last_day", 1).alias("ds"),
        *[column.alias(name) for name, column in features.after(col("recent")).items()],
    )
    return fill_features(next_day_df, features)


def scale_span() -> Column:
    """Return the min-max scaling denominator: ``hi - lo``, or 1 for a constant series."""
    return when(col("hi") > col("lo"), col("hi") - col("lo")).otherwise(1.0)


def with_training_bounds(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_validation`` and each series' training minimum ``lo`` and maximum ``hi``."""
    series_window = Window.partitionBy(*keys)
    train_y = when(~col("is_validation"), col("y"))
    return chronological_split(series, keys).withColumns(
        {
            "lo": F.min(train_y).over(series_window),
            "hi": F.max(train_y).over(series_window),
        }
    )


def sequence_windows(
    series: DataFrame, keys: Sequence[str], timesteps: int = 30
) -> DataFrame:
    """Build sliding windows of min-max scaled ``inputs`` and ``target`` for a sequence model.

    The scaling bounds come from training rows only, to avoid leaking validation data.
    """
    lookback_window = time_ordered_window(keys).rowsBetween(-timesteps, -1)
    return (
        with_training_bounds(spread(series, *keys), keys)
        .withColumn("target", (col("y") - col("lo")) / scale_span())
        .withColumn("inputs", collect_list("target").over(lookback_window))
        .filter(isnotnull("target") & (size("inputs") == timesteps))
        .select(*keys, "ds", "inputs", "target", "lo", "hi", "is_validation")
    )
