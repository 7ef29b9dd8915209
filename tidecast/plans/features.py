"""Queries that build features and split series for training and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tidecast.operators import features, splits
from tidecast.operators.features import COMPACT, FULL, SHORT, STANDARD
from tidecast.plans.inputs import (
    READING_ORDER,
    SERIES_KEYS,
    daily_series,
    read_dated_readings,
)
from tidecast.sources.tables import read_table


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the full set of lag and rolling features to each daily series."""
    return features.build_features(daily_series(spark, data_dir), SERIES_KEYS, FULL)


def reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add short lag and rolling features to raw readings, without resampling."""
    readings = read_dated_readings(spark, data_dir).filter(isnotnull("reading"))
    return features.build_raw_features(
        readings, SERIES_KEYS, READING_ORDER, "reading", SHORT
    )


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete feature rows and flag the last 20% of each series as the validation set."""
    feature_rows = features.build_features(
        daily_series(spark, data_dir), SERIES_KEYS, STANDARD
    )
    return splits.chronological_split(
        features.training_rows(feature_rows, STANDARD), SERIES_KEYS
    )


def prediction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature row for each series' next-day prediction."""
    return features.prediction_features(
        daily_series(spark, data_dir), SERIES_KEYS, STANDARD
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scaled 30-day sliding windows and their targets for each series."""
    return features.sequence_windows(daily_series(spark, data_dir), SERIES_KEYS)


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which raw series have enough history to be modelled."""
    readings = read_table(spark, data_dir, "observations")
    return splits.check_series_eligibility(
        readings, SERIES_KEYS, "ts", "reading", warm_up=COMPACT.depth
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most recent rows of each series as the test set."""
    return splits.holdout_split(daily_series(spark, data_dir), SERIES_KEYS)


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into train/test folds for a monthly rolling-origin backtest."""
    return splits.rolling_origin_folds(
        daily_series(spark, data_dir), SERIES_KEYS, splits.Folds()
    )
