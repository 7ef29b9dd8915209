"""The model interface used by holdout evaluation, backtests and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Offset from the predicted day back to the row that supplies a recursive forecast's features.
# ``next`` uses the predicted day's features, matching training. ``last`` uses the latest available
# day's features, so that day's value only becomes an input one step later.
FEATURE_ROW_OFFSETS = {"next": 0, "last": 1}


class Forecaster(Protocol):
    """Forecasting interface. Fitted models are DataFrame rows: one per key, or one for all keys."""

    @property
    def name(self) -> str:
        """The model name used in results."""

    def prepare(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the columns needed for fitting, without look-ahead, so later splits do not leak."""

    def fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit one model to the prepared rows of each key."""

    def predict(
        self, models: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add a one-step-ahead ``forecast`` to each prepared row, using observed history."""

    def forecast(
        self,
        models: DataFrame,
        history: DataFrame,
        future: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Add ``forecast`` to ``future``, whose ``step`` and ``ds`` continue from ``history``."""


def feature_row_offset(feature_row: str) -> int:
    """Validate a ``feature_row`` mode and return its row offset."""
    if feature_row not in FEATURE_ROW_OFFSETS:
        raise ValueError(f"feature_row must be one of {', '.join(FEATURE_ROW_OFFSETS)}")
    return FEATURE_ROW_OFFSETS[feature_row]


def keyed_schema(df: DataFrame, keys: Sequence[str], fields: str) -> StructType:
    """Build a schema from the key columns of ``df`` followed by ``fields``, a DDL string."""
    return StructType([*(df.schema[key] for key in keys), *StructType.fromDDL(fields)])
