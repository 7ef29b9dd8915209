"""Last-write-wins deduplication for upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order`` per key; tied rows must be exact duplicates.

    Uses an aggregate instead of a window so that rows are partially aggregated before the shuffle.
    """
    sort_key = struct(*order) if len(order) > 1 else col(order[0])
    agg_exprs = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
