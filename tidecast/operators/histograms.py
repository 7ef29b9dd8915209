"""Equal-width histograms per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    posexplode,
    try_divide,
)

# Keeps a value that lies on a bin's lower edge in that bin despite floating-point error.
_EDGE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int, *extra_aggs: Column
) -> DataFrame:
    """Count ``value_col`` in ``bins`` bins between each key's ``lo`` and ``hi`` columns.

    Returns ``bin``, ``bin_low``, ``bin_high`` and ``n`` for every bin, including empty ones.
    ``extra_aggs`` are computed per key in the same pass and repeated on each of its rows.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    span = col("hi") - col("lo")
    bin_index = floor(
        try_divide(bins * (col(value_col) - col("lo")), span) + _EDGE_TOLERANCE
    )
    counts = array(*[count_if(col("bin") == i) for i in range(bins)])
    return (
        df.withColumn("bin", least(coalesce(bin_index, lit(0)), lit(bins - 1)))
        .groupBy(*keys)
        .agg(
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            counts.alias("_counts"),
            *extra_aggs,
        )
        .select("*", posexplode("_counts").alias("bin", "n"))
        .withColumn("bin_low", col("lo") + col("bin") * span / bins)
        .withColumn("bin_high", col("lo") + (col("bin") + 1) * span / bins)
        .drop("lo", "hi", "_counts")
    )
