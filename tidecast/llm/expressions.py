"""Helpers for operators that use only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

MAX_BUCKETS = 1 << 22
_PAGE_BITS = 12


def indices(first: Column | int, last: Column) -> Column:
    """Return the integers from ``first`` to ``last``, inclusive.

    If ``first > last``, return an empty array instead of counting down as ``sequence`` does.
    """
    first = lit(first)
    return when(first <= last, sequence(first, last)).otherwise(
        F.array().cast("array<int>")
    )


def bucket_count(n_requested: int) -> int:
    """Return the next power of two above ``n_requested``, capped at ``MAX_BUCKETS``."""
    return min(1 << n_requested.bit_length(), MAX_BUCKETS)


def hash_to_bucket(hash_value: Column, n_buckets: int) -> Column:
    """Map a 64-bit hash to a bucket index."""
    return hash_value.bitwiseAND(n_buckets - 1).cast("int")


def bucket_table(entries: DataFrame, n_buckets: int) -> DataFrame:
    """Aggregate ``value`` into one array indexed by ``bucket``, filling missing buckets with 0."""
    zero = lit(0).cast(entries.schema["value"].dataType)
    all_buckets_df = (
        entries.sparkSession.range(n_buckets)
        .toDF("bucket")
        .join(entries, "bucket", "left")
    )

    def collect_sorted(sort_col: str, value: Column) -> Column:
        return sort_array(collect_list(struct(sort_col, value.alias("value"))))["value"]

    pages_df = all_buckets_df.groupBy(
        shiftright("bucket", _PAGE_BITS).alias("page")
    ).agg(collect_sorted("bucket", coalesce("value", zero)).alias("values"))
    return pages_df.agg(flatten(collect_sorted("page", col("values"))).alias("table"))


def with_lookup_table(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add a bucket table as column ``table``. The next projection must reference it exactly once.

    Array lookups avoid exploding every text for a join. The table is sent to tasks as a scalar
    subquery, which a lambda cannot reference directly; Catalyst inlines the column without
    copying it.
    """
    return df.withColumn("table", lookup_df.scalar())


def explode_once(
    df: DataFrame, passthrough_col: str, array: Column, output_col: str
) -> DataFrame:
    """Explode an expensive array expression, evaluating it only once.

    With a plain ``explode``, Catalyst infers a filter that evaluates the expression again.
    """
    exploded_df = df.select(passthrough_col, array.alias(output_col)).select(
        passthrough_col, posexplode_outer(output_col)
    )
    return exploded_df.filter(col("pos").isNotNull()).select(
        passthrough_col, col("col").alias(output_col)
    )
