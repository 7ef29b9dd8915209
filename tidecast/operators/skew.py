"""Joins and top-k selection that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tidecast.session import get_target_parallelism

TARGET_ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    lookup_salt_by: Sequence[str] = (),
    rows_per_salt: int = TARGET_ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, distributing each hot key of ``df`` across several tasks.

    Rows with a hot key are salted by a hash of ``salt_by``, and matching lookup rows are replicated
    once per salt; other keys are joined as is. The result matches a regular join. Hot keys are
    computed eagerly; only their list, capped at ``MAX_HOT_KEYS``, is collected and broadcast.

    Pass precomputed row counts per key as ``sizes`` (``keys`` and ``n_rows``) to avoid a scan. For
    inner joins, set ``lookup_salt_by`` to also salt hot keys in ``lookup_df``.
    """
    supported_join_types = (
        ("inner",) if lookup_salt_by else ("inner", "left", "left_semi", "left_anti")
    )
    if how not in supported_join_types:
        raise ValueError(f"this salted join cannot be of kind {how!r}")
    keys, salt_cols = list(keys), []
    hot_keys_df = _find_hot_keys(df, sizes, keys, rows_per_salt)
    lookup_hot_keys_df = (
        _find_hot_keys(lookup_df, None, keys, rows_per_salt) if lookup_salt_by else None
    )
    if hot_keys_df is not None:
        df = _with_salt(df, hot_keys_df, keys, "_salt", salt_by)
        lookup_df = _with_salt(lookup_df, hot_keys_df, keys, "_salt")
        salt_cols.append("_salt")
    if lookup_hot_keys_df is not None:
        df = _with_salt(df, lookup_hot_keys_df, keys, "_lookup_salt")
        lookup_df = _with_salt(
            lookup_df, lookup_hot_keys_df, keys, "_lookup_salt", lookup_salt_by
        )
        salt_cols.append("_lookup_salt")
    return df.join(lookup_df, [*keys, *salt_cols], how).drop(*salt_cols)


def salt_join_inputs(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
    sizes: DataFrame | None = None,
    rows_per_salt: int = TARGET_ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both inputs as ``salted_join`` does, for joins with additional conditions."""
    hot_keys_df = _find_hot_keys(df, sizes, list(keys), rows_per_salt)
    if hot_keys_df is None:
        return df.withColumn("salt", lit(0)), lookup_df.withColumn("salt", lit(0))
    return _with_salt(df, hot_keys_df, [*keys], "salt", salt_by), _with_salt(
        lookup_df, hot_keys_df, [*keys], "salt"
    )


def _find_hot_keys(
    df: DataFrame, sizes: DataFrame | None, keys: list[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the most frequent keys that need more than one salt, or None if there are none."""
    if sizes is None:
        sizes = df.groupBy(*keys).agg(count("*").alias("n_rows"))
    spark = df.sparkSession
    n_salts = least(
        ceil(col("n_rows") / rows_per_salt), lit(4 * get_target_parallelism(spark))
    )
    hot_keys_df = (
        sizes.filter(col("n_rows") > rows_per_salt)
        .select(*keys, n_salts.alias("_n_salts"))
        .orderBy(desc("_n_salts"))
        .limit(MAX_HOT_KEYS)
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        broadcast(spark.createDataFrame(arrow_table, hot_keys_df.schema))
        if arrow_table.num_rows
        else None
    )


def _with_salt(
    df: DataFrame,
    hot_keys_df: DataFrame,
    keys: list[str],
    salt_col: str,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Salt each row by a hash of ``salt_by``, or replicate it per salt if ``salt_by`` is empty."""
    n_salts = coalesce("_n_salts", lit(1))
    salt = (
        pmod(xxhash64(*salt_by), n_salts)
        if salt_by
        else explode(sequence(lit(0), n_salts - 1))
    )
    return (
        df.join(hot_keys_df, keys, "left").withColumn(salt_col, salt).drop("_n_salts")
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark limits each input partition to ``k`` rows per key before the shuffle, but only up to a
    configured threshold. For larger ``k``, a salted first pass distributes hot keys across tasks.
    Without keys, the input is limited to one partition of ``k`` rows before ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def filter_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    spark = df.sparkSession
    if not keys:
        return filter_top_k(df.orderBy(*order).limit(k), spark_partition_id())
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = filter_top_k(
            df, *keys, pmod(xxhash64(*df.columns), get_target_parallelism(spark))
        )
    return filter_top_k(df, *keys)
