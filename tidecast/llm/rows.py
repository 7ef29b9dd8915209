"""Key and join helpers for attaching results to rows whose ids may be null or duplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

KEY_BYTES = 16


def content_key(*columns: str) -> Column:
    """Return a non-null 128-bit digest of the columns. Null and empty values hash differently."""
    parts = []
    for name in columns:
        value = col(name).cast("string")
        parts += [coalesce(octet_length(value), lit(-1)).cast("string"), value]
    digest = unhex(substring(sha2(concat_ws(":", *parts), 256), 1, 2 * KEY_BYTES))
    # Make the key non-nullable, or Spark would compute it again for a join's null check.
    return coalesce(digest, lit(b""))


def id_sort_key(id_column: str, *tie_breakers: str) -> Column:
    """Return a struct that sorts by id, with nulls last, and then by the tie-breaker columns."""
    return F.struct(
        col(id_column).isNull().alias("has_no_id"), id_column, *tie_breakers
    )


def left_join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, on: str = "key"
) -> DataFrame:
    """Left join ``lookup_df`` where its ``on`` equals ``key``, replacing same-named columns."""
    key_column = unique_column_name(df, "_key")
    value_columns = [column for column in lookup_df.columns if column != on]
    keyed_df = df.withColumn(key_column, key).drop(*value_columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed(on, key_column), key_column, "left"
    ).drop(key_column)


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    struct_column = unique_column_name(df, "_fields")
    unpacked = {field: col(struct_column)[field] for field in fields}
    return (
        df.withColumn(struct_column, struct).withColumns(unpacked).drop(struct_column)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
