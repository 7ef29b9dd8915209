"""Parse and clean loosely typed DataFrames into typed observations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, isnull, when
from pyspark.sql.types import DataType, NumericType, StructType

from tidecast.functions.columns import named
from tidecast.functions.dates import parse_date
from tidecast.functions.numbers import null_if_non_finite, leading_number, strict_number

# Candidate names for the closing price column, in order of preference.
CLOSE_COLUMN_NAMES = (
    "Close",
    "close",
    "Adj Close",
    "Adj_Close",
    "adjclose",
    "AdjClose",
)


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten struct columns, joining the non-empty parts of each field path with ``_``."""

    def flatten(
        column: Column, data_type: DataType, path: tuple[str, ...]
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten(
                    column[field.name], field.dataType, (*path, field.name)
                )
        else:
            yield column.alias("_".join(part for part in path if part))

    per_column = (
        flatten(named(field.name), field.dataType, (field.name,)) for field in df.schema
    )
    return df.select(*chain.from_iterable(per_column))


def _as_number(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, NumericType):
        return null_if_non_finite(named(name).cast("double"))
    return strict_number(named(name).cast("string"))


def coerce_numeric(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double; non-numeric and non-finite values become null."""
    return df.withColumns({name: _as_number(df, name) for name in names})


def select_target(
    df: DataFrame,
    keep_cols: Sequence[str],
    *,
    names: Sequence[str] = CLOSE_COLUMN_NAMES,
    strict: bool = True,
) -> DataFrame:
    """Select ``keep_cols`` and the forecast target column, aliased as ``y``.

    The target is the first of ``names`` that exists. If none does and ``strict`` is false, fall
    back to the first remaining column that contains a numeric value.
    """
    candidates = [name for name in df.columns if name not in keep_cols]
    target = next((name for name in names if name in candidates), None)
    if target is None and candidates and not strict:
        counts = df.agg(*[F.count(_as_number(df, name)) for name in candidates]).first()
        target = next((name for name, count in zip(candidates, counts) if count), None)
    if target is None:
        raise ValueError(
            f"the input has no close column; expected one of {', '.join(names)}"
        )
    return df.select(*map(named, keep_cols), _as_number(df, target).alias("y"))


def parse_observations(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Replace two string columns with ``ts`` and ``value``, each null where parsing fails."""
    parsed_cols = {"ts": parse_date(date_col), "value": leading_number(value_col)}
    return df.withColumns(parsed_cols).drop(*{date_col, value_col} - set(parsed_cols))


def is_valid_observation() -> Column:
    """Return a predicate that is true when both ``ts`` and ``value`` are non-null."""
    return isnotnull("ts") & isnotnull("value")


def clean_observations(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Parse two string columns into ``ts`` and ``value`` and drop rows where either is null."""
    return parse_observations(df, date_col, value_col).filter(is_valid_observation())


def cleaning_report(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise each series with counts of valid rows, invalid dates and invalid values."""
    valid_ts = when(is_valid_observation(), col("ts"))
    n_valid = F.count(valid_ts)
    return parsed_df.groupBy(*keys).agg(
        when(n_valid > 0, "ok").otherwise("no_valid_rows").alias("status"),
        F.count("*").alias("n_rows"),
        count_if(isnull("ts")).alias("n_bad_date"),
        (F.count("ts") - n_valid).alias("n_bad_value"),
        n_valid.alias("n_kept"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
        avg(when(is_valid_observation(), col("value"))).alias("mean_value"),
    )
