"""Parser for uploaded ``year,value[,count]`` files with an optional header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    get,
    isnotnull,
    lit,
    min_by,
    size,
    split,
    when,
)

from tidecast.functions.cells import is_blank
from tidecast.functions.numbers import leading_integer, leading_number


def read_yearly(lines_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse the ``line_text`` of each ``upload_id`` into ``year``, ``value`` and ``count``.

    Lines are split on every comma and cells are parsed by numeric prefix, so an ISO date yields
    its year. An upload's first line is treated as a header if any cell lacks a leading integer.
    Lines without a year or a second cell are dropped. The count defaults to 1 if missing and to 0
    if it cannot be parsed.
    """
    cells = col("_cells")
    split_df = lines_df.filter(~is_blank("line_text")).withColumn(
        "_cells", split("line_text", ",")
    )
    has_text = exists(cells, lambda cell: leading_integer(cell).isNull())
    headers_df = (
        split_df.groupBy("upload_id")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by(has_text, "line_no").alias("_is_header"),
        )
        .filter(col("_is_header"))
    )
    count = when(
        size(cells) > 2, coalesce(leading_integer(cells[2]), lit(0))
    ).otherwise(1)
    return (
        split_df.filter(size(cells) >= 2)
        .select(
            "upload_id",
            "line_no",
            *keys,
            leading_integer(cells[0]).alias("year"),
            leading_number(get(cells, 1)).alias("value"),
            count.cast("bigint").alias("count"),
        )
        .filter(isnotnull("year"))
        .join(headers_df, ["upload_id", "line_no"], "left_anti")
    )
