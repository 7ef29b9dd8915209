"""Order-dependent operators for raw rows, where one series may be too large for a single task.

Each series is range-partitioned into blocks of similar size. Windows run within a block, and a
small table with one row per block propagates counts, last values or trailing rows across block
boundaries. The rows are shuffled once, and the result matches a window over the whole series.

The ``order`` columns must be non-null and together uniquely identify a row within a series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    get,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tidecast.operators.skew import top_k_per_key
from tidecast.session import materialize, get_target_parallelism

BLOCKS_PER_TASK = 8
MIN_BLOCK_ROWS = 25_000
MAX_SPLIT_POINTS = 65_535

_BLOCK_COLUMN = "_block"


class _RangeBlocks:
    """Assign each row a block ID that increases with ``order`` within its series.

    Split points are rows sampled by hash, so they follow the data distribution, split even large
    groups of rows with the same timestamp, and are deterministic across task retries. There are at
    most ``MAX_SPLIT_POINTS`` of them, which bounds the size of every table broadcast here.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.block_keys = [*keys, _BLOCK_COLUMN]
        self.within = Window.partitionBy(*self.block_keys).orderBy(*order)
        self.across = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)

        n_rows = df.count()
        max_blocks = BLOCKS_PER_TASK * get_target_parallelism(df.sparkSession)
        self.n_cuts = min(n_rows // MIN_BLOCK_ROWS, max_blocks - 1, MAX_SPLIT_POINTS)
        self.rows = df.withColumn(_BLOCK_COLUMN, lit(0))
        if self.n_cuts:
            split_points_df = broadcast(
                _sample_split_points(df, keys, order, n_rows, self.n_cuts)
            )
            self.rows_of_cut_series = self._locate(
                self.rows.join(split_points_df, self.keys), order
            )
            self.rows = self._locate(
                self.rows.join(split_points_df, self.keys, "left"), order
            )

    def _locate(self, df: DataFrame, order: Sequence[str]) -> DataFrame:
        # Unroll the binary search so it compiles into the join without copying the array.
        block_id = col(_BLOCK_COLUMN)
        sort_key = struct(*order)
        for bit in reversed(range(self.n_cuts.bit_length())):
            at_or_after_split = get("_cuts", block_id + (2**bit - 1)) <= sort_key
            df = df.withColumn(
                _BLOCK_COLUMN, block_id + when(at_or_after_split, 2**bit).otherwise(0)
            )
        return df.drop("_cuts")

    def with_carry(
        self, block_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add ``_carry``: the ``block_agg`` of each preceding block, reduced with ``combine``."""
        if not self.n_cuts:
            return self.rows.withColumn("_carry", lit(None))
        preceding_window = self.across.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = (
            self.rows_of_cut_series.groupBy(*self.block_keys)
            .agg(block_agg.alias("_summary"))
            .select(
                *self.block_keys,
                combine("_summary").over(preceding_window).alias("_carry"),
            )
        )
        return self.rows.join(broadcast(materialize(carry_df)), self.block_keys, "left")


def _sample_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_rows: int,
    n_split_points: int,
) -> DataFrame:
    row_hash = xxhash64(*keys, *order)
    return materialize(
        df.filter(pmod(row_hash, max(1, n_rows // (2 * n_split_points))) == 0)
        .select(*keys, struct(*order).alias("_place"), row_hash.alias("_draw"))
        .orderBy("_draw", *keys, "_place")
        .limit(n_split_points)
        .groupBy(*keys)
        .agg(sort_array(collect_set("_place")).alias("_cuts"))
    )


def sort_series(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``position``, the zero-based row index within each series when sorted by ``order``."""
    blocks = _RangeBlocks(df, keys, order)
    block_offset = coalesce("_carry", lit(0)).cast("bigint")
    position = block_offset + row_number().over(blocks.within) - 1
    return blocks.with_carry(count("*"), F.sum).select(
        *df.columns, position.alias("position")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "y"
) -> DataFrame:
    """Fill nulls in ``value`` with the last preceding non-null value, and add ``was_filled``."""

    def last_non_null(col_name: str) -> Column:
        return last(col_name, ignorenulls=True)

    blocks = _RangeBlocks(df, keys, order)
    has_value = col(value).isNotNull()
    cumulative_window = blocks.within.rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.with_carry(max_by(value, when(has_value, struct(*order))), last_non_null)
        .withColumn(
            "_filled", coalesce(last_non_null(value).over(cumulative_window), "_carry")
        )
        .withColumns(
            {value: col("_filled"), "was_filled": ~has_value & isnotnull("_filled")}
        )
        .select(*df.columns, "was_filled")
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    depth: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window ``columns``, which may look at most ``depth`` rows back in their series.

    Each block is padded with the preceding ``depth`` rows, which are dropped after windowing.
    """
    blocks = _RangeBlocks(df, keys, order)
    window_cols = dict(columns(blocks.within))
    padded_df = blocks.rows.withColumn("_borrowed", lit(False))
    if blocks.n_cuts:
        lookback_df = _get_lookback_rows(blocks, order, depth)
        padded_df = padded_df.unionByName(
            lookback_df.withColumn("_borrowed", lit(True))
        )
    return (
        padded_df.withColumns(window_cols)
        .filter(~col("_borrowed"))
        .select(*df.columns, *window_cols)
    )


def _get_lookback_rows(
    blocks: _RangeBlocks, order: Sequence[str], depth: int
) -> DataFrame:
    other_cols = [
        name for name in blocks.rows.columns if name not in (*blocks.block_keys, *order)
    ]
    # Every block has at least one row, so the preceding ``depth`` blocks cover the lookback.
    preceding_rows = flatten(
        collect_list("_tail").over(blocks.across.rowsBetween(-depth, -1))
    )
    return (
        get_latest_rows(blocks.rows_of_cut_series, blocks.block_keys, order, depth)
        .groupBy(*blocks.block_keys)
        .agg(sort_array(collect_list(struct(*order, *other_cols))).alias("_tail"))
        .withColumn("_before", F.slice(reverse(preceding_rows), 1, depth))
        .select(*blocks.block_keys, inline("_before"))
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the last ``k`` rows of each series, ranked in ``recency`` with 1 as the latest."""
    return top_k_per_key(df, keys, [desc(name) for name in order], k, "recency")


def get_first_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each series, numbered from 1 in ``row_no``."""
    return top_k_per_key(df, keys, order, k, "row_no")
