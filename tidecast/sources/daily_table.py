"""Storage for daily time series, with partition pruning by month for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    month,
    sequence,
    struct,
    when,
    year,
)

from tidecast.operators.grids import time_ordered_window
from tidecast.session import materialize
from tidecast.sources.stored_table import StoredTable

_UNDATED_PARTITION = 0


class DailyTable:
    """A table of values ``y`` with one row per series and date ``ds``, partitioned by month.

    Each series also has a metadata row with a null ``ds`` that records its ``last_day``. This lets
    a load find the end of an inactive series without a full scan and prune unaffected months.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._table = StoredTable(
            spark, path, [*keys, "month", "ds"], bucket_by=col("month")
        )

    def has(self, label: str) -> bool:
        """Return whether the load with this label has been committed."""
        return self._table.has(label)

    def read(self) -> DataFrame:
        """Return the daily rows of all series, excluding metadata rows."""
        return self._table.read(where=isnotnull("ds")).drop("month", "last_day")

    def stacked_with(self, batch_df: DataFrame, context: int) -> DataFrame:
        """Union a batch with the stored rows it may affect, plus ``context`` days of lookback.

        Stored rows hold their previous state in ``before``. The row at the start of each series'
        lookback also has ``carried``, the value to forward-fill from earlier history.
        """
        state_cols = [
            name for name in batch_df.columns if name not in (*self.keys, "ds")
        ]
        stored_df = batch_df.limit(0).withColumns({"y": lit(0.0), "_since": col("ds")})
        if self._table.exists():
            batch_df = materialize(batch_df)
            months_df = materialize(self._months_in_reach(batch_df, context))
            in_range_df = self._table.read(months_df, col("ds") >= col("_since"))
            stored_df = in_range_df.join(months_df, [*self.keys, "month"])
        return stored_df.select(
            *batch_df.columns,
            struct(*state_cols, "y").alias("before"),
            when(col("ds") == col("_since"), col("y")).alias("carried"),
        ).unionByName(batch_df, allowMissingColumns=True)

    def write(self, merged_df: DataFrame, is_changed: Column, label: str) -> None:
        """Upsert new and changed rows. ``merged_df`` must extend to the last day of each series."""
        is_new, ds = isnull("before"), col("ds")
        is_new_last_day = is_new & isnull(lead(ds).over(time_ordered_window(self.keys)))
        dates = when(isnull("last_day"), array(ds)).otherwise(array(ds, lit(None)))
        updates_df = (
            merged_df.withColumn("last_day", when(is_new_last_day, ds))
            .filter(is_new | is_changed)
            .withColumn("ds", explode(dates))
            .withColumn("month", coalesce(_month_index("ds"), lit(_UNDATED_PARTITION)))
        )
        self._table.upsert(updates_df.drop("before"), label)

    def _months_in_reach(self, batch_df: DataFrame, context: int) -> DataFrame:
        """Return the months to read per stored series in the batch, starting at date ``_since``."""
        first_dates_df = batch_df.groupBy(*self.keys).agg(F.min("ds").alias("_first"))
        last_dates_df = self._table.read(
            first_dates_df.withColumn("month", lit(_UNDATED_PARTITION))
        )
        start_date = least("_first", col("last_day") + 1) - max(context, 1)
        return (
            last_dates_df.join(first_dates_df, self.keys)
            .select(*self.keys, start_date.alias("_since"), "last_day")
            .withColumn(
                "month",
                explode(sequence(_month_index("_since"), _month_index("last_day"))),
            )
            .drop("last_day")
        )


def _month_index(date_col: str) -> Column:
    return 12 * year(date_col) + month(date_col)
