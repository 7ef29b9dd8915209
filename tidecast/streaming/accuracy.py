"""Monthly forecast accuracy computed from separate streams of forecasts and actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc, unix_date

from tidecast.operators.metrics import align_predictions, forecast_metrics
from tidecast.session import materialize
from tidecast.sources.stored_table import StoredTable
from tidecast.streaming.table_stream import TableStream


def stream_monthly_errors(
    forecasts_df: DataFrame, actuals_df: DataFrame, keys: Sequence[str], path: str
) -> TableStream:
    """Maintain ``n``, ``mae`` and ``rmse`` per series, ``model_name`` and ``month``.

    A matching row can be arbitrarily late, so a stream-stream join would keep both inputs in state
    indefinitely. Instead, both are upserted into one table partitioned by month, where actuals
    have a null model and origin. Each batch reads and scores only the affected months. Forecasts
    are deduplicated by series, model, origin and day.
    """
    spark = forecasts_df.sparkSession
    month_keys = [*keys, "month"]
    metric_keys = [*keys, "model_name", "month"]
    metrics_table = StoredTable(spark, path, metric_keys, bucket_by=keys)
    month_bucket = unix_date("month")
    staging_table = StoredTable(
        spark, f"{path}/arrived", [*metric_keys, "origin", "ds"], bucket_by=month_bucket
    )

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        batch_df = materialize(
            batch_df.select(*staging_table.keys, "forecast", "y").distinct()
        )
        staging_table.upsert(batch_df.dropna("all", subset=["forecast", "y"]), label)
        affected_df = staging_table.read(batch_df.select(*month_keys).distinct())
        aligned_df = align_predictions(
            affected_df.drop("y"),
            affected_df.select(*month_keys, "ds", "y"),
            month_keys,
        )
        metrics_table.upsert(
            forecast_metrics(aligned_df, metric_keys).drop("mape"), label
        )

    combined_df = forecasts_df.unionByName(actuals_df, allowMissingColumns=True)
    return TableStream(
        combined_df.withColumn("month", trunc("ds", "month")),
        metrics_table,
        apply_batch,
    )
