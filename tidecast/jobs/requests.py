"""Process forecast requests, each with its own ticker, date range, horizon and model."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tidecast.models.additive import MIN_ROWS, AdditiveForecaster
from tidecast.models.evaluation import EARLY_STOPPING
from tidecast.models.per_series import TreeForecaster
from tidecast.operators.features import STANDARD
from tidecast.operators.grids import (
    DEFAULT_HORIZON,
    MAX_HORIZON,
    fill_calendar,
    future_dates,
)
from tidecast.operators.prices import get_requested_prices
from tidecast.operators.skew import salted_join
from tidecast.session import materialize
from tidecast.sources.outputs import Output

# Maps each choice to its model and minimum number of non-null days. Early stopping needs the
# feature warm-up period plus one training row and one validation row.
MODEL_CHOICES = {
    "boosted": (
        TreeForecaster(STANDARD, (EARLY_STOPPING,), "last"),
        STANDARD.depth + 2,
    ),
    "additive": (AdditiveForecaster(), MIN_ROWS),
}

_REQUEST_DEDUP_KEYS = ["symbol", "start_date", "end_date", "model_choice"]


def process_forecast_requests(
    requests: DataFrame, bars: DataFrame, output: Output
) -> DataFrame:
    """Return each request's forecast, or a single row with the failure reason in ``status``.

    Requests are deduplicated ignoring their horizon, so each group is fitted once and forecast to
    its maximum requested horizon. Writes ``forecast``.
    """
    requests = requests.fillna(DEFAULT_HORIZON, ["horizon"]).withColumn(
        "_valid", _is_valid()
    )
    valid_requests = requests.filter(col("_valid"))
    unique_requests = valid_requests.groupBy(*_REQUEST_DEDUP_KEYS).agg(
        F.max("horizon").alias("horizon")
    )
    forecasts = _forecast_request_series(_build_request_series(unique_requests, bars))

    joined = salted_join(
        valid_requests,
        forecasts,
        _REQUEST_DEDUP_KEYS,
        salt_by=["request_id"],
        how="left",
    )
    status = when(~col("_valid"), "invalid").otherwise(
        coalesce("status", lit("no_data"))
    )
    result = materialize(
        joined.unionByName(requests.filter(~col("_valid")), allowMissingColumns=True)
        .select(
            "request_id",
            status.alias("status"),
            inline_outer(F.slice("path", 1, "horizon")),
        )
        .fillna(0, ["step"])
        .select("request_id", "step", "status", "ds", "forecast")
    )
    output.csv("forecast", result, ["request_id"], ["step"])
    return result


def _is_valid() -> Column:
    has_required_fields = reduce(and_, map(isnotnull, _REQUEST_DEDUP_KEYS))
    is_supported_model = col("model_choice").isin(list(MODEL_CHOICES))
    return (
        has_required_fields
        & is_supported_model
        & col("horizon").between(1, MAX_HORIZON)
    )


def _build_request_series(unique_requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Build each unique request's daily series and flag if it is ``long_enough`` for its model."""
    closes = get_requested_prices(unique_requests, bars).select(
        *_REQUEST_DEDUP_KEYS,
        "horizon",
        col("trade_date").alias("ds"),
        col("close_price").alias("y"),
    )
    min_days = coalesce(
        *[
            when(col("model_choice") == name, days)
            for name, (_, days) in MODEL_CHOICES.items()
        ]
    )
    n_non_null = count("y").over(Window.partitionBy(*_REQUEST_DEDUP_KEYS))
    series = fill_calendar(closes, _REQUEST_DEDUP_KEYS)
    return materialize(series.withColumn("long_enough", n_non_null >= min_days))


def _forecast_request_series(series: DataFrame) -> DataFrame:
    """Return the ``status`` of each request series and, when ``ok``, its forecast ``path``."""
    forecasts = []
    for name, (model, _) in MODEL_CHOICES.items():
        eligible = series.filter((col("model_choice") == name) & col("long_enough"))
        models = model.fit(
            model.prepare(eligible, _REQUEST_DEDUP_KEYS), _REQUEST_DEDUP_KEYS
        )
        future = future_dates(eligible, _REQUEST_DEDUP_KEYS, "horizon")
        forecasts.append(model.forecast(models, eligible, future, _REQUEST_DEDUP_KEYS))
    forecast_paths = (
        reduce(DataFrame.unionByName, forecasts)
        .groupBy(*_REQUEST_DEDUP_KEYS)
        .agg(sort_array(collect_list(struct("step", "ds", "forecast"))).alias("path"))
    )
    status = (
        when(~col("long_enough"), "too_short")
        .when(isnull("path"), "failed")
        .otherwise("ok")
    )
    return (
        series.select(*_REQUEST_DEDUP_KEYS, "long_enough")
        .distinct()
        .join(forecast_paths, _REQUEST_DEDUP_KEYS, "left")
        .select(*_REQUEST_DEDUP_KEYS, status.alias("status"), "path")
    )
