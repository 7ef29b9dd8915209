"""Build a forecast, error metrics and an explanation for each series from raw readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from tidecast.models.evaluation import holdout_evaluate
from tidecast.models.per_series import TreeForecaster
from tidecast.operators.features import COMPACT
from tidecast.operators.grids import DEFAULT_HORIZON, future_dates, resample
from tidecast.operators.splits import MIN_POINTS, check_series_eligibility
from tidecast.operators.summaries import (
    collect_dated_values,
    level_summary,
    with_explanation,
)
from tidecast.session import materialize
from tidecast.sources.outputs import Output

SUMMARY_MODEL = TreeForecaster.boosted(
    COMPACT, n_trees=200, rate=0.1, feature_row="last"
)
SERIES_METRICS = ("recent_mean", "mae", "rmse", "forecast_mean", "trend")


def summarize_series(
    readings: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    min_points: int = MIN_POINTS,
    model: TreeForecaster = SUMMARY_MODEL,
) -> DataFrame:
    """Resample each series, score a tail holdout, refit on the full history, forecast and explain.

    Ineligible series keep their ``status`` and counts, with nulls in the other columns. If a refit
    fails, the forecast falls back to the holdout model. Writes ``holdout_models``, ``models`` and
    the returned rows as the JSON ``series_summaries``.
    """
    keys = list(keys)
    eligibility = materialize(
        check_series_eligibility(
            readings,
            keys,
            time,
            value,
            warm_up=model.features.depth,
            horizon=horizon,
            min_points=min_points,
        )
    )
    eligible = eligibility.filter(col("status") == "ok")
    grid = resample(readings, keys, time, value).drop("n_readings")
    series = materialize(grid.join(eligible, keys, "left_semi"))

    holdout = holdout_evaluate(
        series,
        keys,
        model,
        horizon,
        lambda m: output.save_models(m, source, "holdout_models"),
    )
    refits = output.save_models(model.fit(model.prepare(series, keys), keys), source)
    successful_refits = refits.filter(isnotnull("model_name"))
    models = successful_refits.unionByName(
        holdout.models.join(successful_refits, keys, "left_anti")
    )
    forecast_summary = (
        model.forecast(models, series, future_dates(series, keys, horizon), keys)
        .groupBy(*keys)
        .agg(
            avg("forecast").alias("forecast_mean"),
            collect_dated_values("forecast").alias("forecast"),
        )
    )
    summaries = with_explanation(
        level_summary(series, keys)
        .join(holdout.scores.select(*keys, "mae", "rmse"), keys)
        .join(models.select(*keys, "model_name"), keys, "left")
        .join(forecast_summary, keys, "left")
    )
    all_summaries = eligibility.join(summaries.drop("n_points"), keys, "left")
    return output.json("series_summaries", all_summaries)
