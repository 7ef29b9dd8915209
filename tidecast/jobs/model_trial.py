"""Evaluate a user-supplied model with a holdout and a backtest, and produce its forecast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidecast.models.base import Forecaster
from tidecast.models.evaluation import date_split, evaluate, score_predictions
from tidecast.operators.grids import DEFAULT_HORIZON, future_dates
from tidecast.operators.splits import (
    CUTOFF_DATE_COL,
    QUARTERLY_FOLDS,
    Folds,
    holdout_split,
)
from tidecast.session import materialize, run_concurrently
from tidecast.sources.outputs import Output

STAGES = ("holdout", "backtest", "forecast")


def try_model(
    series: DataFrame,
    keys: Sequence[str],
    model: Forecaster,
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    folds: Folds = QUARTERLY_FOLDS,
) -> DataFrame:
    """Return the ``prediction`` and ``actual`` value for each ``stage`` and predicted day.

    Supports per-series and pooled models. The holdout forecasts each series' tail recursively, the
    backtest predicts one step ahead after cutoff dates shared by all series, and the forecast uses
    a model fitted on the full history. Writes ``holdout_scores``, ``backtest_scores``, the
    full-history fit as ``models``, and ``forecast``.
    """
    prepared = materialize(model.prepare(series, keys))

    def evaluate_split(
        name: str, split: DataFrame, group_keys: Sequence[str], mode: str
    ) -> DataFrame:
        predictions = evaluate(split, group_keys, model, mode).predictions
        predictions = materialize(
            predictions.select(*group_keys, "ds", "y", "forecast")
        )
        output.csv(name, score_predictions(split, predictions, group_keys))
        return predictions

    def run_holdout() -> DataFrame:
        return evaluate_split(
            "holdout_scores", holdout_split(prepared, keys, horizon), keys, "recursive"
        )

    def run_backtest() -> DataFrame:
        split = date_split(series, keys, model, folds)
        return evaluate_split(
            "backtest_scores", split, [CUTOFF_DATE_COL, *keys], "one_step"
        )

    def run_forecast() -> DataFrame:
        models = output.save_models(model.fit(prepared, keys), source)
        forecasts = model.forecast(
            models, prepared, future_dates(series, keys, horizon), keys
        )
        forecasts = materialize(forecasts.select(*keys, "step", "ds", "forecast"))
        output.csv("forecast", forecasts, order=[*keys, "step"])
        return forecasts.withColumn("y", lit(None).cast("double"))

    results = run_concurrently(output.spark, [run_holdout, run_backtest, run_forecast])
    stage_dfs = [
        df.select(lit(stage), *keys, "ds", "y", "forecast")
        for stage, df in zip(STAGES, results)
    ]
    return reduce(DataFrame.union, stage_dfs).toDF(
        "stage", *keys, "ds", "actual", "prediction"
    )
