"""Produce a model, a forecast and run metadata for each raw price file of unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence

from tidecast.jobs.preparation import folder_series
from tidecast.jobs.tickers import TICKER_MODEL, model_problems
from tidecast.models.per_series import TreeForecaster
from tidecast.operators.grids import DEFAULT_HORIZON, validate_horizon
from tidecast.operators.summaries import combine_actual_forecast
from tidecast.session import materialize
from tidecast.sources.datasets import FILE_KEYS, Datasets
from tidecast.sources.outputs import Output


def forecast_files(
    datasets: Datasets,
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    model: TreeForecaster = TICKER_MODEL,
) -> DataFrame:
    """Return each file's actuals and forecast; forecast timestamps keep the file's time of day.

    Writes ``processed``, ``models``, ``forecast``, ``run_info`` and ``problems``. Files that yield
    no series or no model are reported in ``problems`` without failing the job.
    """
    steps = sequence(lit(1), lit(validate_horizon(horizon)))
    series, skipped_files = folder_series(datasets, output)
    models = output.save_models(
        model.fit(model.prepare(series, FILE_KEYS), FILE_KEYS), source
    )

    date_ranges = series.groupBy(*FILE_KEYS).agg(
        F.min("ds").alias("start"), F.max("ds").alias("end")
    )
    forecast_ts = col("end") + make_dt_interval(col("step"))
    future = date_ranges.withColumn("step", explode(steps)).select(
        *FILE_KEYS, "step", forecast_ts.alias("ds")
    )
    forecasts = model.forecast(models, series, future, FILE_KEYS)
    combined = materialize(
        combine_actual_forecast(series, forecasts, FILE_KEYS).drop("kind")
    )
    output.csv("forecast", combined, FILE_KEYS, ["ds"])

    models_used = models.select(
        *FILE_KEYS, col("model_name").alias("model_used")
    ).dropna()
    run_metadata = {"horizon": lit(horizon), "stamp": lit(output.stamp)}
    output.json(
        "run_info", date_ranges.join(models_used, FILE_KEYS).withColumns(run_metadata)
    )
    model_failures = model_problems(None, series, models, FILE_KEYS)
    output.json(
        "problems", model_failures.unionByName(skipped_files, allowMissingColumns=True)
    )
    return combined
