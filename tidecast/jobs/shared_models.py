"""Jobs that train one model on all series, save it, and write each series' ``forecast``.

Series whose recent history is too short or has gaps are used for training but are not forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.models.boosting import HistogramBoosting
from tidecast.models.pooled import PooledForecaster, series_ends
from tidecast.models.recurrent import RecurrentForecaster
from tidecast.models.scaling import Anchored, Standardised
from tidecast.operators.features import (
    STANDARD,
    FeatureSet,
    build_features,
    get_recent_values,
    sequence_windows,
    training_rows,
    with_training_bounds,
    filter_complete_history,
)
from tidecast.operators.grids import DEFAULT_HORIZON
from tidecast.operators.metrics import forecast_metrics
from tidecast.operators.splits import filter_by_min_length, chronological_split
from tidecast.session import materialize, run_concurrently
from tidecast.sources.outputs import Output

POOLED_MODEL = PooledForecaster(scaling=Anchored())
EARLY_STOPPING = HistogramBoosting(n_trees=500, rate=0.05, patience=50)
RECURRENT_MODEL = RecurrentForecaster()


def _starts(
    series: DataFrame, scales: DataFrame, keys: Sequence[str], lookback: int
) -> DataFrame:
    return filter_complete_history(
        get_recent_values(series, keys, lookback), lookback
    ).join(scales, list(keys))


def forecast_pooled(
    series: DataFrame,
    keys: Sequence[str],
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    model: PooledForecaster = POOLED_MODEL,
) -> DataFrame:
    """Forecast with a pooled model, saving it as ``pooled_model`` with per-series ``scales``."""
    lookback = model.features.depth
    scale = stddev_pop("y").over(Window.partitionBy(*keys))
    tasks = [
        partial(
            model.fit, model.prepare(series, keys).withColumn("scale", scale), keys
        ),
        partial(
            output.save_models, series_ends(series, keys, lookback), source, "scales"
        ),
    ]
    models, series_tails = run_concurrently(output.spark, tasks)
    output.save_models(models, source, "pooled_model")
    return output.table(
        "forecast",
        model.project(
            models, filter_complete_history(series_tails, lookback), keys, horizon
        ),
    )


def train_pooled(
    series: DataFrame,
    keys: Sequence[str],
    output: Output,
    *,
    source: str,
    learner: HistogramBoosting = EARLY_STOPPING,
    features: FeatureSet = STANDARD,
) -> DataFrame:
    """Train a pooled boosting model on the first 80% of each series' complete rows.

    The remaining rows are the validation set used to select the model size. Returns them with
    their one-step ``forecast``, and the model's ``n_trees`` and ``max_leaves``. Writes
    ``pooled_model``, per-series ``scales`` and ``validation_scores``, and ``validation_errors``
    (the standardized squared error after each boosting round).
    """
    model = PooledForecaster(learner, features, Standardised())
    complete_rows = filter_by_min_length(
        training_rows(build_features(series, keys, features), features), keys, 2
    )
    split = materialize(
        _add_scaling_stats(chronological_split(complete_rows, keys), keys)
    )
    output.save_models(
        split.select(*keys, "level", "scale").distinct(), source, "scales"
    )
    models = output.save_models(model.fit(split, keys), source, "pooled_model")
    errors = posexplode("validation_errors").alias("n_trees", "squared_error")
    output.csv("validation_errors", models.select(errors))

    best_params = models.select("n_trees", "max_leaves")
    param_columns = dict(
        zip(best_params.columns, map(lit, best_params.first() or (0, 0)))
    )
    predictions = model.predict(models, split.filter(col("is_validation")), keys)
    predictions = materialize(predictions.select(*keys, "ds", "y", "forecast"))
    output.csv("validation_scores", forecast_metrics(predictions, keys))
    return predictions.withColumns(param_columns)


def _add_scaling_stats(split: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the training targets' mean as ``level`` and stddev (1 if constant) as ``scale``."""
    series_window = Window.partitionBy(*keys)
    target = when(~col("is_validation"), col("y"))
    min_target = F.min(target).over(series_window)
    has_variance = min_target < F.max(target).over(series_window)
    level = when(
        has_variance, null_if_non_finite(avg(target).over(series_window))
    ).otherwise(min_target)
    scale = when(has_variance, stddev_samp(target).over(series_window)).otherwise(1.0)
    return split.withColumns({"level": level, "scale": scale})


def forecast_recurrent(
    series: DataFrame,
    keys: Sequence[str],
    output: Output,
    *,
    source: str,
    horizon: int = DEFAULT_HORIZON,
    model: RecurrentForecaster = RECURRENT_MODEL,
) -> DataFrame:
    """Forecast with an LSTM trained on the first 80% of every series, saved as ``network``."""
    windows = materialize(sequence_windows(series, keys, model.timesteps))
    weights = model.fit(windows, keys)
    network = output.spark.createDataFrame(
        [(weights.tolist(),)], "weights array<float>"
    )
    output.save_models(network, source, "network")
    bounds = (
        with_training_bounds(series, keys).select(*keys, "lo", "hi").dropna().distinct()
    )
    scales = output.save_models(bounds, source, "scales")
    initial_windows = _starts(series, scales, keys, model.timesteps)
    return output.table(
        "forecast", model.forecast(weights, initial_windows, keys, horizon)
    )
