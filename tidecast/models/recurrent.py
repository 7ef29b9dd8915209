"""One recurrent network for all series, trained in parallel by model averaging.

Training windows are hash-partitioned into shards of bounded size. In each epoch, every shard
updates a local copy of the weights with mini-batch steps, and Spark averages the copies. Only the
averaged weights, a few hundred values, are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    element_at,
    pmod,
    posexplode,
    reverse,
    transform,
    xxhash64,
)

from tidecast.functions.numbers import null_if_non_finite
from tidecast.models import lstm
from tidecast.operators.features import scale_span
from tidecast.operators.grids import (
    DEFAULT_HORIZON,
    validate_horizon,
    explode_forecasts,
)
from tidecast.operators.metrics import mean_absolute_error

_WINDOWS_PER_SHARD = 25_000
_MIN_SHARDS = 8


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, width)
    )


def _train_epoch(
    weights: np.ndarray,
    windows: np.ndarray,
    targets: np.ndarray,
    n_steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Train for one epoch with the Adam optimizer, using at most ``n_steps`` mini-batches."""
    first_moment = second_moment = np.zeros_like(weights)
    batches = np.array_split(np.arange(len(targets)), min(n_steps, len(targets)))
    for step, batch in enumerate(batches, start=1):
        grad = lstm.compute_gradient(weights, windows[batch], targets[batch])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-10
        weights = weights - learning_rate * first_moment / (1 - 0.9**step) / denominator
    return weights


@dataclass(frozen=True)
class RecurrentForecaster:
    """An LSTM that predicts each day from the scaled values of the previous ``timesteps`` days."""

    timesteps: int = 30
    epochs: int = 3
    steps_per_epoch: int = 64
    rate: float = 0.02
    seed: int = 42

    def fit(self, windows: DataFrame, keys: Sequence[str]) -> np.ndarray:
        """Train on the training rows of ``sequence_windows`` and return the weights."""
        # Exclude series whose range overflows, as they would propagate NaN to the shared weights.
        has_finite_range = null_if_non_finite(scale_span()).isNotNull()
        train_df = windows.filter(~col("is_validation") & has_finite_range).select(
            xxhash64(*keys, "ds").alias("draw"), "inputs", "target"
        )
        weights = lstm.initialize_weights(self.seed)
        n_windows = train_df.count()
        if n_windows == 0:
            return weights
        n_shards = max(_MIN_SHARDS, math.ceil(n_windows / _WINDOWS_PER_SHARD))
        shards = train_df.withColumn("shard", pmod("draw", n_shards).cast("int"))
        shards = shards.repartitionById(n_shards, "shard").persist()
        try:
            for epoch in range(self.epochs):
                weights = self._epoch(shards, weights, epoch)
        finally:
            shards.unpersist()
        return weights

    def _epoch(self, shards: DataFrame, weights: np.ndarray, epoch: int) -> np.ndarray:
        timesteps = self.timesteps
        n_steps = self.steps_per_epoch
        seed = self.seed + epoch
        learning_rate = self.rate / (1 + epoch)

        def train_shard(shard):
            permutation = np.random.default_rng(seed).permutation(shard.num_rows)
            shard = shard.sort_by("draw").take(permutation)
            windows = _to_matrix(shard["inputs"], timesteps)
            targets = shard["target"].to_numpy()
            shard_weights = _train_epoch(
                weights, windows, targets, n_steps, learning_rate
            )
            return pa.table({"n_windows": [shard.num_rows], "weights": [shard_weights]})

        averaged_weights = (
            shards.groupBy("shard")
            .applyInArrow(train_shard, "n_windows bigint, weights array<float>")
            .select("n_windows", posexplode("weights").alias("index", "weight"))
            .groupBy("index")
            .agg(
                F.sum(col("weight").cast("double") * col("n_windows"))
                / F.sum("n_windows")
            )
        )
        return np.array(
            [weight for _, weight in sorted(averaged_weights.collect())], np.float32
        )

    def _path(
        self, weights: np.ndarray, horizon: int
    ) -> Callable[[Column | str], Column]:
        """Return an Arrow UDF that forecasts the next ``horizon`` values for each input window."""
        timesteps = self.timesteps

        def forecast_windows(windows):
            path = _to_matrix([windows], timesteps)
            for _ in range(horizon):
                path = np.column_stack(
                    [path, lstm.predict(weights, path[:, -timesteps:])]
                )
            return pa.array(list(path[:, timesteps:]), pa.list_(pa.float64()))

        return arrow_udf(forecast_windows, "array<double>")

    def validate(
        self, weights: np.ndarray, windows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Compute each series' one-step validation MAE for the model and a last-value baseline."""
        predictions = windows.filter(col("is_validation")).select(
            *keys,
            _inverse_scale(col("target")).alias("y"),
            _inverse_scale(self._path(weights, 1)("inputs")[0]).alias("forecast"),
            _inverse_scale(element_at("inputs", -1)).alias("naive"),
        )
        return predictions.groupBy(*keys).agg(
            count("*").alias("n_valid"),
            mean_absolute_error().alias("mae"),
            mean_absolute_error("naive").alias("naive_mae"),
        )

    def forecast(
        self,
        weights: np.ndarray,
        history: DataFrame,
        keys: Sequence[str],
        horizon: int = DEFAULT_HORIZON,
    ) -> DataFrame:
        """Forecast recursively from gap-free ``get_recent_values`` with bounds ``lo``, ``hi``."""
        window = transform(reverse("recent"), lambda y: (y - col("lo")) / scale_span())
        scaled_forecasts = history.withColumn(
            "_path", self._path(weights, validate_horizon(horizon))(window)
        )
        return explode_forecasts(
            scaled_forecasts, keys, transform("_path", _inverse_scale)
        )


def _inverse_scale(value: Column) -> Column:
    return col("lo") + value * scale_span()
