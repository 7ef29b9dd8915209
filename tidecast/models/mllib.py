"""Use any MLlib regressor as a pooled forecasting model for all series."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    lit,
    reverse,
    rint,
    zeroifnull,
)

from tidecast.models.binned import GRID
from tidecast.models.pooled import PooledForecaster, model_number, series_ends
from tidecast.models.scaling import Values
from tidecast.operators.grids import (
    DEFAULT_HORIZON,
    validate_horizon,
    explode_forecasts,
)
from tidecast.session import materialize, ensure_shared_folder

_STEPS_PER_CHECKPOINT = 5


def random_forest(n_trees: int = 100, max_depth: int = 8) -> Estimator:
    """Return a random forest regressor that considers all features at each split.

    The model is shared by all series and sent to every task. Fully grown trees would be as large
    as the training data, so ``max_depth`` limits their size.
    """
    return RandomForestRegressor(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="all", seed=42
    )


@dataclass(frozen=True)
class MLlibForecaster(PooledForecaster):
    """A pooled forecaster whose ``learner`` is an MLlib estimator over ``features`` and ``label``.

    Fitted models are saved under ``folder``, which defaults to the cluster's shared folder. Each
    model row stores the ``path`` of its saved ``PipelineModel``.
    """

    folder: str | None = None

    @property
    def name(self) -> str:
        """The model name used in results."""
        return f"pooled_{type(self.learner).__name__}"

    def fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Train the models sequentially on rows with no missing values."""
        spark, model_rows = df.sparkSession, []
        label = rint(col("label") * GRID) / GRID
        training_cols = {"features": array_to_vector("features"), "label": label}
        examples = self._examples(df, keys).filter(~col("is_validation"))
        examples = materialize(examples.withColumns(training_cols))
        for (model_id,) in examples.select("model").distinct().collect():
            path = (
                f"{self.folder or ensure_shared_folder(spark)}/mllib-{uuid.uuid4().hex}"
            )
            Pipeline(stages=[self.learner]).fit(
                examples.filter(col("model") == model_id)
            ).save(path)
            model_rows.append((model_id, path, self.name))
        return spark.createDataFrame(
            model_rows, "model long, path string, model_name string"
        )

    def predict(
        self, models: DataFrame, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``forecast`` to the rows that have a model, filling null features with 0."""
        values = self._own_values()
        scored_dfs = [
            self._apply(model, subset, values)
            for model, subset in _load_models_with_rows(models, df, keys)
        ]
        return reduce(
            DataFrame.union, scored_dfs, df.withColumn("forecast", lit(0.0)).limit(0)
        )

    def forecast(
        self,
        models: DataFrame,
        history: DataFrame,
        future: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Forecast recursively. Series with no history can still use the pooled model."""
        horizon = future.agg(F.max("step")).first()[0] or 1
        history_tails = series_ends(history, keys, self.features.depth)
        tails = future.select(*keys).distinct().join(history_tails, list(keys), "left")
        return future.join(
            self.project(models, tails, keys, horizon).drop("ds"), [*keys, "step"]
        )

    def project(
        self,
        models: DataFrame,
        tails: DataFrame,
        keys: Sequence[str],
        horizon: int = DEFAULT_HORIZON,
    ) -> DataFrame:
        """Forecast ``horizon`` days past ``series_ends``; each step advances all series at once."""
        values = self.features.after(col("recent"))
        states = [tails.limit(0)]
        updated_recent = array_prepend(coalesce("recent", array()), col("forecast"))
        for model, state in _load_models_with_rows(models, tails, keys):
            for step in range(validate_horizon(horizon)):
                if step % _STEPS_PER_CHECKPOINT == 0:
                    state = materialize(state)
                predictions = self._apply(model, state, values)
                state = predictions.withColumn("recent", updated_recent).drop(
                    "forecast"
                )
            states.append(state)
        forecasts = reverse(F.slice("recent", 1, horizon))
        return explode_forecasts(reduce(DataFrame.union, states), keys, forecasts)

    def _apply(self, model: PipelineModel, df: DataFrame, values: Values) -> DataFrame:
        values = {name: zeroifnull(value) for name, value in values.items()}
        vector = array_to_vector(array(self.scaling.inputs(self.features, values)))
        forecast = self.scaling.restore(col("prediction"), values).alias("forecast")
        return model.transform(df.withColumn("features", vector)).select(
            *df.columns, forecast
        )


def _load_models_with_rows(
    models: DataFrame, df: DataFrame, keys: Sequence[str]
) -> list[tuple[PipelineModel, DataFrame]]:
    return [
        (PipelineModel.load(row.path), df.filter(model_number(keys) == row.model))
        for row in models.collect()
    ]
