"""Distributed linear least squares, solved from normal equations aggregated in Spark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, lit, posexplode, transform

from tidecast.functions.columns import constant_array

MODEL_FIELDS = "model long, coefficients array<double>"
# Singular values of the Gram matrix below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13


def solve_least_squares(
    df: DataFrame, n_features: int, ridge: float
) -> dict[int, list[float]]:
    """Regress ``label`` on ``features`` for each ``model``, weighting rows by ``weight``.

    Only the normal equations are collected to the driver. Rank-deficient systems use the
    minimum-norm solution, and models whose sums overflow are omitted.
    """
    weighted = col("weight") * col("value")
    columns = [*(col("features")[i] for i in range(n_features)), col("label")]
    equations = (
        df.select("*", posexplode("features").alias("position", "value"))
        .groupBy("model", "position")
        .agg(array(*(F.sum(weighted * column) for column in columns)))
    )
    solutions = {}
    for model_id, rows in groupby(sorted(equations.collect()), itemgetter(0)):
        sums = np.array([equation for *_, equation in rows], float)
        if np.isfinite(sums).all():
            gram = sums[:, :-1] + ridge * np.eye(n_features)
            solutions[model_id] = np.linalg.lstsq(gram, sums[:, -1], _RANK_TOLERANCE)[
                0
            ].tolist()
    return solutions


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression with no intercept and an L2 penalty of strength ``ridge``."""

    ridge: float = 0.0
    name: str = "linear"

    def fit(self, examples: DataFrame, n_features: int) -> DataFrame:
        """Fit ``coefficients`` for every ``model`` in a single pass."""
        train_df = examples.filter(~col("is_validation")).withColumn("weight", lit(1.0))
        solutions = list(solve_least_squares(train_df, n_features, self.ridge).items())
        return train_df.sparkSession.createDataFrame(solutions, MODEL_FIELDS)

    def prediction(
        self, models: Sequence[Row], model_idx: Column, inputs: Column
    ) -> Column:
        """Return the dot product of ``inputs`` and the coefficients of model ``model_idx``."""
        n_features = len(models[0].coefficients)
        flat_coefs = constant_array(
            [c for model in models for c in model.coefficients], "double"
        )
        terms = transform(
            inputs, lambda value, i: value * flat_coefs[model_idx * n_features + i]
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
