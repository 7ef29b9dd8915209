"""Tree models, one per series, fitted and applied in grouped Arrow tasks.

A group is one daily series or one of its folds, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from operator import or_
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tidecast.models.base import feature_row_offset, keyed_schema
from tidecast.models.trees import Boosting, Ensembles, Forest, Sample, Trees
from tidecast.operators.features import (
    FeatureSet,
    build_features,
    is_complete,
    get_recent_values,
    training_rows,
)
from tidecast.operators.grids import time_ordered_window
from tidecast.session import spread

MODEL_FIELDS = (
    "model_name string, fallback_reason string, n_train bigint, n_trees int, "
    "root binary, feature binary, value binary, left binary, base double, low double, high double"
)
# Store nodes as binary: a forest has millions, and Spark processes array elements one by one.
_NODE_TYPES = {"root": "<i4", "feature": "<i2", "value": "<f8", "left": "<i4"}
# Short series are fitted in batches. Forest size grows with the row count, so cap that too.
_SERIES_AT_ONCE, _ROWS_AT_ONCE = 128, 12_000
# Forecasting is also batched, with roughly this many tree nodes across the models in a batch.
_NODES_PER_BATCH = 200_000

Group = TypeVar("Group")


class Learner(Protocol):
    """Interface for fitting trees to feature matrices and their targets."""

    name: str

    def fit(self, samples: Sequence[Sample]) -> list[Trees]:
        """Fit one model per sample, or raise if fitting fails."""


@dataclass(frozen=True)
class TreeForecaster:
    """Recursive tree-based forecaster using lag and rolling ``features``.

    Each series uses the first of ``learners`` that fits successfully, and ``fallback_reason``
    records why earlier ones failed. If all fail, the series' model has a null ``model_name`` and
    produces no predictions; other series are not affected.
    """

    features: FeatureSet
    learners: Sequence[Learner]
    feature_row: str = "next"

    def __post_init__(self) -> None:
        feature_row_offset(self.feature_row)

    @classmethod
    def boosted(
        cls, features: FeatureSet, n_trees: int, rate: float, feature_row: str = "next"
    ) -> TreeForecaster:
        """Create a boosted forecaster with a random forest fallback, both using ``n_trees``."""
        return cls(features, (Boosting(n_trees, rate), Forest(n_trees)), feature_row)

    @property
    def name(self) -> str:
        """The name of the preferred learner."""
        return self.learners[0].name

    def prepare(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the feature columns."""
        return build_features(series, keys, self.features)

    def fit(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Fit a model for each key that has a complete row; see ``MODEL_FIELDS`` for the schema."""
        feature_names = self.features.names
        schema = keyed_schema(rows, keys, MODEL_FIELDS)
        learners = self.learners
        arrow_schema = to_arrow_schema(schema)

        def fit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for groups in batch_groups(_iter_groups(batches), learners):
                samples = [
                    (_to_feature_matrix(group, feature_names), group["y"].to_numpy())
                    for group in groups
                ]
                group_keys = [group.select(keys)[:1].to_pylist()[0] for group in groups]
                models = map(or_, group_keys, fit_with_fallback(learners, samples))
                yield pa.RecordBatch.from_pylist(list(models), arrow_schema)

        train_df = training_rows(rows, self.features).select(
            *keys, "ds", "y", *feature_names
        )
        return _partition_and_mark_groups(train_df, keys).mapInArrow(
            fit_partition, schema
        )

    def fit_and_test(
        self, split_df: DataFrame, keys: Sequence[str], recursive: bool
    ) -> DataFrame:
        """Fit on the prepared training rows and add ``forecast`` to the rows marked ``is_test``.

        Results match ``predict``, or ``forecast`` if ``recursive``. Each model stays in the task
        that fits it, because a forest is hundreds of times larger than its series.
        """
        features = self.features
        learners = self.learners
        columns = split_df.columns
        offset = feature_row_offset(self.feature_row)

        def predict_test_rows(group: pa.Table, trees: Trees) -> pa.Table:
            is_test = group["is_test"].to_numpy()
            test_rows = group.filter(is_test).select(columns)
            if recursive:
                history = group["y"].to_numpy()[~is_test][::-1]
                forecast = forecast_recursive(
                    trees, features, offset, history, len(test_rows)
                )
            else:
                forecast = trees.predict(
                    _fill_nan_with_zero(_to_feature_matrix(test_rows, features.names))
                )
            return test_rows.append_column("forecast", pa.array(forecast))

        def fit_and_test_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def has_train_and_test_rows(group: pa.Table) -> bool:
                return all(
                    group[flag].to_numpy().any() for flag in ("_trains", "is_test")
                )

            for groups in batch_groups(
                filter(has_train_and_test_rows, _iter_groups(batches)), learners
            ):
                train_tables = [group.filter(group["_trains"]) for group in groups]
                samples = [
                    (_to_feature_matrix(table, features.names), table["y"].to_numpy())
                    for table in train_tables
                ]
                for group, record in zip(groups, fit_with_fallback(learners, samples)):
                    if record.get("model_name"):
                        yield from predict_test_rows(
                            group, trees_of(record)
                        ).to_batches()

        is_train = ~col("is_test") & is_complete(features)
        rows = split_df.where(isnotnull("is_test")).withColumn(
            "_trains", is_train.eqNullSafe(True)
        )
        schema = keyed_schema(split_df, columns, "forecast double").toNullable()
        return _partition_and_mark_groups(rows, keys).mapInArrow(
            fit_and_test_partition, schema
        )

    def predict(
        self, models: DataFrame, rows: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Add ``forecast`` from each row's features, treating missing features as 0."""
        return _apply(
            models, rows, keys, partial(_predict_one_step, self.features.names)
        )

    def forecast(
        self,
        models: DataFrame,
        history: DataFrame,
        future: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Forecast recursively, sending workers only the history within the feature lookback."""
        offset = feature_row_offset(self.feature_row)
        recent = get_recent_values(history, keys, self.features.depth + offset)
        future_rows = collect_list(struct(*future.drop(*keys).columns)).alias("_days")
        future_by_key = future.groupBy(*keys).agg(
            future_rows, F.max("step").alias("_horizon")
        )
        fitted_models = models.where(isnotnull("model_name")).select(
            *keys, *Trees._fields
        )
        # Hint a shuffle hash join: Spark cannot estimate model row sizes and might broadcast them.
        inputs = fitted_models.join(
            future_by_key.join(recent, list(keys)).hint("shuffle_hash"), list(keys)
        )
        passthrough_cols = [*keys, "_days"]
        schema = keyed_schema(inputs, passthrough_cols, "_path array<double>")
        paths = inputs.mapInArrow(
            partial(_forecast_batches, self.features, offset, passthrough_cols), schema
        )
        forecast = get("_path", (col("step") - 1).cast("int")).alias("forecast")
        return paths.select(*keys, "_path", inline("_days")).select(
            *future.columns, forecast
        )


def _apply(
    models: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    predict: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Add ``forecast`` to the rows of each key that has a model, sending that model only once."""

    def predict_group(model, group):
        if not model.num_rows or not group.num_rows:
            return pa.table({})
        return group.append_column("forecast", pa.array(predict(model, group)))

    def group_by_keys(df: DataFrame) -> GroupedData:
        # toDF assigns new column IDs to avoid ambiguity when both sides share the same lineage.
        return spread(df.toDF(*df.columns), *keys).groupBy(*keys)

    return (
        group_by_keys(models.where(isnotnull("model_name")))
        .cogroup(group_by_keys(rows))
        .applyInArrow(
            predict_group, keyed_schema(rows, rows.columns, "forecast double")
        )
    )


def _to_feature_matrix(group: pa.Table, names: Sequence[str]) -> np.ndarray:
    return np.column_stack([group[name].to_numpy() for name in names])


def _fill_nan_with_zero(features: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(features), 0.0, features)


def _partition_and_mark_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        spread(rows, *keys)
        .withColumn("is_first", row_number().over(time_ordered_window(keys)) == 1)
        .sortWithinPartitions(*keys, "ds")
    )


def _iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted batches into groups at the rows marked ``is_first``."""
    pending: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.table(batch)])
        group_starts = np.flatnonzero(rows["is_first"])
        yield from (rows[start:end] for start, end in pairwise(group_starts))
        pending = [rows[group_starts[-1] :]]
    yield from pending


def batch_groups(
    groups: Iterator[Group],
    learners: Sequence[Learner],
    count_rows: Callable[[Group], int] = len,
) -> Iterator[list[Group]]:
    """Batch groups for fitting; the first learner's ``rows_at_once`` overrides the row limit."""
    row_limit = getattr(next(iter(learners), None), "rows_at_once", _ROWS_AT_ONCE)
    batch: list[Group] = []
    for group in groups:
        batch.append(group)
        if len(batch) == _SERIES_AT_ONCE or sum(map(count_rows, batch)) >= row_limit:
            yield batch
            batch = []
    if batch:
        yield batch


def fit_with_fallback(
    learners: Sequence[Learner], samples: Sequence[Sample], failures: Sequence[str] = ()
) -> list[dict]:
    """Fit the samples as a batch; on failure, retry each separately with learner fallback."""
    reason = "; ".join(failures) or None
    records = [{"n_train": len(y), "fallback_reason": reason} for _, y in samples]
    if not learners or not samples:
        return records
    learner = learners[0]
    try:
        fitted_models = [
            _serialize_model(learner.name, trees) for trees in learner.fit(samples)
        ]
    except Exception as error:
        if len(samples) > 1:
            return [fit_with_fallback(learners, [sample])[0] for sample in samples]
        return fit_with_fallback(
            learners[1:], samples, [*failures, f"{learner.name}: {error}"]
        )
    return list(map(or_, records, fitted_models))


def _serialize_model(name: str, trees: Trees) -> dict:
    if not np.isfinite(trees.base + trees.value[trees.left == 0].sum()):
        raise FloatingPointError("the fitted values overflow")
    serialized_nodes = {
        field: getattr(trees, field).astype(dtype).tobytes()
        for field, dtype in _NODE_TYPES.items()
    }
    return (
        trees._asdict()
        | serialized_nodes
        | {"model_name": name, "n_trees": len(trees.root)}
    )


def trees_of(record: dict) -> Trees:
    """Deserialize a model from its row."""
    nodes = {
        field: np.frombuffer(record[field], dtype)
        for field, dtype in _NODE_TYPES.items()
    }
    return Trees(**{field: record[field] for field in Trees._fields} | nodes)


def _predict_one_step(
    names: Sequence[str], model: pa.Table, rows: pa.Table
) -> np.ndarray:
    return trees_of(model.to_pylist()[0]).predict(
        _fill_nan_with_zero(_to_feature_matrix(rows, names))
    )


def _forecast_batches(
    features: FeatureSet,
    offset: int,
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cumulative_nodes = pc.binary_length(batch["value"]).to_numpy().cumsum() // 8
        chunk_starts = np.flatnonzero(
            np.diff(cumulative_nodes // _NODES_PER_BATCH, prepend=-1)
        )
        for rows in (
            batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)])
        ):
            models = list(map(trees_of, rows.select(Trees._fields).to_pylist()))
            histories = [
                np.array(values, float) for values in rows["recent"].to_pylist()
            ]
            horizon = pc.max(rows["_horizon"]).as_py()
            paths = forecast_recursive_batch(
                models, features, offset, histories, horizon
            )
            yield rows.select(kept).append_column("_path", pa.array(paths.tolist()))


def forecast_recursive(
    trees: Trees, features: FeatureSet, offset: int, history: np.ndarray, horizon: int
) -> np.ndarray:
    """Recursively forecast ``horizon`` days after ``history``, which is ordered newest first."""
    return forecast_recursive_batch([trees], features, offset, [history], horizon)[0]


def forecast_recursive_batch(
    models: Sequence[Trees],
    features: FeatureSet,
    offset: int,
    histories: Sequence[np.ndarray],
    horizon: int,
) -> np.ndarray:
    """Compute ``forecast_recursive`` for each model, vectorizing each step across all models."""
    # Buffer layout, newest first: forecast slots, observed values, NaN padding for short histories.
    lookback = features.depth + offset
    ensembles = Ensembles(models)
    paths = np.full((len(models), horizon + lookback), np.nan)
    for path, history in zip(paths, histories):
        path[horizon : horizon + len(history)] = history[:lookback]
    for i in reversed(range(horizon)):
        feature_matrix = _next_features(paths[:, i + 1 + offset :], features)
        paths[:, i] = ensembles.predict(_fill_nan_with_zero(feature_matrix))
    return paths[:, horizon - 1 :: -1]


def _next_features(history: np.ndarray, features: FeatureSet) -> np.ndarray:
    """Compute features from ``history`` (newest first), including this task's earlier forecasts."""
    return np.column_stack(
        [
            *(history[:, k - 1] for k in features.lags),
            *(history[:, :m].sum(axis=1) / m for m in features.means),
            *(
                (history[:, :m] - history[:, :1]).std(axis=1, ddof=1)
                for m in features.deviations
            ),
        ]
    )
