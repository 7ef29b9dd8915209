"""Helpers for building small test inputs and collecting results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidecast.sources.tables import SCHEMAS

KEY = ["series_id"]
START = date(2021, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``START``."""
    return START + timedelta(days=int(offset))


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def series(spark: SparkSession, **values: Iterable[float | None]) -> DataFrame:
    """Create a DataFrame of daily series that all begin on ``START``."""
    rows = [
        (name, day(offset), None if y is None else float(y))
        for name, ys in values.items()
        for offset, y in enumerate(ys)
    ]
    return create_df(spark, "daily_series", rows)


def make_bar(
    bar_id: int,
    symbol: str,
    bar_date: date | None,
    close: float | None,
    feed: str = "primary",
):
    """Build a row for the ``price_bars`` table."""
    return (
        bar_id,
        feed,
        symbol,
        bar_date,
        close,
        close,
        close,
        close,
        close,
        100,
        bar_date or START,
    )


def bars(spark: SparkSession, **closes: Iterable[float]) -> DataFrame:
    """Create primary-feed price bars for consecutive calendar days from ``START``."""
    points = [
        (symbol, day(i), float(y))
        for symbol, ys in closes.items()
        for i, y in enumerate(ys)
    ]
    return create_df(
        spark,
        "price_bars",
        [make_bar(bar_id, *point) for bar_id, point in enumerate(points)],
    )


def make_csv_line_rows(
    files: Mapping[str, Sequence[str]],
) -> list[tuple[str, int, str]]:
    """Build ``(path, line number, text)`` rows for the CSV lines table."""
    return [
        (path, line_no, text)
        for path, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def weekly(
    n_days: int, seed: int = 0, level: float = 100.0, noise: float = 0.3
) -> np.ndarray:
    """Generate a series with known weekly seasonality and Gaussian noise."""
    pattern = np.array([0.0, 4.0, 9.0, 3.0, -2.0, -8.0, -6.0])
    jitter = np.random.default_rng(seed).normal(0, noise, n_days)
    return level + pattern[np.arange(n_days) % 7] + jitter


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = df.select(*(columns or df.columns)).toArrow().to_pylist()
    rows = [tuple(record.values()) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_with_partition_counts(df: DataFrame) -> tuple[list[tuple], list[int]]:
    """Return a query's sorted rows and the number of partitions read by each Parquet scan."""
    rows = df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            counts.append(node.metrics().apply("numPartitions").value())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return sorted(map(tuple, rows)), counts


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> dict[str, Future]:
    """Run small Spark queries concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(task) for name, task in tasks.items()}
