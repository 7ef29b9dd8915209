"""Spark session configuration and helpers for checkpointing and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = Lock()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming and iterative jobs reuse more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("tidecast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if needed.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back to
    a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tidecast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{ensure_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make queries created in this context delete shuffle files on completion instead of on GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss.

    Upstream shuffle files are no longer needed and are deleted immediately.
    """
    ensure_shared_folder(df.sparkSession)
    with _SETTINGS_LOCK, releasing_shuffles(df.sparkSession):
        df_with_cleanup = df.select("*")
    return df_with_cleanup.checkpoint()


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(_get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, *partition_cols: str | Column) -> DataFrame:
    """Hash-partition ``df`` into a fixed number of partitions, at least two per core.

    AQE coalesces partitions by size, which limits the parallelism of compute-heavy stages with
    small inputs, such as a model fit or a large ``explode``. The count must differ from the shuffle
    partition count, or Spark would reuse an earlier shuffle on the same keys and might coalesce it.
    """
    spark = df.sparkSession
    n_tasks = max(
        _get_shuffle_partitions(spark) + 1, 2 * spark.sparkContext.defaultParallelism
    )
    return df.repartition(n_tasks, *partition_cols)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps in a thread pool to improve cluster utilization."""
    ensure_shared_folder(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
