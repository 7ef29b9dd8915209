"""Intermediate tables on the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tidecast.session import releasing_shuffles, scratch_path
from tidecast.sources.file_system import FileSystem

MAX_BROADCAST_BYTES = 32 << 20


class ScratchSpace:
    """Temporary tables for one operator call, deleted when the ``with`` block exits.

    Parquet is several times smaller than a checkpoint, and lets later steps prune columns.
    Operators also materialize an aggregate before joining it back to its input: Spark applies its
    skew join optimization only if both sides come directly from a shuffle.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark, self._name = spark, name
        self._folder = scratch_path(spark, name)
        self._files = FileSystem(spark, self._folder)
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self._files.delete(self._folder)

    def store(self, df: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize ``df`` for this block, then delete any ``superseded`` tables stored here."""
        path = f"{self._folder}/table-{next(self._numbers)}"
        stored_df = self._write(df, path)
        self._paths[stored_df] = path
        for table in self._paths.keys() & superseded:
            self._files.delete(self._paths.pop(table))
        return stored_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that is retained until the application exits."""
        path = scratch_path(self._spark, f"{self._name}-result")
        stored_df = self._write(df, path)
        self._files.delete_on_exit(path)
        return stored_df

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with releasing_shuffles(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


@contextmanager
def on_local_disks(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` on executor disks for all queries in the block whose plans include it.

    This is much cheaper than encoding Parquet, and Spark recomputes a lost executor's partitions.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        df.unpersist(blocking=True)


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; larger inputs are shuffled."""
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df
