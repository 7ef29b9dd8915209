"""A Parquet table that supports upserts and deletes, for incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from tidecast.operators.skew import salted_join
from tidecast.operators.upserts import get_latest_per_key
from tidecast.sources.files import build_partitioned_writer
from tidecast.sources.versions import Version, VersionedFolder

COMPACTION_THRESHOLD = 16

_SNAPSHOT, _CHANGE = "snapshot", "change."


class StoredTable:
    """A merge-on-read table with primary key ``keys``, stored as a snapshot plus deltas.

    Each commit writes only its own rows, so its cost scales with batch size, not table size. Reads
    deduplicate by key, keeping the highest ``latest_by`` and breaking ties by the latest write.
    Every ``compact_after`` commits, the table is compacted if the deltas total at least half the
    snapshot size. This avoids rewriting a large table for a few small changes.

    Commits are atomic. Each has a ``label`` identifying its batch or load, so a rerun can stay
    idempotent by checking ``has`` before writing.

    Each version is stored as Parquet, partitioned by a hash bucket of ``bucket_by`` (default: the
    first key), which enables partition pruning when reading specific key groups. ``n_buckets``
    (default: one per core) is fixed by the first commit. ``bucket_by`` may also be an integer
    expression over the keys, such as a month, in which case each value is its own bucket.

    Set ``large_groups`` to use a salted join if the groups being read or replaced may be skewed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        bucket_by: Sequence[str] | Column = (),
        n_buckets: int | None = None,
        latest_by: Sequence[str] = (),
        large_groups: bool = False,
        compact_after: int = COMPACTION_THRESHOLD,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._folder = VersionedFolder(spark, path)
        self._latest_by = list(latest_by)
        self._large_groups = large_groups
        self._compact_after = compact_after
        self._layouts = VersionedFolder(spark, f"{self.path}/layout")
        self._bucket_by = bucket_by
        self._n_buckets_if_new = n_buckets or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._folder.exists()

    def has(self, label: str) -> bool:
        """Return whether a delta with this label has been committed."""
        matching_versions = (
            v for v in self._folder.started() if v.label == _CHANGE + label
        )
        return any(map(self._folder.is_finished, matching_versions))

    def read(
        self, groups_df: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the current table state. Later commits do not affect the returned DataFrame.

        ``groups_df`` selects the key groups to read, with one row per group. It holds a subset of
        the key columns, which must include all of ``bucket_by``, and is evaluated twice.
        ``where`` is an additional predicate on the keys and the other columns of ``groups_df``.
        Both filters are applied before deduplication to minimize the shuffle.
        """
        versions = self._live_versions()
        df = self._scan(versions, groups_df)
        columns = df.columns
        if groups_df is not None:
            join_keys = [name for name in groups_df.columns if name in self.keys]
            if self._large_groups:
                df = salted_join(df, groups_df, join_keys, salt_by=self.keys)
            else:
                df = df.join(groups_df, join_keys)
        if where is not None:
            df = df.filter(where)
        if len(versions) > 1:
            df = get_latest_per_key(df, self.keys, [*self._latest_by, "_version"])
        return df.filter(~col("_deleted")).select(*columns).drop("_version", "_deleted")

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        self._change(df.withColumn("_deleted", lit(False)), label)

    def replace(self, groups_df: DataFrame, df: DataFrame, label: str) -> None:
        """Overwrite the groups in ``groups_df`` with ``df``, deleting rows missing from ``df``."""
        if self._latest_by:
            raise ValueError(
                "rows cannot be deleted from a table that is ordered by latest_by"
            )
        changes_df = df.withColumn("_deleted", lit(False))
        if self.exists():
            deleted_df = (
                self.read(groups_df).select(*self.keys).join(df, self.keys, "left_anti")
            )
            changes_df = changes_df.unionByName(
                deleted_df.withColumn("_deleted", lit(True)), allowMissingColumns=True
            )
        self._change(changes_df, label)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot that supersedes all earlier versions."""
        self._write(self.read().withColumn("_deleted", lit(False)), _SNAPSHOT)

    def _change(self, changes_df: DataFrame, label: str) -> None:
        self._write(changes_df, _CHANGE + label)
        *deltas, base = self._live_versions()
        is_check_due = deltas and len(deltas) % self._compact_after == 0
        if is_check_due and 2 * sum(
            map(self._folder.size, deltas)
        ) >= self._folder.size(base):
            self.compact()

    def _write(self, df: DataFrame, label: str) -> None:
        version = self._folder.next_version(label)
        versioned_df = df.withColumn("_version", lit(version.number))
        if not self._layouts.exists():
            layout = self._layouts.next_version(str(self._n_buckets_if_new))
            build_partitioned_writer(versioned_df.limit(0)).parquet(layout.path)
        bucketed_df = versioned_df.withColumn("_bucket", self._bucket())
        if isinstance(self._bucket_by, Column):
            # Range partitioning balances tasks regardless of the bucket expression's cardinality.
            writer = build_partitioned_writer(
                bucketed_df, order=["_bucket", *self.keys]
            )
        else:
            writer = build_partitioned_writer(bucketed_df.hint("rebalance", "_bucket"))
        writer.partitionBy("_bucket").parquet(version.path)

    @cached_property
    def _layout(self) -> tuple[StructType, int]:
        """The schema (from an empty Parquet file) and the bucket count (from its version label)."""
        layout = next(filter(self._layouts.is_finished, self._layouts.started()))
        return self.spark.read.parquet(layout.path).schema, int(layout.label)

    def _bucket(self) -> Column:
        if isinstance(self._bucket_by, Column):
            return zeroifnull(self._bucket_by).cast("long")
        hash_cols = [
            col(name).cast("string") for name in self._bucket_by or self.keys[:1]
        ]
        return pmod(xxhash64(*hash_cols), self._layout[1])

    def _scan(
        self, versions: Sequence[Version], groups_df: DataFrame | None
    ) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no table yet")
        reader = self.spark.read.schema(
            StructType([*self._layout[0]]).add("_bucket", "long")
        )
        # Each version is a separate root path, so partition discovery fails without this option.
        df = reader.load(
            [v.path for v in versions], "parquet", ignoreInvalidPartitionPaths=True
        )
        if groups_df is not None:
            bucket_ids = [
                bucket
                for (bucket,) in groups_df.select(self._bucket()).distinct().collect()
            ]
            df = df.filter(col("_bucket").isin(bucket_ids))
        return df.drop("_bucket")

    def _live_versions(self) -> list[Version]:
        versions = []
        for version in filter(self._folder.is_finished, self._folder.started()):
            versions.append(version)
            if version.label == _SNAPSHOT:
                break
        return versions
