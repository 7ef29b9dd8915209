"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidecast.session import scratch_path
from tidecast.sources.files import (
    build_partitioned_writer,
    read_csv,
    read_json,
    write_csv,
    write_json,
)
from tidecast.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Model rows are large, so use small row groups to limit the size of Parquet reader batches.
_MODEL_FILE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def utc_stamp() -> str:
    """Return the current UTC time as a run timestamp, such as ``20251031T015622Z``."""
    return datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")


@dataclass(frozen=True)
class Output:
    """A job's output directory and the UTC timestamp (``stamp``) of the current run.

    Each output is written to ``<root>/<name>/v<number>-<stamp>``. A rerun replaces it atomically
    by committing the next version, which ``path`` then resolves to. Older versions are retained
    until deleted manually.

    Writers that return a DataFrame read it back, so downstream stages start from the stored files.
    """

    spark: SparkSession
    root: str
    stamp: str = field(default_factory=utc_stamp)

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Output:
        """Create a scratch output in the cluster's shared directory."""
        return cls(spark, scratch_path(spark, name))

    def folder(self, name: str) -> str:
        """Return the directory containing all versions of an output."""
        return f"{self.root.rstrip('/')}/{name}"

    def path(self, name: str) -> str:
        """Return the path of the current version of an output."""
        return VersionedFolder(self.spark, self.folder(name)).current_path()

    def new_path(self, name: str) -> str:
        """Return the path for this run's version of an output."""
        path = (
            VersionedFolder(self.spark, self.folder(name)).next_version(self.stamp).path
        )
        log.info("writing %s", path)
        return path

    def csv(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        """Write CSV files with headers. Partitioning and sorting evaluate ``df`` more than once."""
        write_csv(df, self.new_path(name), by, order)

    def through_csv(
        self,
        name: str,
        df: DataFrame,
        by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write CSV files with headers and read them back with the schema of ``df``."""
        self.csv(name, df, by, order)
        return read_csv(
            self.spark, self.path(name), df.schema, multi_line=True, allow_empty=True
        )

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON record per row."""
        path = self.new_path(name)
        write_json(df, path)
        return read_json(self.spark, path, df.schema)

    def table(
        self, name: str, df: DataFrame, order: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write a Parquet table, globally sorted if ``order`` is given."""
        path = self.new_path(name)
        build_partitioned_writer(df, order=order).options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def save_models(
        self, models_df: DataFrame, source: str, name: str = "models"
    ) -> DataFrame:
        """Write a table of models, adding ``source`` and ``trained_at`` (the run timestamp)."""
        output_df = models_df.withColumns(
            {"source": lit(source), "trained_at": lit(self.stamp)}
        )
        return self.table(name, output_df, **_MODEL_FILE_OPTIONS)

    def load_models(self, name: str = "models") -> DataFrame:
        """Read the latest committed version of the models table."""
        return self.spark.read.parquet(self.path(name))

    def save_ml_model(self, name: str, model: MLWritable) -> None:
        """Save an MLlib model. Restore it by passing ``path(name)`` to its class's ``load``."""
        path = self.new_path(name)
        model.save(path)
        VersionedFolder(self.spark, self.folder(name)).mark_finished(path)
