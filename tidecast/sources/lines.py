"""Read text files into a DataFrame of ``file_path``, ``line_no`` and ``line_text``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substr,
    url_decode,
)

from tidecast.session import materialize
from tidecast.sources.file_system import FileSystem
from tidecast.sources.listing import may_be_skipped_by_reader, list_files, read_splits

_READER_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_SCHEME_AND_HOST = r"\A[^:/]++:(?://[^/]*+)?+"


class CsvFolder:
    """Reader for ``*.csv`` files under ``path``, limited to ``prefixes`` (e.g. ``data/``) if set."""

    def __init__(
        self, spark: SparkSession, path: str, prefixes: Sequence[str] = ("",)
    ) -> None:
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        if not self._files.exists(path):
            raise FileNotFoundError(f"there is no folder {path}")
        self._uri = self._files.uri(path)
        # Drop nested prefixes so that each file is listed only once.
        self._outermost = sorted(
            {min(filter(prefix.startswith, prefixes)) for prefix in prefixes}
        )

    def read_lines(self) -> DataFrame:
        """Read all files, including hidden ones. Empty files get a blank placeholder line 0."""
        paths = [f"{self._path}/{prefix}" for prefix in self._existing()]
        scan_df = _with_file_metadata(
            self._spark.read.options(**_READER_OPTIONS).text(paths)
        )
        return self.scanned_lines(scan_df).unionByName(
            self.lines_of(self.passed_over())
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream new files visible to Spark. Pass each micro-batch to ``scanned_lines``."""
        reader = self._spark.readStream.options(**_READER_OPTIONS)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return _with_file_metadata(reader.text(self._path))

    def scanned_lines(self, scan_df: DataFrame) -> DataFrame:
        """Add line numbers to a text scan, excluding the files covered by ``passed_over``."""
        prefix = self._files.absolute(self._path).rstrip("/") + "/"
        encoded_path = regexp_replace("_file", _SCHEME_AND_HOST, "")
        decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
        relative_path = substr(decoded_path, lit(len(prefix) + 1))
        splits_df = (
            scan_df.groupBy("_file", "_split", "_size")
            .count()
            .withColumn("file_path", relative_path)
        )
        return _add_line_numbers(
            scan_df,
            splits_df.filter(~may_be_skipped_by_reader(col("file_path"), col("_size"))),
        )

    def passed_over(self) -> DataFrame:
        """List the ``file_path`` and ``size`` of files that batch or streaming readers may skip."""
        files_df = list_files(self._spark, self._uri, self._existing())
        return materialize(
            files_df.filter(may_be_skipped_by_reader(col("file_path"), col("size")))
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Read the files in ``files_df``, adding a blank placeholder line 0 to each."""
        placeholders_df = files_df.select(
            "file_path", lit(0).alias("line_no"), lit("").alias("line_text")
        )
        if files_df.filter(col("size") > 0).isEmpty():
            return placeholders_df
        scan_df = read_splits(files_df, self._uri).withColumnRenamed(
            "file_path", "_file"
        )
        splits_df = (
            scan_df.groupBy("_file", "_split")
            .count()
            .withColumn("file_path", col("_file"))
        )
        return _add_line_numbers(scan_df, splits_df).unionByName(placeholders_df)

    def _existing(self) -> list[str]:
        return [
            prefix
            for prefix in self._outermost
            if self._files.exists(f"{self._path}/{prefix}")
        ]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        col("_metadata.file_size").alias("_size"),
        col("value").alias("line_text"),
    )


def _add_line_numbers(scan_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Assign line numbers within each file, using the per-split line counts in ``splits_df``.

    The line number is the row number within the split plus the cumulative count of preceding
    splits, which avoids shuffling a whole file into a single task.
    """
    split_keys = ["_file", "_split"]
    file_window = Window.partitionBy("_file").orderBy("_split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset")
    split_row_no = row_number().over(
        Window.partitionBy(*split_keys).orderBy("_read_order")
    )
    return (
        scan_df.withColumn("_read_order", monotonically_increasing_id())
        .withColumn("_in_split", split_row_no)
        .join(splits_df.select(*split_keys, "file_path", offset), split_keys)
        .select(
            "file_path",
            (col("_offset") + col("_in_split")).alias("line_no"),
            "line_text",
        )
    )
