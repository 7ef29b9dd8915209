"""A catalogue of the CSV files that arrive in a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.triage import catalogue
from tidecast.session import materialize
from tidecast.sources.datasets import DATA_ROOTS, FILE_KEYS, Datasets, get_root_prefixes
from tidecast.sources.lines import CsvFolder
from tidecast.sources.stored_table import StoredTable
from tidecast.streaming.table_stream import TableStream


def watch_folder(
    spark: SparkSession,
    folder: str,
    path: str,
    *,
    roots: Sequence[str] = DATA_ROOTS,
    files_per_batch: int | None = None,
) -> TableStream:
    """Add each new file to a catalogue with its ``name``, ``status``, ``type`` and ``n_rows``.

    Files must appear atomically, e.g. via a rename. Spark's file source skips empty files and names
    starting with ``_`` or ``.``. These are backfilled from a directory listing once the stream has
    caught up, and between batches at an interval proportional to the listing time.
    """
    table = StoredTable(spark, path, FILE_KEYS)
    source = CsvFolder(spark, folder, get_root_prefixes(roots))

    def upsert_catalogue(lines_df: DataFrame, label: str) -> None:
        table.upsert(catalogue(Datasets(materialize(lines_df), roots)), label)

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        upsert_catalogue(source.scanned_lines(batch_df), label)

    def backfill_skipped_files() -> None:
        skipped_df = source.passed_over()
        if not skipped_df.isEmpty():
            new_files_df = materialize(
                skipped_df.join(
                    table.read(skipped_df.select(*FILE_KEYS)), FILE_KEYS, "left_anti"
                )
            )
            if not new_files_df.isEmpty():
                upsert_catalogue(source.lines_of(new_files_df), "listing")

    return TableStream(
        source.stream(files_per_batch),
        table,
        apply_batch,
        reconcile=backfill_skipped_files,
    )
