"""A corrected yearly table maintained from a stream of edits that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidecast.operators.year_edits import apply_edits, upsert_years
from tidecast.operators.yoy import add_yoy_change
from tidecast.session import materialize
from tidecast.sources.stored_table import StoredTable
from tidecast.streaming.table_stream import TableStream


def stream_corrected_years(
    entries_df: DataFrame, edits_df: DataFrame, keys: Sequence[str], path: str
) -> TableStream:
    """Initialize a table from the static ``entries_df`` and apply the streaming ``edits_df`` to it.

    A late edit changes the effect of all subsequent edits, so the edit log is persisted too, and
    each batch replays the full log of the affected series.
    """
    spark = edits_df.sparkSession
    year_keys = [*keys, "year"]
    entries_table = StoredTable(spark, f"{path}/entries", year_keys, bucket_by=keys)
    edit_log = StoredTable(
        spark, f"{path}/log", [*keys, "edit_id"], bucket_by=keys, large_groups=True
    )
    corrected_table = StoredTable(spark, path, year_keys, bucket_by=keys)
    if not corrected_table.exists():
        entries_table.upsert(upsert_years(entries_df, keys).drop("entry_id"), "entries")
        unedited_df = add_yoy_change(entries_table.read(), keys).withColumn(
            "manual", lit(False)
        )
        corrected_table.upsert(unedited_df, "entries")

    def apply_batch(batch_df: DataFrame, label: str) -> None:
        edit_log.upsert(batch_df, label)
        affected_keys_df = materialize(batch_df.select(*keys).distinct())
        history_df = materialize(edit_log.read(affected_keys_df))
        replayed_df = apply_edits(
            entries_table.read(affected_keys_df), history_df, keys
        )
        corrected_table.replace(affected_keys_df, materialize(replayed_df), label)

    return TableStream(edits_df, corrected_table, apply_batch)
