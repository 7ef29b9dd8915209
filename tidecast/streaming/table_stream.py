"""Exactly-once streaming writes to a stored table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from time import monotonic

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidecast.sources.stored_table import StoredTable

# Session config for the RocksDB state store, which lets streaming state exceed available memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
# Reconciliation may list a whole directory tree, so cap it at this fraction of a stream's runtime.
MAX_RECONCILE_FRACTION = 0.1


@dataclass(frozen=True)
class TableStream:
    """A stream of ``changes`` and the function that applies each micro-batch to a ``table``.

    The checkpoint is stored in the table's directory. On restart, Spark replays the last batch;
    ``apply`` labels each write with the batch ID, so a committed batch is not applied twice.
    ``reconcile`` backfills data that the streaming source skips. It runs once after catching up,
    or otherwise between batches, throttled by ``MAX_RECONCILE_FRACTION``.
    """

    changes: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    reconcile: Callable[[], None] = lambda: None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        next_reconcile_time = monotonic()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal next_reconcile_time
            label = f"batch{batch_id}"
            if self.table.has(label):
                # Already committed, but the batch must still be evaluated to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                self.apply(batch_df, label)
            if (
                not trigger.get("availableNow")
                and (start_time := monotonic()) >= next_reconcile_time
            ):
                self.reconcile()
                next_reconcile_time = (
                    start_time + (monotonic() - start_time) / MAX_RECONCILE_FRACTION
                )

        writer = (
            self.changes.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}/_progress")
            .foreachBatch(process_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the stream, and return the table."""
        self.start(availableNow=True).awaitTermination()
        if not self.table.exists():
            self.apply(
                self.table.spark.createDataFrame([], self.changes.schema), "empty"
            )
        self.reconcile()
        return self.table.read()
