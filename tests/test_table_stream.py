"""Tests that a stream limits the share of time spent reconciling data its source cannot detect."""

import pytest

from tidecast.sources.stored_table import StoredTable
from tidecast.streaming import table_stream

N_BATCHES = 6
BATCH_SECONDS = 60


@pytest.mark.parametrize(
    ("walk_seconds", "expected"), [(1, [1, 2, 3, 4, 5, 6]), (25, [1, 5])]
)
def test_slow_reconciliation_runs_less_often(
    spark, tmp_path, monkeypatch, walk_seconds, expected
):
    input_dir = tmp_path / "inbox"
    batches = []
    reconciliations = []
    input_dir.mkdir()
    for i in range(N_BATCHES):
        (input_dir / f"{i}.txt").write_text("line\n")

    def fake_monotonic():
        return len(batches) * BATCH_SECONDS + len(reconciliations) * walk_seconds

    monkeypatch.setattr(table_stream, "monotonic", fake_monotonic)
    query = table_stream.TableStream(
        spark.readStream.option("maxFilesPerTrigger", 1).text(str(input_dir)),
        StoredTable(spark, str(tmp_path / "table"), ["value"]),
        apply=lambda batch_df, label: batches.append(label),
        reconcile=lambda: reconciliations.append(len(batches)),
    ).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(batches) == N_BATCHES
    assert reconciliations == expected
