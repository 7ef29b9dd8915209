"""Tests for file I/O, versioned outputs and upsert tables."""

import time
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, xxhash64

from tests.builders import (
    make_csv_line_rows,
    create_df,
    collect_with_partition_counts,
    collect_sorted_rows,
)
from tidecast import session
from tidecast.functions.text import (
    safe_folder_name,
    safe_folder_name_from_text,
    key_to_string,
)
from tidecast.operators.prices import DEFAULT_DATE_RANGE, load_prices
from tidecast.sources import files
from tidecast.sources.datasets import Datasets
from tidecast.sources.lines import CsvFolder
from tidecast.sources.listing import list_files, read_splits
from tidecast.sources.outputs import Output
from tidecast.sources.stored_table import StoredTable
from tidecast.sources.tables import read_table

KEY_VALUE_SCHEMA = "k string, v int"


def with_task_failure(df):
    """Return ``df`` with a column that makes its tasks fail, simulating an interrupted job."""
    return df.repartition(2).withColumn("v", raise_error("stopped").cast("int"))


def test_csv_round_trip_preserves_strings_and_precision(spark, output):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#x",
        "é",
        "k",
    ]
    rows = [(text, 1 / (3 + i)) for i, text in enumerate(texts)]
    df = create_df(spark, "k string, x double", rows)
    assert collect_sorted_rows(
        output.through_csv("table", df, ["k"])
    ) == collect_sorted_rows(df)


def test_read_csv_optionally_infers_types_and_rejects_empty_input(spark, tmp_path):
    (tmp_path / "full.csv").write_text("Date,Close\n2024-01-02,1.5\n")
    (tmp_path / "empty.csv").write_text("Date,Close\n")
    path = str(tmp_path / "full.csv")
    assert dict(files.read_csv(spark, path).dtypes) == {
        "Date": "string",
        "Close": "string",
    }
    inferred_df = files.read_csv(spark, path, infer_types=True)
    assert dict(inferred_df.dtypes) == {"Date": "date", "Close": "double"}
    with pytest.raises(ValueError, match="no rows"):
        files.read_csv(spark, str(tmp_path / "empty.csv"))


def test_read_csv_rejects_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Open,Close\n2024-01-02,1,2\n")
    (tmp_path / "b.csv").write_text("Date,Close,Open\n2024-01-02,2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("n_keys", [3, 1001])
def test_write_csv_creates_one_partition_per_key_at_any_cardinality(
    spark, tmp_path, n_keys
):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(f"k{i}", i) for i in range(n_keys)])
    files.write_csv(df, f"{tmp_path}/t", ["k"], ["v"])
    assert len(list(tmp_path.glob("t/by_k=*"))) == n_keys
    assert collect_sorted_rows(
        files.read_csv(spark, f"{tmp_path}/t/by_k=k2", KEY_VALUE_SCHEMA)
    ) == [("k2", 2)]


def test_rerun_overwrites_output_only_on_success(spark, output):
    output.csv("result", create_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    output.csv("result", create_df(spark, KEY_VALUE_SCHEMA, [("new", 2)]))
    with pytest.raises(Exception, match="stopped"):
        output.csv(
            "result",
            with_task_failure(create_df(spark, KEY_VALUE_SCHEMA, [("broken", 3)])),
        )
    assert collect_sorted_rows(
        files.read_csv(spark, output.path("result"), KEY_VALUE_SCHEMA)
    ) == [("new", 2)]
    assert output.stamp in output.path("result")


def test_new_run_preserves_models_from_earlier_runs(spark, output):
    earlier_models_df = output.save_models(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first source"
    )
    later_output = Output(spark, output.root, "20260101T000000Z")
    later_output.save_models(
        create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), "second source"
    )
    assert collect_sorted_rows(later_output.load_models()) == [
        ("a", 2, "second source", later_output.stamp)
    ]
    assert collect_sorted_rows(earlier_models_df) == [
        ("a", 1, "first source", output.stamp)
    ]


def test_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    def make_df(*rows):
        return create_df(spark, "g string, k int, v int", rows)

    table = StoredTable(spark, str(tmp_path), ["g", "k"], compact_after=2)
    table.upsert(make_df(("a", 1, 1), ("a", 2, 2), ("b", 1, 3)), "load 1/2")
    snapshot_df = table.read()
    table.upsert(make_df(("b", 1, None)), "second")
    table.replace(create_df(spark, "g string", [("a",)]), make_df(("a", 3, 4)), "third")
    table.upsert(make_df(("a", 1, 5)), "fourth")

    reopened = StoredTable(spark, str(tmp_path), ["g", "k"])
    assert collect_sorted_rows(reopened.read()) == [
        ("a", 1, 5),
        ("a", 3, 4),
        ("b", 1, None),
    ]
    assert len({Path(file).parents[1] for file in reopened.read().inputFiles()}) == 2
    assert reopened.has("load 1/2") and not reopened.has("load 2/2")
    assert collect_sorted_rows(snapshot_df) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 3)]


def test_single_group_read_scans_only_its_bucket(spark, tmp_path):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(f"k{i}", i) for i in range(100)])
    StoredTable(spark, str(tmp_path), ["k"], n_buckets=8).upsert(df, "first")
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.upsert(df.withColumn("v", -col("v")), "second")

    # Each of the two versions has one partition per bucket.
    assert collect_with_partition_counts(
        table.read(create_df(spark, "k string", [("k7",)]))
    ) == ([("k7", -7)], [2])
    assert collect_with_partition_counts(table.read())[1] == [16]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    updates_df = create_df(spark, KEY_VALUE_SCHEMA, [("a", 2)])
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_task_failure(updates_df), "second")
    assert collect_sorted_rows(table.read()) == [("a", 1)] and not table.has("second")
    table.upsert(updates_df, "second")
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    contents = {
        "a b/é+%.csv": ["x", "", "y"],
        "long.csv": [f"line {n}" for n in range(500)],
    }
    folder = tmp_path / "in box"
    for name, lines in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\r\n".join(lines))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = (
        CsvFolder(small_split_session, str(folder)).read_lines().filter("line_no > 0")
    )
    assert collect_sorted_rows(lines) == make_csv_line_rows(contents)


def test_scan_deduplicates_overlapping_roots_and_includes_zero_byte_files(
    spark, tmp_path
):
    contents = {
        "data/raw/x/a.csv": "h\n1\n",
        "data/zero.csv": "",
        "data/a.txt": "h",
        "b.csv": "h",
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert collect_sorted_rows(Datasets.in_folder(spark, str(tmp_path)).scan()) == [
        ("data/raw/x/a.csv", "a", "ok", ["h"], 1),
        ("data/zero.csv", "zero", "unreadable", None, None),
    ]


def test_scan_includes_hidden_files(spark, tmp_path):
    names = [
        "data/.c.csv",
        "data/_b.csv",
        "data/_old/d.csv",
        "data/_x=1/deep/er/é f.csv",
    ]
    for name in names:
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text("\ufeffh\n1\n2\n")
    scanned_df = Datasets.in_folder(spark, f"{tmp_path}/in box").scan()
    assert collect_sorted_rows(scanned_df, "file_path", "header", "n_rows") == [
        (name, ["h"], 2) for name in names
    ]


@pytest.mark.parametrize("split_bytes", [1, 5])
def test_read_splits_returns_each_line_exactly_once(spark, tmp_path, split_bytes):
    (tmp_path / "_a.csv").write_bytes(
        "\ufeffone\r\n\r\ntwö\rthree is long\n\nend".encode()
    )
    files_df = list_files(spark, tmp_path.as_uri(), [""])
    lines = (
        read_splits(files_df, tmp_path.as_uri(), split_bytes)
        .toArrow()
        .sort_by("_split")
    )
    assert lines["line_text"].to_pylist() == [
        "one",
        "",
        "twö",
        "three is long",
        "",
        "end",
    ]


def test_price_filters_are_pushed_down(spark, odd_dir, capsys):
    bars_df = read_table(spark, odd_dir, "price_bars")
    load_prices(bars_df, ["A", "B"], DEFAULT_DATE_RANGE).select("close_price").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    for pushed_filter in ("EqualTo(feed,primary)", "In(symbol", "LessThan(trade_date"):
        assert pushed_filter in plan
    assert "volume" not in plan


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert session.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_rejects_cluster_without_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.ensure_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_on_mounted_file_system_matches_spark_output_without_sidecar_files(
    spark, tmp_path
):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "#x",
        "é",
        "k/..",
    ]
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 2, 3, 4, 5, 6), None]
    typed_values = [
        (i, ts, ts and ts.date(), ts and 1e-9) for i, ts in enumerate(timestamps)
    ]
    rows = [(text, *values, text) for text in texts for values in typed_values]
    df = create_df(
        spark, "k string, n int, ts timestamp_ntz, ds date, x double, z string", rows
    )
    files.write_csv(df, f"{tmp_path}/new dir", ["k"], ["n"])
    options = files._CSV_OPTIONS | files._TIME_FORMATS
    files.build_partitioned_writer(df, ["k"], ["n"]).options(**options).csv(
        f"{tmp_path}/spark"
    )

    def read_partition_bytes(dir_name):
        contents = {}
        for path in sorted(tmp_path.glob(f"{dir_name}/*/*.csv")):
            header, body = path.read_bytes().split(b"\n", 1)
            contents[path.parent.name, header] = (
                contents.get((path.parent.name, header), b"") + body
            )
        return contents

    assert read_partition_bytes("new dir") == read_partition_bytes("spark") != {}
    assert {path.suffix for path in tmp_path.glob("new dir/*/*")} == {".csv"}


def test_materialize_cleans_up_upstream_shuffle_files(spark):
    block_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    counts_df = spark.range(90).groupBy(col("id") % 3).count()
    materialized_df = session.materialize(counts_df)
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert (
        collect_sorted_rows(materialized_df)
        == collect_sorted_rows(counts_df)
        == [(0, 30), (1, 30), (2, 30)]
    )


def test_python_folder_names_match_spark_expression(spark):
    keys = ["", None, "plain-1.csv", "a/b c", "é🌊", "x" * 80, "x" * 81, "two\nlines\n"]
    df = create_df(spark, "k string", zip(keys))
    rows = df.select(
        key_to_string("k"), xxhash64(key_to_string("k")), safe_folder_name("k")
    ).collect()
    assert [
        safe_folder_name_from_text(text, key_hash) for text, key_hash, _ in rows
    ] == [row[2] for row in rows]
