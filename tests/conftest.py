"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_tables_with_edge_cases
from tidecast.session import build_session
from tidecast.sources.outputs import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Local Spark session in a time zone with DST; results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory containing the smallest sample tables, each with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_tables_with_edge_cases(data_root / "sf0.001", data_dir)
    return str(data_dir)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> Output:
    """Job output in a fresh directory with a fixed run timestamp."""
    return Output(spark, str(tmp_path / "output"), "20250102T030405Z")
