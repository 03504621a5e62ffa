"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyloom import Store
from keyloom.runtime import setting
from tests import awkward_tables
from tests.support import INPUT_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession with a non-UTC time zone to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with nulls, ties, extreme values and malformed lines."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_TABLES, [])
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    """Return an empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing of shuffle partitions to simulate a large dataset."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
