"""Shared fixtures. The local Spark session uses a time zone with DST to verify that it does not affect results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationqc.operators.grid import BLOCK_ROWS_SETTING
from stationqc.operators.joins import BROADCAST_ROWS_SETTING
from stationqc.session import session_builder
from stationqc.sources.scratch import SHARED_FOLDER_SETTING
from tests.odd_network import write_edge_case_network

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("stationqc tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Denver")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark: SparkSession) -> SparkSession:
    """Return a session that disables broadcast joins and treats every block as oversized."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set(BLOCK_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def _data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample dataset: 26 stations with a few weeks of readings each."""
    return _data_dir("sf0.01")


@pytest.fixture(scope="session")
def seasons_dir() -> str:
    """Return the path to a larger sample dataset, long enough to cover snow accumulation and melt."""
    return _data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small station dataset of edge cases and return its path."""
    folder = tmp_path_factory.mktemp("odd-network")
    write_edge_case_network(folder)
    return str(folder)
