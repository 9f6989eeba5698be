"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from claimlake.feeds import FEEDS, Tables
from claimlake.operators.skew import HOT_KEY_THRESHOLD_SETTING
from claimlake.runtime import build_session
from claimlake.sources.tables import read_table, read_tables
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")

# Simulate skew on small inputs: lower the hot-key threshold and disable AQE partition coalescing.
SPLIT_HOT_KEYS_CONF = {
    HOT_KEY_THRESHOLD_SETTING: 5,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def split_hot_keys(configure: Callable[[str, object], None]) -> None:
    """Force all hot-key code paths for one test."""
    for key, value in SPLIT_HOT_KEYS_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables (about 1,000 patients)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with many data quality issues and return their directory."""
    return made_up.write_data_folder(tmp_path_factory.mktemp("dirty"))


@pytest.fixture(scope="session")
def dirty(spark: SparkSession, dirty_dir: str) -> Tables:
    """Load the five synthetic bronze tables."""
    return read_tables(spark, dirty_dir, FEEDS)


@pytest.fixture(scope="session")
def landing_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic landing files to a directory that tests must treat as read-only."""
    return made_up.write_landing_files(
        tmp_path_factory.mktemp("delivery"), made_up.landing_files()
    )


@pytest.fixture(scope="session")
def arrivals(spark: SparkSession, dirty_dir: str) -> DataFrame:
    """Load the path and arrival time of each synthetic landing file."""
    return read_table(spark, dirty_dir, "landing_files").select(
        "file_path", "landed_at"
    )
