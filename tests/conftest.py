"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gapline.session import build_session, setting
from gapline.sources.store import Store
from gapline.sources.tables import ParquetFolder
from tests.markets import generate_dirty_market_data
from tests.support import make_folder


@pytest.fixture(scope="session")
def spark():
    """A Spark session in a time zone with daylight saving time. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(spark) -> ParquetFolder:
    """A market dataset with about a hundred symbols."""
    return ParquetFolder(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def large_sample(spark) -> ParquetFolder:
    """A market dataset with enough events to evaluate model quality."""
    return ParquetFolder(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"))


@pytest.fixture(scope="session")
def rough(spark, tmp_path_factory) -> ParquetFolder:
    """A small market dataset with many data quality issues."""
    return make_folder(
        spark, tmp_path_factory.mktemp("rough"), generate_dirty_market_data()
    )


@pytest.fixture
def folder(spark, tmp_path_factory):
    """A factory that builds a data folder from records keyed by table name."""
    return lambda **tables: make_folder(spark, tmp_path_factory.mktemp("data"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that Spark plans joins as it would for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
