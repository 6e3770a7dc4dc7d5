"""Shared fixtures for Spark sessions and input data directories."""

import os
from pathlib import Path

import pytest

from matinee.operators.skew import MIN_SLICE_ROWS_SETTING
from matinee.runtime import session_builder
from matinee.sources.warehouse import Warehouse
from tests import odd_data, support


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset, neither of which should affect results."""
    session = (
        session_builder("matinee-tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def slicing_spark(spark):
    """Create a session with a skew threshold low enough that a few rows make a hot key."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "3")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    return support.write_tables(tmp_path_factory.mktemp("odd"), odd_data.tables())


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")
