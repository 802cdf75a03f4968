"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="shelfsense-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfsense-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="shelfsense-case-")
