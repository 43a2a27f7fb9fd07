"""Shared fixtures.

The tables are read from the folder named by the TEST_DATA_DIR environment variable,
which holds the sf0.001, sf0.01 and sf0.1 table folders. The session runs in a non-UTC
time zone on purpose: every calendar rule of the library is stated in UTC and must not
depend on the session zone.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding the sf0.001/sf0.01/sf0.1 tables")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]").appName("loanlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "America/New_York")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_big() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
