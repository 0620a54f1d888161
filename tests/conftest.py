"""Shared fixtures: a local session and the stored test tables.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
folders and the ``odd`` folder of tables with nulls, repeats and dirty values.
"""

from __future__ import annotations

import os
import sys
import tempfile

import time

import pytest

# Spark returns timestamps as naive datetimes in the process time zone; the
# references in these tests work in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    from uvlake.session import build_session
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="uvlake-t-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture()
def scratch(spark) -> str:
    from uvlake.session import fresh_folder
    return fresh_folder(spark, "test")
