"""Shared fixtures: one local Spark session and the folder of test tables.

The tables are read from ``$TEST_DATA_DIR/<set>`` where the set is sf0.001,
sf0.01, sf0.1 or odd (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def tables_dir():
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")

    def folder(name: str = "sf0.01") -> str:
        return f"{root.rstrip('/')}/{name}"

    return folder


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("postlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
