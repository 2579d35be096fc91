"""Shared fixtures: one local Spark session and the sample table folders.

The folder holding the sample scale factors comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tiffin.session import build_session

# Python workers import the library from the same place as the tests.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")]).rstrip(os.pathsep)

TABLES = ("customers", "restaurants", "delivery_partners", "food_orders", "deliveries", "delivery_times",
          "event_calendar", "rainy_days")


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no sample tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="tiffin-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-ckpt-"))
    yield s


@pytest.fixture
def scratch():
    """A new folder for files a test writes."""
    return tempfile.mkdtemp(prefix="tiffin-test-")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
