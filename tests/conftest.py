"""Shared fixtures: a local Spark session, the test-data folder and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from larder.session import RECOMMENDED_CONF

TABLES = ["products", "suppliers", "locations", "vehicles", "weather", "promotions",
          "inventory", "transactions", "deliveries", "routes", "messages", "app_logs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("larder-tests")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="larder-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="larder-test-")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(got, expected, tol=1e-6):
    """Compare two row lists as multisets, with a float tolerance."""
    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    g, e = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for x, y in zip(g, e):
        assert len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y)), (x, y)
