"""Shared fixtures: one local Spark session, the test-table folders, and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["outpatient_claims", "inpatient_claims", "beneficiaries", "provider_labels", "fraud_model_nodes"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="claimsift-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("claimsift-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{shared}/shared")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows, cols):
    return sorted((tuple(_norm(r[c]) for c in cols) for r in rows), key=repr)


def assert_matches_sql(df, con, sql: str, ignore_null_key: str | None = None):
    """The DataFrame equals the SQL result as a multiset over the SQL's columns.

    ``ignore_null_key`` drops rows whose named column is NULL on both sides:
    where several lines share a NULL claim id, which one survives is open.
    """
    rel = con.sql(sql)
    cols = rel.columns
    expected = [dict(zip(cols, r)) for r in rel.fetchall()]
    actual = [r.asDict() for r in df.collect()]
    if ignore_null_key:
        expected = [r for r in expected if r[ignore_null_key] is not None]
        actual = [r for r in actual if r[ignore_null_key] is not None]
    assert as_multiset(actual, cols) == as_multiset(expected, cols)
