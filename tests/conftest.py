"""Shared fixtures: one local Spark session, the table folders and a DuckDB
comparison helper.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = ("envelopes", "sensors", "feeds", "samples")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[8]")
        .appName("millstream-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Checkpoints and stored tables go to the configured shared folder; only
    # when none is configured (a bare local run) does the test pick one.
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """The smallest generated scale."""
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return f"{data_root()}/odd"


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    return v


def _sort_key(row):
    """Order rows by their values, doubles coarsened so near-equal ones sort alike."""
    return tuple(
        (0, "") if v is None else (1, float(f"{v:.6g}")) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(df: DataFrame, sql: str, tables: str) -> int:
    """Assert ``df`` holds the rows DuckDB's ``sql`` gives (doubles to 1e-9); return the count."""
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in duck(tables).execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(want), f"Spark gave {len(got)} rows, DuckDB {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"Spark row {g} != DuckDB row {w}"
    return len(got)
