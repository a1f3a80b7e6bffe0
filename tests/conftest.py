"""Shared fixtures: one local session, the table folders, a DuckDB checker."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from sluice.session import build_session

TABLES = ["reading_lines", "text_lines", "topic_records", "level_steps", "doc_snapshot",
          "doc_requests", "temperatures", "search_requests", "offset_commits"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="sluice-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> int:
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(con.execute(sql).fetchall())
    if got != want:
        only_got = [r for r in got if r not in set(want)][:5]
        only_want = [r for r in want if r not in set(got)][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only ours {only_got}; only reference {only_want}")
    return len(got)
