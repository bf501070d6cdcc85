"""Shared fixtures: a local Spark session, the test tables and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

PROJECT_TABLES = ["market_trades", "trade_csv_lines", "staged_trades", "trade_files", "instruments", "backfill_runs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one test-data size, e.g. ``sf0.001`` or ``odd``."""
    root = data_root()
    candidate = os.path.join(root, name)
    if os.path.isdir(candidate):
        return candidate
    return os.path.join(os.path.dirname(root.rstrip("/")), name)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    ckpt = tempfile.mkdtemp(prefix="tradeflow-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("tradeflow-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


def duck(sql: str, folder: str):
    """Run DuckDB SQL over the project tables of ``folder``; returns a list of row tuples."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(frame) -> list[tuple]:
    """Rows of a Spark DataFrame or pandas frame as normalized tuples."""
    if isinstance(frame, list):
        data = [tuple(r) for r in frame]
    else:
        data = [tuple(r) for r in frame.collect()]
    return [tuple(_norm(v) for v in r) for r in data]


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual, expected, key_len: int | None = None, rel: float = 1e-9, abs_: float = 1e-6):
    """Compare two results as multisets, floats with a tolerance."""
    a = sorted(rows_of(actual), key=lambda r: tuple((x is None, str(x)) for x in r[:key_len or len(r)]))
    e = sorted(rows_of(expected), key=lambda r: tuple((x is None, str(x)) for x in r[:key_len or len(r)]))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"\n{ra}\n!=\n{re_}"
