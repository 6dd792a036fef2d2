"""Shared fixtures: one local Spark session per test run and the table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from lakeloom.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeloom-tests-")
    session = local_session(cores=8, shuffle_partitions=8, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def duck(tables_dir: str, sql: str, tables: list[str] | None = None):
    """Run DuckDB SQL over views named after the Parquet tables of ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[: -len(".parquet")] for f in os.listdir(tables_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.{digits + 6}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, list | tuple):
        return tuple(norm_value(x, digits) for x in v)
    return v


def norm_rows(rows, digits: int = 6):
    return [tuple(norm_value(v, digits) for v in r) for r in rows]


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, digits: int = 6):
    a = norm_rows(spark_rows, digits)
    b = norm_rows(duck_rows, digits)
    if ordered:
        assert a == b
    else:
        ca, cb = Counter(a), Counter(b)
        if ca != cb:
            only_a = list((ca - cb).elements())[:5]
            only_b = list((cb - ca).elements())[:5]
            raise AssertionError(f"rows differ: {len(a)} vs {len(b)}; only spark {only_a}; only duckdb {only_b}")
