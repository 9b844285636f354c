"""Shared fixtures: one local Spark session, data folders and a SQL comparison helper.

The folder holding the ``sf0.001``, ``sf0.01`` and ``odd`` data sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from ledgerlake.session import build_session
from ledgerlake.sources.tables import SCHEMAS

TABLES = sorted(SCHEMAS)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sf0.001 and sf0.01 data sets")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(data_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name)}')")
    return con


def canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(value.asDict())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=sort_key)


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(canon(v) for v in r) for r in cur.fetchall()), key=sort_key)


def assert_same_as_sql(df, data_dir: str, sql: str):
    names, expected = rows_of_sql(data_dir, sql)
    assert df.columns == names, f"columns {df.columns} != {names}"
    got = rows_of_spark(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for a, b in zip(got, expected):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
