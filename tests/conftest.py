"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import math
import os
import tempfile
import time
from collections import Counter
from datetime import datetime

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tickbars.schemas import TABLES

os.environ["TZ"] = "UTC"
time.tzset()


def data_root(name: str) -> str:
    """A folder of stored tables; TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tickbars-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tickbars-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, list):
        return tuple(map(_cell, v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_cell(v) for v in row) for row in cur.fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False):
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
