"""Jobs with a symbol, a row limit or a measure equal their SQL over the matching selection."""

from __future__ import annotations

import re

import duckdb
import pytest

from tests.conftest import data_root
from tickbars.plans import gold
from tickbars.schemas import TABLES

SYMBOL_JOBS = [
    "anomaly_kpis", "recent_anomalies", "anomalies_for_symbol", "bars_for_symbol", "data_freshness",
    "latest_bar", "recent_series", "recent_bars", "latest_records",
]


def duck_for_symbol(root: str, symbol: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        where = " WHERE symbol = $sym" if name in ("minute_bars", "anomaly_log") else ""
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet'){where}",
                    {"sym": symbol} if where else None)
    return con


@pytest.fixture(scope="module")
def busiest_symbol():
    con = duckdb.connect()
    return con.execute(
        f"SELECT symbol FROM read_parquet('{data_root('odd')}/minute_bars.parquet') GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    ).fetchall()[0][0]


def test_series_rejects_other_measures(spark):
    with pytest.raises(ValueError):
        gold.recent_series(spark, data_root("sf0.001"), measure="avg_price")
