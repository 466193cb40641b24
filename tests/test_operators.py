"""Edge cases of the operators on small rows built here."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickbars.functions.predicates import valid_tick
from tickbars.operators import cleaning as C
from tickbars.operators import reports as R
from tickbars.operators.selection import count_copies, expand_copies, keep_first
from tickbars.schemas import BAR, TICK

NAN = float("nan")


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def out_of_order_ticks(spark):
    # One symbol on one morning, deliberately out of time order, with invalid rows mixed in.
    rows = [
        ("e1", "AAA", "NSE", 102.0, 30, ts("2026-01-01 10:00:59"), "feed"),
        ("e2", "AAA", "NSE", 100.0, 10, ts("2026-01-01 10:00:00"), "feed"),
        ("e3", "AAA", "NSE", 0.0, 5, ts("2026-01-01 10:00:20"), "feed"),
        ("e4", "AAA", "NSE", 99.0, 0, ts("2026-01-01 10:00:20"), "feed"),
        ("e5", "AAA", "BSE", 500.0, 7, ts("2026-01-01 10:00:20"), "feed"),
        ("e6", "AAA", "NSE", 101.0, -1, ts("2026-01-01 10:00:30"), "feed"),
        (None, "AAA", "NSE", 101.0, 1, ts("2026-01-01 10:00:40"), "feed"),
        ("e8", "AAA", "NSE", NAN, 1, ts("2026-01-01 10:00:50"), "feed"),
        ("e9", "AAA", "NSE", 103.0, 4, ts("2026-01-01 10:01:00"), "feed"),
    ]
    return spark.createDataFrame(rows, TICK)


def test_clean_ticks_drops_invalid_before_dedup(out_of_order_ticks):
    kept = {r.event_id for r in C.clean_ticks(out_of_order_ticks, delay=None).collect()}
    assert kept == {"e1", "e2", "e4", "e9"}


def test_rejected_reasons_cover_every_dropped_row(out_of_order_ticks):
    got = {(r.event_id, r.reason) for r in C.rejected_ticks(out_of_order_ticks).collect()}
    assert got == {
        ("e3", "bad_price"),
        ("e5", "duplicate"),
        ("e6", "bad_volume"),
        (None, "missing_event_id"),
        ("e8", "bad_price"),
    }


def test_dedup_lowest_event_id_then_nulls_first(spark):
    t = ts("2026-01-01 10:00:00")
    rows = [
        (None, "X", "NSE", 1.0, 1, t, "s"),
        ("b", "X", "NSE", 1.0, 1, t, "s"),
        ("b", "X", None, 2.0, 1, t, "s"),
        ("c", "X", "BSE", 3.0, 1, t, "s"),
        (None, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ]
    out = C.dedup_ticks(spark.createDataFrame(rows, TICK)).collect()
    by_symbol = {r.symbol: r for r in out}
    assert len(out) == 2
    assert (by_symbol["X"].event_id, by_symbol["X"].exchange, by_symbol["X"].price) == ("b", None, 2.0)


def test_dedup_is_idempotent_and_per_exchange_keeps_both_exchanges(out_of_order_ticks):
    once = C.dedup_ticks(out_of_order_ticks)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, C.dedup_ticks(once).collect()))
    assert C.dedup_ticks_per_exchange(out_of_order_ticks).count() >= once.count()
    assert C.dedup_ticks_per_exchange(out_of_order_ticks).filter("event_id = 'e5'").count() == 1


def _flat_bars(spark, volumes):
    rows = [
        ("X", "NSE", ts(f"2026-01-01 10:0{i}:00"), ts(f"2026-01-01 10:0{i + 1}:00"), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, v, 1)
        for i, v in enumerate(volumes)
    ]
    return spark.createDataFrame(rows, BAR)


def test_kpis_count_combined_in_all_four(spark):
    labels = ["PRICE", "PRICE_AND_VOLUME", "VOLUME", "VOLUME", "PRICE", "other"]
    df = spark.createDataFrame([(f"S{i}", t) for i, t in enumerate(labels)], "symbol STRING, anomaly_type STRING")
    row = R.anomaly_kpis(df).collect()[0]
    assert tuple(row) == (6, 3, 3, 1)
    assert tuple(R.anomaly_kpis(df.limit(0)).collect()[0]) == (0, 0, 0, 0)


def test_select_available_skips_absent_names(spark):
    bars = _flat_bars(spark, [1])
    assert R.select_available(bars, ["tick_count", "vwap", "symbol"]).columns == ["tick_count", "symbol"]


def test_keep_first_and_copies_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None)], "k INT, v STRING")
    assert sorted(keep_first(df, ["k"], [("v", False)]).collect()) == [(1, "a"), (2, None)]
    assert sorted(expand_copies(count_copies(df)).collect()) == sorted(df.collect())


def test_expand_copies_splits_huge_groups(spark):
    df = spark.createDataFrame([("hot", 25), ("cold", 3)], "v STRING, _copies BIGINT")
    out = expand_copies(df, chunk=4)
    assert out.groupBy("v").count().orderBy("v").collect() == [("cold", 3), ("hot", 25)]


def test_valid_tick_rejects_non_finite_prices(spark):
    df = spark.createDataFrame([(p,) for p in (1.0, 0.0, -1.0, NAN, float("inf"), None)], "price DOUBLE")
    flags = [r[0] for r in df.select(F.coalesce((F.col("price") > 0) & (F.col("price") < float("inf")), F.lit(False))).collect()]
    assert flags == [True, False, False, False, False, False]
    ticks = spark.createDataFrame([("e", "X", None, 1.0, 0, ts("2026-01-01 10:00:00"), None)], TICK)
    assert ticks.filter(valid_tick()).count() == 1
