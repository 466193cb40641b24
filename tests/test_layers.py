"""Layers that are replaced in place or parted by date, and the serving snapshot."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from tests.conftest import assert_same_rows, data_root, spark_rows
from tickbars.operators import reports as R
from tickbars.operators import snapshot as N
from tickbars.schemas import ANOMALY, TICK
from tickbars.sources.layers import append_batch, compact_batches, compact_by_date, read_batches, read_dates, replace_layer
from tickbars.sources.tables import read_table


def test_a_replaced_layer_keeps_the_old_folder(spark, tmp_path):
    layer = f"{tmp_path}/numbers"
    assert replace_layer(spark.range(5), layer) is None
    old = replace_layer(spark.read.parquet(layer).where("id > 2"), layer)
    assert sorted(r.id for r in spark.read.parquet(layer).collect()) == [3, 4]
    assert spark.read.parquet(old).count() == 5


def test_batches_follow_compacted_ones(spark, tmp_path):
    layer, log = f"{tmp_path}/log", read_table(spark, data_root("odd"), "anomaly_log")
    append_batch(log, layer, 0)
    append_batch(log, layer, 1)
    compact_batches(spark, layer, ANOMALY)
    assert_same_rows(spark_rows(read_batches(spark, layer, ANOMALY)), spark_rows(log.distinct()))
    append_batch(log.limit(1), layer, 2)
    assert read_batches(spark, layer, ANOMALY).count() == log.distinct().count() + 1


def test_one_date_is_read_from_its_own_folder(spark, tmp_path):
    layer = f"{tmp_path}/ticks"
    times = [datetime(2026, 1, 1, 23, 59), datetime(2026, 1, 2, 0, 0), None]
    rows = [(f"e{i}", "AAA", "NSE", 1.0, 1, times[i % 3] and times[i % 3] + timedelta(seconds=i % 50), "s") for i in range(300)]
    spark.createDataFrame(rows + rows[:9], TICK).repartition(20).write.parquet(layer)
    before = spark_rows(spark.read.schema(TICK).parquet(layer))
    for _ in range(2):
        compact_by_date(spark, layer, TICK)
        assert_same_rows(spark_rows(read_dates(spark, layer, TICK).drop("event_date")), before)
    folders = [f for f in os.listdir(layer) if f.startswith("event_date=")]
    assert len(folders) == 3 and all(len([f for f in os.listdir(f"{layer}/{d}") if f.endswith(".parquet")]) == 1 for d in folders)
    one = read_dates(spark, layer, TICK, date(2026, 1, 2), date(2026, 1, 2))
    assert {r.event_time.date() for r in one.collect()} == {date(2026, 1, 2)} and one.count() == 103
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_snapshot_bears_repeated_days_and_serves_the_dashboard(spark, tmp_path):
    bars, log = (read_table(spark, data_root("odd"), name) for name in ("minute_bars", "anomaly_log"))
    part = lambda df, day: df.where(f"to_date(window_start) = date_add(date'1970-01-01', {day})")
    days = sorted(r[0] for r in bars.selectExpr("unix_date(to_date(window_start))").distinct().collect())[:3]
    for day in (*days, days[1], days[0]):
        N.update_snapshot(str(tmp_path), day, part(bars, day), part(log, day))
    snapshot = N.read_snapshot(spark, str(tmp_path))
    first, last = (f"date_add(date'1970-01-01', {d})" for d in (days[0], days[-1]))
    seen = [df.where(f"to_date(window_start) BETWEEN {first} AND {last}") for df in (bars, log)]
    assert_same_rows(spark_rows(N.symbol_overview(snapshot)), spark_rows(N.symbol_overview(N.summarize(*seen))))
    symbol = seen[0].groupBy("symbol").count().orderBy("count", ascending=False).first().symbol
    shown = R.recent_bars(seen[0], symbol, 30)
    assert spark_rows(N.newest_rows(snapshot, "newest_bars", symbol, 30).select(*shown.columns)) == spark_rows(shown)
