"""Stateful stream stages resume from their checkpoints after a stop."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from tickbars import settings
from tickbars.schemas import ANOMALY, BAR, TICK
from tickbars.sources.layers import read_batches, read_layer_stream, write_layer_stream
from tickbars.streaming import stages as S

START = datetime(2026, 1, 1, 10, 0, 0)


def _ticks(first: int, count: int, id_prefix: str):
    return [
        (f"{id_prefix}{i}", "AAA", "NSE", 100.0 + i % 7, 1 + i % 3, START + timedelta(seconds=20 * i), "s")
        for i in range(first, first + count)
    ]


def _run(spark, query_of, source, out, checkpoint, schema):
    stream = read_layer_stream(spark, source, schema)
    write_layer_stream(query_of(stream), out, checkpoint, available_now=True).awaitTermination()


def test_silver_keeps_its_keys_across_a_restart(spark):
    work = tempfile.mkdtemp(prefix="restart-silver-")
    src, out, ck = f"{work}/bronze", f"{work}/silver", f"{work}/ck"
    spark.createDataFrame(_ticks(0, 60, "a"), TICK).write.mode("append").parquet(src)
    _run(spark, S.silver, src, out, ck, TICK)
    # After the restart: re-polls of keys already seen (new ids, same symbol and time) and new ticks.
    spark.createDataFrame(_ticks(50, 20, "b"), TICK).write.mode("append").parquet(src)
    _run(spark, S.silver, src, out, ck, TICK)
    rows = spark.read.schema(TICK).parquet(out).collect()
    assert len(rows) == 70
    assert len({(r.symbol, r.event_time) for r in rows}) == 70


def test_bars_across_a_restart_equal_one_run(spark):
    ticks = _ticks(0, 120, "t")
    split = tempfile.mkdtemp(prefix="restart-bars-")
    whole = tempfile.mkdtemp(prefix="whole-bars-")
    spark.createDataFrame(ticks[:50], TICK).write.mode("append").parquet(f"{split}/silver")
    _run(spark, S.closed_bars, f"{split}/silver", f"{split}/bars", f"{split}/ck", TICK)
    spark.createDataFrame(ticks[50:], TICK).write.mode("append").parquet(f"{split}/silver")
    _run(spark, S.closed_bars, f"{split}/silver", f"{split}/bars", f"{split}/ck", TICK)
    spark.createDataFrame(ticks, TICK).write.parquet(f"{whole}/silver")
    _run(spark, S.closed_bars, f"{whole}/silver", f"{whole}/bars", f"{whole}/ck", TICK)
    got = sorted(map(tuple, spark.read.schema(BAR).parquet(f"{split}/bars").collect()))
    want = sorted(map(tuple, spark.read.schema(BAR).parquet(f"{whole}/bars").collect()))
    assert got == want and len(want) > 0


def _bar(symbol: str, day: int, volume: int, minute: int = 0):
    start = START + timedelta(days=day, minutes=minute)
    return (symbol, "NSE", start, start + timedelta(minutes=1), 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, volume, 1)


def test_baseline_from_daily_volumes_equals_the_full_rescan(spark, monkeypatch):
    """Also with a bar that is stored days late, batches within a day, and after old volumes were added up."""
    monkeypatch.setattr(settings, "VOLUME_BATCHES", 3)
    batches = [[_bar("AAA", 0, 10), _bar("BBB", 0, 5)], [_bar("AAA", 1, 10)], [_bar("AAA", 1, 900, minute=5)], [_bar("AAA", 4, 20)],
               [_bar("AAA", 2, 4000), _bar("BBB", 4, 900, minute=3)], [_bar("AAA", 5, 3000)], [_bar("AAA", 5, 9000, minute=2)], [_bar("AAA", 6, 7000), _bar("BBB", 6, 5000)]]
    work = tempfile.mkdtemp(prefix="volumes-")
    stored = f"{work}/bars"
    for batch in batches:
        spark.createDataFrame(batch, BAR).write.mode("append").parquet(stored)
        for name, volumes in (("summed", f"{work}/volumes"), ("full", None)):
            S.start_anomalies(read_layer_stream(spark, stored, BAR), stored, f"{work}/{name}", f"{work}/ck-{name}",
                              available_now=True, volumes_path=volumes).awaitTermination()
    summed, full = (sorted(map(str, read_batches(spark, f"{work}/{name}", ANOMALY).collect())) for name in ("summed", "full"))
    assert summed == full and len(full) > 2
    # With the late bar of 4000, the mean before day 6 is 2420, and 7000 is below three times that; without it, it would be above.
    assert not any("AAA" in row and "2026, 1, 7" in row for row in summed)


def test_replayed_batches_keep_their_volumes(spark):
    path = tempfile.mkdtemp(prefix="replayed-volumes-")
    for number in (0, 1, 1, 0):
        S.store_volumes(spark.createDataFrame([_bar("AAA", number, 10 + number)], BAR), path, number)
    assert sorted(r.volume_sum for r in S.volumes_before(spark, path, 2).collect()) == [10, 11]
    assert [r.volume_sum for r in S.volumes_before(spark, path, 1).collect()] == [10]
