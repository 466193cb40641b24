"""Physical plan shapes of the jobs, and stream behaviour across micro-batches."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import data_root
from tickbars.functions.predicates import valid_tick
from tickbars.plans import backfill, gold
from tickbars.schemas import ANOMALY, BAR, TICK
from tickbars.sources.layers import append_batch, read_batches, read_layer_stream, write_layer_stream
from tickbars.sources.tables import read_layer
from tickbars.streaming import stages as S


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


BATCH_JOBS = [
    backfill.bars_from_ticks, backfill.bars_from_messages, backfill.anomalies_from_ticks, backfill.rejected_ticks,
    backfill.late_tick_report, backfill.latest_quotes, gold.symbol_summary, gold.bar_consistency_check,
    gold.recent_bars_per_symbol, gold.latest_bar_per_symbol, gold.dashboard_refresh,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_the_plan(spark, job):
    text = plan(job(spark, data_root("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_k_is_take_ordered(spark):
    assert "TakeOrderedAndProject" in plan(gold.top_volume_bars(spark, data_root("sf0.001")))
    assert "TakeOrderedAndProject" in plan(gold.recent_bars(spark, data_root("sf0.001")))


def test_per_symbol_top_n_limits_before_the_shuffle(spark):
    text = plan(gold.recent_bars_per_symbol(spark, data_root("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scans_read_only_needed_columns_and_push_filters(spark):
    text = plan(backfill.volume_baseline(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<symbol:string,window_start:timestamp,total_volume:bigint>" in text
    assert "PushedFilters: [IsNotNull(window_start), LessThan(window_start," in text


def test_watched_universe_is_broadcast(spark):
    assert "BroadcastExchange" in plan(backfill.latest_quotes(spark, data_root("sf0.001")))


def _stage_batches(spark, batches, schema):
    folder = tempfile.mkdtemp(prefix="stage-")
    for i, rows in enumerate(batches):
        before = set(os.listdir(folder))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in set(os.listdir(folder)) - before:
            os.utime(os.path.join(folder, name), (1_000_000_000 + i, 1_000_000_000 + i))
    return folder


def _tick(i, time):
    return (f"e{i}", "AAA", "NSE", 100.0 + i, 1, datetime.fromisoformat(f"2026-01-01 {time}"), "s")


LATE_BATCHES = [
    [_tick(0, "10:00:05"), _tick(1, "10:00:05"), _tick(2, "10:00:40")],
    [_tick(3, "10:20:00")],
    [_tick(4, "10:01:00")],
    [_tick(5, "10:02:00"), _tick(6, "10:10:00"), _tick(7, "10:10:01")],
    [_tick(8, "10:21:00")],
]


def test_watermark_drops_late_ticks_one_batch_behind(spark):
    stream = read_layer_stream(spark, _stage_batches(spark, LATE_BATCHES, TICK), TICK, max_files_per_trigger=1)
    work = tempfile.mkdtemp(prefix="silver-")
    write_layer_stream(S.silver(stream), f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()
    times = sorted(r.event_time.strftime("%H:%M:%S") for r in spark.read.schema(TICK).parquet(f"{work}/out").collect())
    assert times == ["10:00:05", "10:00:40", "10:01:00", "10:10:01", "10:20:00", "10:21:00"]


def test_chained_query_emits_only_closed_bars(spark):
    stream = read_layer_stream(spark, _stage_batches(spark, LATE_BATCHES, TICK), TICK, max_files_per_trigger=1)
    work = tempfile.mkdtemp(prefix="bars-")
    write_layer_stream(S.clean_bars(stream), f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()
    bars = sorted((r.window_start.strftime("%H:%M"), r.tick_count) for r in spark.read.schema(BAR).parquet(f"{work}/out").collect())
    assert bars == [("10:00", 2), ("10:01", 1), ("10:10", 1)]


def test_replayed_batch_replaces_its_rows(spark):
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), "anomaly_log.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="batches-"), "layer")
    append_batch(rows, out, 0)
    append_batch(rows.limit(3), out, 1)
    append_batch(rows.limit(3), out, 1)
    assert read_batches(spark, out, ANOMALY).count() == rows.count() + 3


def test_missing_layer_is_empty_and_typed_other_errors_raise(spark):
    missing = read_layer(spark, f"/tmp/not-there-{uuid.uuid4().hex}", BAR, missing_ok=True)
    assert missing.count() == 0 and missing.schema == BAR
    with pytest.raises(AnalysisException):
        read_layer(spark, f"/tmp/not-there-{uuid.uuid4().hex}", BAR)
    broken = tempfile.mkdtemp(prefix="broken-")
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("not parquet")
    with pytest.raises(Exception):
        read_layer(spark, broken, BAR, missing_ok=True).collect()


def test_quarantine_stream_lists_invalid_rows_with_reasons(spark):
    rows = [_tick(0, "10:00:00"), ("e1", "AAA", "NSE", 0.0, 1, datetime(2026, 1, 1, 10, 0, 1), "s"),
            ("e2", None, "NSE", 1.0, 1, datetime(2026, 1, 1, 10, 0, 2), "s")]
    src = _stage_batches(spark, [rows], TICK)
    work = tempfile.mkdtemp(prefix="quarantine-")
    stream = read_layer_stream(spark, src, TICK)
    write_layer_stream(S.quarantine(stream), f"{work}/out", f"{work}/ck", available_now=True).awaitTermination()
    got = sorted((r.event_id, r.reason) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("e1", "bad_price"), ("e2", "missing_symbol")]


@pytest.mark.parametrize(
    "job, scans, shuffles",
    [
        (backfill.bars_from_ticks, 1, 2),
        (backfill.bars_from_messages, 1, 2),
        (backfill.clean_ticks, 1, 1),
        (gold.symbol_summary, 1, 2),
        (gold.latest_bar_per_symbol, 1, 1),
        (gold.dashboard_refresh, 4, None),
        (gold.bar_consistency_check, 1, None),
        (backfill.detect_anomalies_expanding, 2, None),
    ],
    ids=lambda v: getattr(v, "__name__", str(v)),
)
def test_scan_and_shuffle_counts(spark, job, scans, shuffles):
    text = plan(job(spark, data_root("sf0.001")))
    physical = text.split("\n\n")[0]
    assert physical.count("Scan parquet") == scans
    if shuffles is not None:
        assert physical.count("Exchange") - physical.count("BroadcastExchange") == shuffles


def test_per_symbol_baseline_is_broadcast_when_small(spark):
    assert "BroadcastHashJoin" in plan(backfill.detect_anomalies_cutoff(spark, data_root("sf0.001")))


def test_scoring_derived_bars_reads_ticks_once(spark):
    text = plan(backfill.anomalies_from_ticks(spark, data_root("sf0.001")))
    assert "Scan parquet" not in text.split("\n\n")[0]


def test_time_filters_push_down_on_written_layers(spark):
    from pyspark.sql import functions as F

    out = os.path.join(tempfile.mkdtemp(prefix="layer-"), "bars")
    backfill.bars_from_ticks(spark, data_root("sf0.001")).write.parquet(out)
    stored = spark.read.schema(BAR).parquet(out).filter(F.col("window_start") < F.lit("2026-03-04T00:00:00Z").cast("timestamp"))
    assert "LessThan(window_start," in plan(stored)
