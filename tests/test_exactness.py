"""Stored folders in streams, means at rounding boundaries, exact thresholds, replayed batches."""

from __future__ import annotations

import pytest

from tests.conftest import data_root
from tickbars.operators import  history, reports
from tickbars.schemas import ANOMALY, TICK
from tickbars.session import fresh_folder
from tickbars.sources.layers import append_batch, read_batches


def _ticks(spark, prices):
    at = "timestamp_seconds(1772423100 + (id % 60))"
    rows = spark.range(len(prices)).selectExpr("string(id) event_id", "'A' symbol", "'N' exchange", "id", "1L volume", f"{at} event_time", "'s' source")
    priced = spark.createDataFrame(list(enumerate(prices)), "id long, price double")
    return rows.join(priced, "id").select(*TICK.fieldNames())


def test_summary_mean_is_rounded_once(spark):
    rows = spark.range(20_001).selectExpr(
        "'A' symbol", "double(if(id = 0, 1.0049, 1.005)) avg_price", "1D low_price", "1D high_price", "1L total_volume")
    assert reports.symbol_summary(rows).first().avg_price == 1.0


def test_scores_stay_the_same_for_volumes_up_to_the_largest(spark):
    bars = spark.read.parquet(data_root("sf0.001") + "/minute_bars.parquet")
    factor = (2**63 - 1) // bars.selectExpr("max(total_volume)").first()[0]
    scores = lambda rows: sorted((r.symbol, r.window_start, r.exchange, r.anomaly_type, r.volume_zscore or 0.0) for r in history.zscore_anomalies(rows, 2.0).collect())
    usual, large = scores(bars), scores(bars.selectExpr("* EXCEPT (total_volume)", f"total_volume * {factor} AS total_volume"))
    assert usual and [r[:4] for r in usual] == [r[:4] for r in large]
    assert [r[4] for r in usual] == pytest.approx([r[4] for r in large], rel=1e-9)


def test_a_batch_replayed_without_rows_is_empty(spark):
    log, out = spark.read.schema(ANOMALY).parquet(data_root("sf0.001") + "/anomaly_log.parquet"), fresh_folder(spark, "log")
    append_batch(log, out, 0)
    append_batch(log, out, 1)
    append_batch(log.limit(0), out, 1)
    assert read_batches(spark, out, ANOMALY).count() == log.count()
