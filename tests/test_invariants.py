"""Laws the tick flow keeps on the stored test tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, spark_rows
from tickbars.operators import cleaning as C
from tickbars.operators import reports as R
from tickbars.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ticks(request, spark):
    return read_table(spark, data_root(request.param), "bronze_ticks")


def test_cleaning_is_idempotent_and_splits_the_input(ticks):
    clean = C.clean_ticks(ticks, delay=None)
    assert sorted(spark_rows(C.clean_ticks(clean, delay=None)), key=repr) == sorted(spark_rows(clean), key=repr)
    assert clean.count() + C.rejected_ticks(ticks).count() == ticks.count()


def test_per_symbol_answers_equal_the_selected_answer(spark):
    bars = read_table(spark, data_root("odd"), "minute_bars")
    per_symbol = {r.symbol: r for r in R.latest_bar_per_symbol(bars).collect()}
    for symbol in list(per_symbol)[:3]:
        assert tuple(R.latest_bar(bars, symbol).collect()[0]) == tuple(per_symbol[symbol])
    ranked = R.recent_bars_per_symbol(bars, 10)
    symbol = list(per_symbol)[0]
    assert [tuple(r)[2:] for r in ranked.filter(F.col("symbol") == symbol).orderBy("rank").collect()] == [
        tuple(r)[1:] for r in R.recent_bars(bars, symbol, 10).collect()
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_query_laws(spark, folder):
    from tickbars.plans import backfill, gold

    root = data_root(folder)
    per_symbol = gold.anomaly_kpis_per_symbol(spark, root).collect()
    total = gold.anomaly_kpis(spark, root).collect()[0]
    assert tuple(sum(getattr(r, c) for r in per_symbol) for c in total.asDict()) == tuple(total)
    counts = gold.anomaly_counts(spark, root).collect()
    assert sum(r.anomaly_count for r in counts) == gold.record_counts(spark, root).collect()[0].anomaly_records
    freshest = max(r.latest_window_end for r in gold.freshness_per_symbol(spark, root).collect())
    assert freshest == gold.data_freshness(spark, root).collect()[0].latest_window_end
    assert backfill.dedup_ticks_per_exchange(spark, root).count() >= backfill.dedup_ticks(spark, root).count()
    stages = backfill.stage_counts(spark, root).collect()[0]
    assert stages.raw_ticks >= stages.valid_ticks >= stages.clean_ticks >= stages.bars >= stages.multi_tick_bars
    assert stages.clean_ticks == backfill.clean_ticks(spark, root).count()


def test_correlations_of_odd_moves(spark):
    from tickbars.operators.signals import symbol_correlations

    moves = {"UP": [1.0, 2.0, 4.0, float("nan")], "HUGE": [1e200, 2e200, 4e200, 1e200], "DOWN": [-1.0, -2.0, -4.0, 0.0],
             "FLAT": [0.1, 0.1, 0.1, 0.1], "ONCE": [3.0, None, float("inf"), None], None: [1.0, 2.0, 3.0, 4.0]}
    rows = [(s, datetime(2024, 5, 6, 9, i), x) for s, xs in moves.items() for i, x in enumerate(xs)]
    bars = spark.createDataFrame([*rows, rows[0]], "symbol string, window_start timestamp, price_change_pct double")
    found = {(r.symbol_a, r.symbol_b): (r.common_minutes, r.correlation) for r in symbol_correlations(bars).collect()}
    assert len(found) == 10
    assert found["HUGE", "UP"] == (3, pytest.approx(1.0)) and found["DOWN", "UP"] == (3, pytest.approx(-1.0))
    assert found["FLAT", "UP"] == (3, None) and found["ONCE", "UP"] == (1, None)
    assert symbol_correlations(bars.limit(0)).count() == 0
