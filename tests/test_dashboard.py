"""The dashboard refresh and the Gold report agree with the queries they are built from."""

from __future__ import annotations

import json

from tests.conftest import data_root
from tickbars.operators import signals
from tickbars.plans import gold


def test_dashboard_refresh_is_one_bounded_row(spark):
    root = data_root("sf0.01")
    rows = gold.dashboard_refresh(spark, root, symbol=None, n=10).collect()
    assert len(rows) == 1
    row = rows[0]
    kpis = gold.anomaly_kpis(spark, root).collect()[0]
    assert (row.total_anomalies, row.price_anomalies, row.volume_anomalies, row.combined_anomalies) == tuple(kpis)
    assert row.latest_window_end == gold.data_freshness(spark, root).collect()[0][0]
    assert len(row.bar_table) == 10 and len(row.latest_records) == 10 and len(row.close_price_series) == 10
    assert "vwap" not in row.bar_table[0].asDict()
    assert [r.window_start for r in row.close_price_series] == sorted(r.window_start for r in row.close_price_series)


def test_dashboard_refresh_for_unknown_symbol_is_empty_but_present(spark):
    row = gold.dashboard_refresh(spark, data_root("sf0.001"), symbol="NOT-LISTED", n=10).collect()[0]
    assert row.total_anomalies == 0 and row.latest_window_end is None and row.bar_table == []


def test_report_sections_match_their_queries(spark):
    root = data_root("sf0.01")
    report = gold.gold_analysis_report(spark, root).collect()
    assert {r.section for r in report} == {"schema", "sample", "summary", "busiest", "anomalies", "records"}
    records = {r.metric: r.value for r in report if r.section == "records"}
    counts = gold.record_counts(spark, root).collect()[0]
    assert records == {"metrics_records": counts.metrics_records, "anomaly_records": counts.anomaly_records}
    assert sum(1 for r in report if r.section == "busiest") == 10


def test_dashboard_panels_equal_the_single_queries(spark):
    root = data_root("odd")
    row = gold.dashboard_refresh(spark, root, symbol=None, n=10).collect()[0]
    assert [tuple(r) for r in row.bar_table] == [tuple(r) for r in gold.recent_bars(spark, root, n=10).drop("avg_price").collect()]
    assert [tuple(r) for r in row.latest_records] == [tuple(r) for r in gold.latest_records(spark, root).collect()]
    assert [tuple(r) for r in row.anomaly_table] == [tuple(r) for r in gold.recent_anomalies(spark, root, n=10).collect()]
    latest = gold.latest_bar(spark, root).collect()[0]
    assert (row.latest_bar_window_start, row.latest_bar_close_price) == (latest.window_start, latest.close_price)
    for measure in ("close_price", "price_change_pct", "total_volume"):
        series = gold.recent_series(spark, root, measure=measure, n=10).collect()
        assert [tuple(r) for r in row[f"{measure}_series"]] == [tuple(r) for r in series]


def test_report_summary_equals_symbol_summary(spark):
    root = data_root("odd")
    report = gold.gold_analysis_report(spark, root).collect()
    summary = {(r.symbol, r.metric): r.value for r in report if r.section == "summary"}
    for row in gold.symbol_summary(spark, root).collect():
        for metric in ("avg_price", "lowest_price", "highest_price", "total_volume"):
            assert summary[(row.symbol, metric)] == float(getattr(row, metric))


def test_command_line_types_parameters_like_their_defaults():
    from tickbars.__main__ import _value

    assert _value("50", 30) == 50 and isinstance(_value("50", 30), int)
    assert _value("1234", None) == "1234" and _value("none", None) is None
    assert _value("2.5", 1.0) == 2.5


def test_report_shows_schemas_and_newest_rows(spark):
    root = data_root("sf0.001")
    rows = gold.gold_analysis_report(spark, root, samples=3).collect()
    types = {r.metric: r.text for r in rows if r.section == "schema"}
    assert types["minute_bars.total_volume"] == "bigint" and len(types) == 25
    newest = [json.loads(r.text) for r in rows if r.section == "sample" and r.metric == "minute_bars"]
    assert [r["symbol"] for r in newest] and len(newest) == 3


def test_mean_aftermath_counts_every_anomaly(spark):
    after = gold.anomaly_aftermath(spark, data_root("odd"))
    means = signals.mean_aftermath(after).collect()
    assert sum(r.anomalies for r in means) == after.count()
    assert all(r.with_later_bar <= r.anomalies for r in means) and any(r.mean_change_pct for r in means)
