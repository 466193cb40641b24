"""Report and dashboard jobs over the stored bar and anomaly tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars import settings
from tickbars.functions.ordering import recency
from tickbars.operators import anomalies as A
from tickbars.operators import history as H
from tickbars.operators import quality as Q
from tickbars.operators import reports as R
from tickbars.operators import signals as G
from tickbars.schemas import ANOMALY, BAR_COLUMNS
from tickbars.session import fresh_folder
from tickbars.sources.tables import read_layer, read_table

# Columns the dashboard's bar table asks for; names the table lacks are skipped.
DASHBOARD_BAR_COLUMNS = (
    "symbol", "exchange", "window_start", "open_price", "high_price", "low_price",
    "close_price", "vwap", "price_change", "price_change_pct", "total_volume", "tick_count",
)


def _bars(spark, root):
    return read_table(spark, root, "minute_bars")


def _anomalies(spark, root):
    return read_table(spark, root, "anomaly_log")


def symbol_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.symbol_summary(_bars(spark, root))


def anomaly_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.anomaly_counts(_anomalies(spark, root))


def anomaly_kpis(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.anomaly_kpis(_anomalies(spark, root), symbol)


def anomaly_kpis_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return R.anomaly_kpis_per_symbol(_anomalies(spark, root))


def recent_anomalies(spark: SparkSession, root: str, symbol: str | None = None, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    return R.recent_anomalies(_anomalies(spark, root), symbol, n)


def anomalies_for_symbol(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.for_symbol(_anomalies(spark, root), symbol)


def bars_for_symbol(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.for_symbol(_bars(spark, root), symbol)


def select_available_columns(spark: SparkSession, root: str, columns: Sequence[str] = DASHBOARD_BAR_COLUMNS) -> DataFrame:
    return R.select_available(_bars(spark, root), columns)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    return R.list_symbols(_bars(spark, root))


def data_freshness(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.data_freshness(_bars(spark, root), symbol)


def freshness_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return R.freshness_per_symbol(_bars(spark, root))


def top_volume_bars(spark: SparkSession, root: str, n: int = settings.TOP_ROWS) -> DataFrame:
    return R.top_volume_bars(_bars(spark, root), n)


def top_price_moves(spark: SparkSession, root: str, n: int = settings.TOP_ROWS) -> DataFrame:
    return R.top_price_moves(_bars(spark, root), n)


def market_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.market_kpis(_bars(spark, root), _anomalies(spark, root))


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    return R.record_counts(_bars(spark, root), _anomalies(spark, root))


def latest_bar(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.latest_bar(_bars(spark, root), symbol)


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    return R.latest_bar_per_symbol(_bars(spark, root))


def recent_series(
    spark: SparkSession, root: str, measure: str = "close_price", symbol: str | None = None, n: int = settings.DEFAULT_ROWS
) -> DataFrame:
    return R.recent_series(_bars(spark, root), measure, symbol, n)


def recent_bars(spark: SparkSession, root: str, symbol: str | None = None, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    return R.recent_bars(_bars(spark, root), symbol, n)


def recent_bars_per_symbol(spark: SparkSession, root: str, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    return R.recent_bars_per_symbol(_bars(spark, root), n)


def latest_records(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    return R.latest_records(_bars(spark, root), symbol)


def daily_volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Volume sum and bar count per symbol and UTC day of the stored bars, the anomaly baseline's rollup."""
    return A.daily_volume(_bars(spark, root))


def bar_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    return Q.bar_consistency_check(_bars(spark, root))


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stored minute bars as one bar per symbol, exchange and day."""
    return H.daily_bars(_bars(spark, root))


def zscore_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Stored bars that are unusual for their own symbol, by z-score against its earlier bars."""
    return H.zscore_anomalies(_bars(spark, root), threshold)


def anomaly_alerts(spark: SparkSession, root: str, quiet_minutes: int = 10, out: str | None = None) -> DataFrame:
    """One alert per burst of a symbol's anomalies, written to an outbox folder at ``out`` that a notifier reads."""
    out = out or fresh_folder(spark, "alerts")
    G.anomaly_alerts(_anomalies(spark, root), quiet_minutes).write.parquet(out)
    return spark.read.parquet(out)


def anomaly_aftermath(spark: SparkSession, root: str, horizons: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """What the price did in the minutes after each recorded anomaly; ``signals.mean_aftermath`` sums it up per type."""
    return G.anomaly_aftermath(_anomalies(spark, root), _bars(spark, root), horizons)


def symbol_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which stocks move together, to tell a stock's own anomaly from a move of its group or the market."""
    return G.symbol_correlations(_bars(spark, root))


def bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Market minutes without a bar for each watched stock and day, and the longest gap."""
    return G.bar_coverage(_bars(spark, root), read_table(spark, root, "instruments"))


def bar_indicators(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Moving average, deviation from it and recent volatility of every stored bar."""
    return G.bar_indicators(_bars(spark, root), n)


def compact_anomaly_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Repair the anomaly log after replayed batches: each distinct record once.

    The compacted rows are written as a new layer at ``out`` (a fresh folder
    under the checkpoint folder by default); readers switch to it. The
    stored log itself is never deleted by this job.
    """
    out = out or fresh_folder(spark, "anomalies-compacted")
    _anomalies(spark, root).distinct().write.mode("errorifexists").parquet(out)
    return read_layer(spark, out, ANOMALY)


def _one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row frames that each fill some columns into one row, without a join."""
    cols = []
    for p in parts:
        cols += [c for c in p.columns if c not in cols]
    typed = {}
    for p in parts:
        for f in p.schema.fields:
            typed.setdefault(f.name, f.dataType)
    padded = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(typed[c]).alias(c) for c in cols]) for p in parts]
    merged = padded[0]
    for p in padded[1:]:
        merged = merged.unionByName(p)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def _newest(df: DataFrame, columns: list[str], k: int, name: str) -> DataFrame:
    """The ``k`` newest rows as one array in recency order (a bounded top-k, sorted explicitly)."""
    lead = ["window_start", "symbol", "exchange"]
    fields = lead + [c for c in columns if c not in lead]
    ranked = df.orderBy(*recency(columns)).limit(k)
    return ranked.agg(F.sort_array(F.collect_list(F.struct(*fields)), asc=False).alias(name))


def _project(rows, columns) -> F.Column:
    return F.transform(rows, lambda r: F.struct(*[r[c].alias(c) for c in columns]))


def _series_point(measure: str):
    def point(r):
        return F.struct(
            r["symbol"].alias("symbol"),
            r["exchange"].alias("exchange"),
            r["window_start"].alias("window_start"),
            r[measure].cast("double").alias("value"),
        )

    return point


def dashboard_refresh(spark: SparkSession, root: str, symbol: str | None = None, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    """One refresh of the monitoring dashboard for a symbol (or all) and a row limit, as one row.

    Headline anomaly counts, the latest bar and the last-updated time as
    columns; the three chart series (oldest first), the bar table, the
    anomaly table and the latest-records table (newest first) as arrays of
    at most ``n`` rows (10 for the latest records). Every bar panel is a
    prefix of one recency order, so the newest bars are ranked once and each
    panel is sliced from that bounded array.
    """
    if not 1 <= n <= 1000:
        raise ValueError("n is a dashboard row limit")
    bars, anomalies = R.for_symbol(_bars(spark, root), symbol), R.for_symbol(_anomalies(spark, root), symbol)
    k = max(n, settings.LATEST_RECORDS_ROWS)
    newest = F.col("_bars")
    first = F.try_element_at(newest, F.lit(1))
    top_n, top_10 = F.slice(newest, 1, n), F.slice(newest, 1, settings.LATEST_RECORDS_ROWS)
    present = set(BAR_COLUMNS)
    panels = _newest(bars, BAR_COLUMNS, k, "_bars").select(
        *[first[c].alias(f"latest_bar_{c}") for c in R.LATEST_BAR_COLUMNS if c != "symbol"],
        *[
            F.reverse(F.transform(top_n, _series_point(m))).alias(f"{m}_series")
            for m in R.SERIES_MEASURES
        ],
        _project(top_n, [c for c in DASHBOARD_BAR_COLUMNS if c in present]).alias("bar_table"),
        _project(top_10, R.LATEST_RECORD_COLUMNS).alias("latest_records"),
    )
    found = _newest(anomalies, ANOMALY.fieldNames(), n, "_a").select(
        _project(F.col("_a"), ANOMALY.fieldNames()).alias("anomaly_table")
    )
    parts = [
        spark.createDataFrame([(symbol, n)], "selected_symbol STRING, row_limit INT"),
        R.anomaly_kpis(anomalies),
        R.data_freshness(bars),
        panels,
        found,
    ]
    return _one_row(parts).select(
        "selected_symbol", "row_limit", "total_anomalies", "price_anomalies", "volume_anomalies",
        "combined_anomalies", "latest_window_end", *[f"latest_bar_{c}" for c in R.LATEST_BAR_COLUMNS if c != "symbol"],
        *[f"{m}_series" for m in R.SERIES_MEASURES], "bar_table", "anomaly_table", "latest_records",
    )


def gold_analysis_report(spark: SparkSession, root: str, n: int = settings.TOP_ROWS, samples: int = 5) -> DataFrame:
    """The batch report over the Gold tables as one long table of (section, symbol, window_start, metric, value, text).

    Sections: 'schema' (column names and, as text, their types), 'sample' (the newest ``samples``
    rows of each table as JSON text), 'summary' (per-symbol mean, lowest and highest price and total
    volume), 'busiest' (the ``n`` busiest bars), 'anomalies' (anomaly rows per symbol) and
    'records' (row counts of both tables).
    """
    tables = {"minute_bars": _bars(spark, root), "anomaly_log": _anomalies(spark, root)}
    bars, anomalies = tables.values()
    shape = "section STRING, symbol STRING, window_start TIMESTAMP, metric STRING, value DOUBLE, text STRING"

    def long(df, section, metrics, window=None):
        symbol = F.col("symbol") if "symbol" in df.columns else F.lit(None).cast("string")
        start = F.col(window) if window else F.lit(None).cast("timestamp")
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(
            F.lit(section).alias("section"), symbol.alias("symbol"), start.alias("window_start"), F.explode(pairs).alias("_m")
        ).select("section", "symbol", "window_start", "_m.metric", "_m.value", F.lit(None).cast("string").alias("text"))

    def sample(name, df):
        newest = df.orderBy(*recency(df.columns)).limit(samples)
        return newest.select(F.lit("sample").alias("section"), "symbol", "window_start", F.lit(name).alias("metric"),
                             F.lit(None).cast("double").alias("value"), F.to_json(F.struct(*df.columns)).alias("text"))

    fields = [("schema", None, None, f"{name}.{f.name}", None, f.dataType.simpleString()) for name, df in tables.items() for f in df.schema]
    report = spark.createDataFrame(fields, shape)
    for part in (
        *[sample(name, df) for name, df in tables.items()],
        long(R.symbol_summary(bars), "summary", ["avg_price", "lowest_price", "highest_price", "total_volume"]),
        long(R.top_volume_bars(bars, n), "busiest", ["total_volume"], window="window_start"),
        long(R.anomaly_counts(anomalies), "anomalies", ["anomaly_count"]),
        long(R.record_counts(bars, anomalies), "records", ["metrics_records", "anomaly_records"]),
    ):
        report = report.unionByName(part)
    return report
