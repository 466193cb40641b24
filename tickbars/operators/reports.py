"""Report and dashboard queries over the stored bar and anomaly tables.

Everything stays a lazy DataFrame: limits become ``TakeOrderedAndProject``
(each task keeps its own top rows), per-symbol answers are partial
aggregates, and only the final, bounded result would ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars import settings
from tickbars.functions.ordering import anomaly_recency, ranking, recency
from tickbars.schemas import ANOMALY_COLUMNS, BAR_COLUMNS

SERIES_MEASURES = ("close_price", "price_change_pct", "total_volume")
LATEST_BAR_COLUMNS = (
    "symbol", "exchange", "window_start", "window_end",
    "close_price", "price_change", "price_change_pct", "total_volume", "tick_count",
)
BAR_TABLE_COLUMNS = [c for c in BAR_COLUMNS if c != "window_end"]
LATEST_RECORD_COLUMNS = [c for c in BAR_TABLE_COLUMNS if c != "avg_price"]


def for_symbol(df: DataFrame, symbol: str | None = None) -> DataFrame:
    """Rows of one symbol, matched exactly; ``None`` selects all rows."""
    return df if symbol is None else df.filter(F.col("symbol") == F.lit(symbol))


def select_available(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The requested columns that exist, in the requested order; absent names are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def _add_up(parts: list[DataFrame]) -> DataFrame:
    """Sum one-row aggregates column by column, without joining them."""
    cols = parts[0].columns
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    return total.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def symbol_summary(bars: DataFrame) -> DataFrame:
    """Per symbol: mean of bar averages, lowest low, highest high (2 places) and total volume.

    The mean is of bar means, not weighted by ticks, and summed as decimals so
    it is exact. Largest volume first, then symbol.
    """
    avg_dec = F.col("avg_price").try_cast("decimal(30,8)")
    summary = bars.groupBy("symbol").agg(
        F.sum(avg_dec).alias("_s"),
        F.count(avg_dec).alias("_sn"),
        F.count("avg_price").alias("_n"),
        F.avg("avg_price").alias("_a"),
        F.min("low_price").alias("_lo"),
        F.max("high_price").alias("_hi"),
        F.sum("total_volume").alias("total_volume"),
    )
    exact = F.round(F.try_divide(F.col("_s").try_cast("decimal(28,8)"), F.col("_sn").try_cast("decimal(12,0)")), 2).cast("double")
    return summary.select(
        "symbol",
        F.coalesce(F.when(F.col("_sn") == F.col("_n"), exact), F.round("_a", 2)).alias("avg_price"),
        F.round("_lo", 2).alias("lowest_price"),
        F.round("_hi", 2).alias("highest_price"),
        "total_volume",
    ).orderBy(F.col("total_volume").desc_nulls_last(), F.col("symbol").asc_nulls_first())


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Stored anomaly rows per symbol, most first; repeated rows count each time."""
    return (
        anomalies.groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy(F.col("anomaly_count").desc(), F.col("symbol").asc_nulls_first())
    )


def record_counts(bars: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Row counts of the bar and anomaly tables, in one row."""
    return _add_up(
        [
            bars.agg(F.count(F.lit(1)).alias("metrics_records"), F.lit(0).cast("bigint").alias("anomaly_records")),
            anomalies.agg(F.lit(0).cast("bigint").alias("metrics_records"), F.count(F.lit(1)).alias("anomaly_records")),
        ]
    )


def _kpi_columns():
    t = F.col("anomaly_type")
    return [
        F.count(F.lit(1)).alias("total_anomalies"),
        F.count_if(t.isin(settings.PRICE, settings.PRICE_AND_VOLUME)).alias("price_anomalies"),
        F.count_if(t.isin(settings.VOLUME, settings.PRICE_AND_VOLUME)).alias("volume_anomalies"),
        F.count_if(t == settings.PRICE_AND_VOLUME).alias("combined_anomalies"),
    ]


def anomaly_kpis(anomalies: DataFrame, symbol: str | None = None) -> DataFrame:
    """Total, price, volume and combined anomaly counts; PRICE_AND_VOLUME counts in all four."""
    return for_symbol(anomalies, symbol).agg(*_kpi_columns())


def anomaly_kpis_per_symbol(anomalies: DataFrame) -> DataFrame:
    """The headline anomaly counts of every symbol at once."""
    return anomalies.groupBy("symbol").agg(*_kpi_columns())


def list_symbols(bars: DataFrame) -> DataFrame:
    """Distinct non-null symbols in code-point order."""
    return bars.select("symbol").filter(F.col("symbol").isNotNull()).distinct().orderBy("symbol")


def data_freshness(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """Greatest window_end of the selection; null when nothing is selected."""
    return for_symbol(bars, symbol).agg(F.max("window_end").alias("latest_window_end"))


def freshness_per_symbol(bars: DataFrame) -> DataFrame:
    """Latest window_end and bar count per symbol, to spot symbols whose bars stopped."""
    return bars.groupBy("symbol").agg(
        F.max("window_end").alias("latest_window_end"), F.count(F.lit(1)).alias("bar_rows")
    )


def top_volume_bars(bars: DataFrame, n: int = settings.TOP_ROWS) -> DataFrame:
    """The ``n`` busiest bars across all symbols."""
    return bars.orderBy(*ranking("total_volume")).limit(n).select("symbol", "window_start", "window_end", "total_volume")


def top_price_moves(bars: DataFrame, n: int = settings.TOP_ROWS) -> DataFrame:
    """The ``n`` bars with the largest signed price rise; falls rank last."""
    return bars.orderBy(*ranking("price_change")).limit(n).select("symbol", "window_start", "window_end", "price_change")


def market_kpis(bars: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Stocks tracked, anomalies recorded and total traded volume, in one row."""
    return _add_up(
        [
            bars.agg(
                F.count_distinct("symbol").alias("stocks_tracked"),
                F.lit(0).cast("bigint").alias("anomaly_count"),
                F.sum("total_volume").alias("total_volume"),
            ),
            anomalies.agg(
                F.lit(0).cast("bigint").alias("stocks_tracked"),
                F.count(F.lit(1)).alias("anomaly_count"),
                F.lit(0).cast("bigint").alias("total_volume"),
            ),
        ]
    )


def latest_bar(bars: DataFrame, symbol: str | None = None) -> DataFrame:
    """The single newest bar of the selection, for the latest price, change, volume and tick count."""
    return for_symbol(bars, symbol).orderBy(*recency()).limit(1).select(*LATEST_BAR_COLUMNS)


def latest_bar_per_symbol(bars: DataFrame) -> DataFrame:
    """The newest bar of every symbol: one partial ``max`` of the recency-ordered row per symbol."""
    order = [c for c in BAR_COLUMNS if c not in ("symbol",)]
    lead = ["window_start", "exchange"]
    fields = lead + [c for c in order if c not in lead]
    newest = bars.groupBy("symbol").agg(F.max(F.struct(*fields)).alias("_b"))
    return newest.select("symbol", *[F.col(f"_b.{c}").alias(c) for c in LATEST_BAR_COLUMNS if c != "symbol"])


def recent_series(
    bars: DataFrame, measure: str = "close_price", symbol: str | None = None, n: int = settings.DEFAULT_ROWS
) -> DataFrame:
    """The last ``n`` bars of one measure, oldest first, for the dashboard charts."""
    if measure not in SERIES_MEASURES:
        raise ValueError(f"measure must be one of {SERIES_MEASURES}")
    newest = for_symbol(bars, symbol).orderBy(*recency()).limit(n)
    lead = ["window_start", "symbol", "exchange"]
    ascending = [F.col(c).asc_nulls_first() for c in lead + [c for c in BAR_COLUMNS if c not in lead]]
    return newest.orderBy(*ascending).select("symbol", "exchange", "window_start", F.col(measure).cast("double").alias("value"))


def recent_bars(bars: DataFrame, symbol: str | None = None, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    """The newest ``n`` bars, every field but window_end; the limit spans all symbols together."""
    return for_symbol(bars, symbol).orderBy(*recency()).limit(n).select(*BAR_TABLE_COLUMNS)


def recent_bars_per_symbol(bars: DataFrame, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    """The newest ``n`` bars of every symbol, ranked from 1.

    A rank filter over a window lets Spark keep each task's own top ``n`` per
    symbol before the shuffle, so a busy symbol sends only ``n`` rows per task.
    """
    w = Window.partitionBy("symbol").orderBy(*recency(by_symbol=True))
    ranked = bars.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("symbol", "rank", *[c for c in BAR_TABLE_COLUMNS if c != "symbol"])


def latest_records(bars: DataFrame, symbol: str | None = None, n: int = settings.LATEST_RECORDS_ROWS) -> DataFrame:
    """The dashboard's latest-records table: newest bars without mean price or window end."""
    return for_symbol(bars, symbol).orderBy(*recency()).limit(n).select(*LATEST_RECORD_COLUMNS)


def recent_anomalies(anomalies: DataFrame, symbol: str | None = None, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    """The newest ``n`` anomalies, all columns; the limit spans all symbols together."""
    return for_symbol(anomalies, symbol).orderBy(*anomaly_recency()).limit(n).select(*ANOMALY_COLUMNS)
