"""A serving table with one row per symbol, kept up to date day by day.

Each day's bars and anomalies are reduced to one row per symbol with the newest of them, and
added to the snapshot of the day before. Both are stored under the day's number, so a day that
is delivered again replaces its own share, and a dashboard reads one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, TimestampType

from tickbars import settings
from tickbars.functions.ordering import anomaly_recency, recency
from tickbars.schemas import ANOMALY, ANOMALY_COLUMNS, BAR, BAR_COLUMNS
from tickbars.sources.layers import BATCH_COLUMN, append_batch, read_batches
from tickbars.sources.tables import read_layer

COUNTS = ("bar_rows", "traded_volume", "total_anomalies", "price_anomalies", "volume_anomalies", "combined_anomalies")


def _newest_first(columns: list[str]) -> list[str]:
    """Field order in which descending structs come newest first."""
    lead = ["window_start", "exchange"]
    return lead + [c for c in columns if c not in (*lead, "symbol")]


def _list_of(schema: StructType) -> ArrayType:
    return ArrayType(StructType([schema[c] for c in _newest_first(schema.fieldNames())]))


LISTS = {"newest_bars": _list_of(BAR), "newest_anomalies": _list_of(ANOMALY)}
SNAPSHOT = StructType([BAR["symbol"], StructField("latest_window_end", TimestampType()), *[StructField(c, LongType()) for c in COUNTS],
                       *[StructField(name, kind) for name, kind in LISTS.items()]])


def _filled(df: DataFrame) -> DataFrame:
    """``df`` with the snapshot's columns; counts it lacks are 0, lists empty."""
    empty = {"latest_window_end": F.lit(None)} | {c: F.lit(0) for c in COUNTS} | {c: F.array() for c in LISTS}
    return df.select("symbol", *[(F.col(f.name) if f.name in df.columns else empty[f.name]).cast(f.dataType).alias(f.name) for f in SNAPSHOT.fields[1:]])


def _newest(rows: DataFrame, columns: list[str], order: list, name: str, keep: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("symbol").orderBy(*order))
    ranked = rows.withColumn("_place", place).where(F.col("_place") <= keep)
    return _filled(ranked.groupBy("symbol").agg(F.collect_list(F.struct(*_newest_first(columns))).alias(name)))


def added_up(rows: DataFrame, keep: int = settings.SNAPSHOT_ROWS) -> DataFrame:
    """One row per symbol from several: counts summed, and the ``keep`` newest of all lists."""
    lists = [F.slice(F.sort_array(F.flatten(F.collect_list(c)), asc=False), 1, keep).alias(c) for c in LISTS]
    return rows.groupBy("symbol").agg(F.max("latest_window_end").alias("latest_window_end"), *[F.sum(c).alias(c) for c in COUNTS], *lists)


def summarize(bars: DataFrame, anomalies: DataFrame, keep: int = settings.SNAPSHOT_ROWS) -> DataFrame:
    """The snapshot of these bars and anomalies alone. Repeated rows count each time."""
    price, volume = (F.col("anomaly_type").isin(kind, settings.PRICE_AND_VOLUME) for kind in (settings.PRICE, settings.VOLUME))
    bar_counts = bars.groupBy("symbol").agg(F.max("window_end").alias("latest_window_end"), F.count("*").alias("bar_rows"), F.sum("total_volume").alias("traded_volume"))
    anomaly_counts = anomalies.groupBy("symbol").agg(
        F.count("*").alias("total_anomalies"), F.count_if(price).alias("price_anomalies"), F.count_if(volume).alias("volume_anomalies"), F.count_if(price & volume).alias("combined_anomalies"))
    parts = _filled(bar_counts).unionByName(_filled(anomaly_counts))
    parts = parts.unionByName(_newest(bars, BAR_COLUMNS, recency(by_symbol=True), "newest_bars", keep))
    return added_up(parts.unionByName(_newest(anomalies, ANOMALY_COLUMNS, anomaly_recency(by_symbol=True), "newest_anomalies", keep)), keep)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    stored = read_layer(spark, path, StructType().add(BATCH_COLUMN, "long"), missing_ok=True)
    return sorted(r[0] for r in stored.distinct().collect())


def update_snapshot(path: str, day: int, bars: DataFrame, anomalies: DataFrame, keep: int = settings.SNAPSHOT_ROWS) -> None:
    """Store the bars and anomalies of one day (days since 1970) and the snapshot up to it.

    Later snapshots are renewed too if an earlier day is delivered again.
    """
    spark, days, snapshots = bars.sparkSession, f"{path}/days", f"{path}/snapshots"
    append_batch(summarize(bars, anomalies, keep), days, day)
    known = _numbers(spark, days)
    for number in [d for d in known if d >= day]:
        before = max((d for d in known if d < number), default=number)
        both = read_batches(spark, snapshots, SNAPSHOT, before, number).unionByName(read_batches(spark, days, SNAPSHOT, number, number + 1))
        append_batch(added_up(both, keep), snapshots, number)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored snapshot; empty if there is none."""
    last = max(_numbers(spark, f"{path}/snapshots"), default=0)
    return read_batches(spark, f"{path}/snapshots", SNAPSHOT, last, last + 1)


def symbol_overview(snapshot: DataFrame) -> DataFrame:
    """Newest bar, last update, and counts of each symbol."""
    shown = ("exchange", "window_start", "close_price", "price_change", "price_change_pct", "total_volume", "tick_count")
    newest = F.get("newest_bars", F.lit(0))
    return snapshot.select("symbol", *[newest[c].alias(c) for c in shown], "latest_window_end", *COUNTS)


def newest_rows(snapshot: DataFrame, name: str, symbol: str, n: int = settings.DEFAULT_ROWS) -> DataFrame:
    """The ``n`` newest bars or anomalies of a symbol, from the snapshot's list ``name``, newest first."""
    chosen = snapshot.where(F.col("symbol") == symbol).select("symbol", F.posexplode(F.slice(name, 1, n)).alias("_place", "_row"))
    columns = BAR_COLUMNS if name == "newest_bars" else ANOMALY_COLUMNS
    return chosen.orderBy("_place").select(*[F.col(c) if c == "symbol" else F.col(f"_row.{c}") for c in columns])
