"""Batch backfills: the tick flow run over stored tables, every window included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import anomalies as A
from tickbars.operators import bars as B
from tickbars.operators import cleaning as C
from tickbars.operators import ingest as I
from tickbars.operators import quality as Q
from tickbars.operators.history import replace_bars
from tickbars.schemas import BAR, REJECTED
from tickbars.session import fresh_folder, materialize
from tickbars.sources.tables import read_layer, read_table


def _ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_ticks")


def _decoded(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return I.decode_ticks(read_table(spark, root, "tick_messages"), keep)


def _quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    quotes = I.only_watched(read_table(spark, root, "quote_polls"), read_table(spark, root, "instruments"))
    return I.quotes_to_ticks(quotes)


def dedup_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ticks, one per (symbol, event_time), without validation; lowest event_id wins."""
    return C.dedup_ticks(_ticks(spark, root))


def dedup_ticks_per_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ticks, one per (symbol, exchange, event_time), without validation."""
    return C.dedup_ticks_per_exchange(_ticks(spark, root))


def clean_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Table form of the Silver stage over Bronze ticks."""
    return C.clean_ticks(_ticks(spark, root), delay=None)


def rejected_ticks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine: every Bronze row the Silver stage drops, with its first failing reason.

    The rows are written as a quarantine layer at ``out`` (a fresh folder
    under the checkpoint folder by default), which is returned.
    """
    out = out or fresh_folder(spark, "quarantine")
    C.rejected_ticks(_ticks(spark, root)).write.mode("errorifexists").parquet(out)
    return read_layer(spark, out, REJECTED)


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each stage of the tick flow over Bronze ticks."""
    return Q.stage_counts(_ticks(spark, root))


def bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """1-minute OHLCV bars from Bronze ticks after validation and deduplication."""
    return B.build_bars(C.clean_ticks(_ticks(spark, root), delay=None))


def bars_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """1-minute bars from the raw topic records: decode, validate, deduplicate, aggregate."""
    return B.build_bars(C.clean_ticks(_decoded(spark, root), delay=None))


def bars_from_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The shipped feed end to end: polls of watched tickers become ticks, then bars."""
    return B.build_bars(C.clean_ticks(_quote_ticks(spark, root), delay=None))


def anomalies_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ticks to bars, each bar scored against all earlier bars of its symbol.

    The bars are materialized once, since scoring reads them twice.
    """
    return A.detect_anomalies(materialize(bars_from_ticks(spark, root)), distinct=True)


def anomalies_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records to bars, each bar scored against all earlier bars of its symbol.

    The bars are materialized once, since scoring reads them twice.
    """
    return A.detect_anomalies(materialize(bars_from_messages(spark, root)), distinct=True)


def detect_anomalies_expanding(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar scored against all earlier stored bars of its symbol."""
    return A.detect_anomalies(read_table(spark, root, "minute_bars"))


def detect_anomalies_cutoff(spark: SparkSession, root: str, batch_start: str = "2026-03-06T00:00:00Z") -> DataFrame:
    """The stored bars from ``batch_start`` on, scored as one micro-batch against all stored bars."""
    bars = read_table(spark, root, "minute_bars")
    batch = bars.filter(F.col("window_start") >= F.lit(batch_start).cast("timestamp"))
    return A.detect_anomalies(batch, history=bars)


def volume_baseline(spark: SparkSession, root: str, cutoff: str = "2026-03-05T00:00:00Z") -> DataFrame:
    """Each symbol's mean stored bar volume before ``cutoff``."""
    return A.volume_baseline(read_table(spark, root, "minute_bars"), F.lit(cutoff).cast("timestamp"))


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Newest quote of each watched ticker."""
    return I.latest_quotes(read_table(spark, root, "quote_polls"), read_table(spark, root, "instruments"))


def late_tick_report(spark: SparkSession, root: str, delay_minutes: int = 10) -> DataFrame:
    """Topic records at or behind the watermark of the records that arrived before them."""
    decoded = _decoded(spark, root, keep=("partition", "offset", "timestamp"))
    return Q.late_tick_report(decoded, delay_minutes)


def backfill_stored_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild bars from Bronze and let them replace stored bars of the same minute, in a new bars layer at ``out``."""
    out = out or fresh_folder(spark, "bars-repaired")
    replace_bars(read_table(spark, root, "minute_bars"), bars_from_ticks(spark, root)).write.parquet(out)
    return spark.read.schema(BAR).parquet(out)
