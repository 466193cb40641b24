"""The stream stages and their chaining through stored layers.

topic -> Bronze (decode, keep every message) -> Silver (validate, watermark,
deduplicate) -> bars (closed 1-minute windows) -> anomalies (each micro-batch
scored against the stored bars). Beside them, a quarantine stage keeps the
invalid Bronze rows. Each stage is its own query with its own checkpoint, so each
can be restarted and resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickbars import settings
from tickbars.functions.predicates import reject_reason, valid_tick
from tickbars.operators.anomalies import attach_baseline, daily_volume, detect_anomalies, rolled_baseline_sums, score
from tickbars.operators.bars import stream_bars
from tickbars.operators.cleaning import clean_ticks
from tickbars.operators.ingest import decode_ticks
from tickbars.schemas import BAR, DAILY_VOLUME, TICK
from tickbars.sources.layers import append_batch, read_batches, read_layer_stream, write_layer_stream


def bronze(messages: DataFrame) -> DataFrame:
    """Topic records to the seven Bronze columns; every message gives one row."""
    return decode_ticks(messages)


def silver(ticks: DataFrame, delay: str = settings.LATENESS) -> DataFrame:
    """Validate, declare the watermark, then deduplicate on (symbol, event_time)."""
    return clean_ticks(ticks, delay)


def quarantine(ticks: DataFrame) -> DataFrame:
    """Bronze rows the Silver stage rejects as invalid, with the first failing reason.

    A map-only filter, so it runs on a stream beside Silver without state.
    Rows dropped as repeated keys are not listed here: a stream forgets them
    as soon as it drops them; the table form ``rejected_ticks`` lists them too.
    """
    return ticks.filter(~valid_tick()).withColumn("reason", reject_reason())


def closed_bars(silver_ticks: DataFrame, width: str = settings.BAR_WIDTH, delay: str | None = settings.LATENESS) -> DataFrame:
    """Bars emitted once the watermark passes their end; ``delay=None`` reuses an upstream watermark."""
    return stream_bars(silver_ticks, width, delay)


def clean_bars(ticks: DataFrame, width: str = settings.BAR_WIDTH, delay: str = settings.LATENESS) -> DataFrame:
    """Validation, deduplication and closed bars in one query, under one watermark."""
    return closed_bars(silver(ticks, delay), width, delay=None)


def volumes_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Daily volumes per symbol of the bars in all batches before ``batch_id``, as ``store_volumes`` has kept them.

    There are a few rows per symbol and day: one that adds up older batches, and one for each later batch.
    """
    base = max(batch_id - 1, 0) // settings.VOLUME_BATCHES * settings.VOLUME_BATCHES
    older = read_batches(spark, f"{path}/sums", DAILY_VOLUME, base, base + 1)
    return older.unionByName(read_batches(spark, f"{path}/batches", DAILY_VOLUME, base, batch_id))


def store_volumes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Keep a batch's daily volumes under its number, and now and then the sum of all before it.

    A replayed batch writes the same again, and a late bar counts from its own batch on.
    """
    append_batch(daily_volume(batch), f"{path}/batches", batch_id)
    if batch_id and batch_id % settings.VOLUME_BATCHES == 0:
        sums = [F.sum(c).alias(c) for c in ("volume_sum", "bar_count")]
        before = volumes_before(batch.sparkSession, path, batch_id).groupBy("symbol", "day_start", "day_end").agg(*sums)
        append_batch(before, f"{path}/sums", batch_id)


def start_anomalies(
    bars: DataFrame,
    history_path: str,
    out_path: str,
    checkpoint: str,
    trigger: str = settings.TRIGGER,
    available_now: bool = False,
    price_pct: float = settings.PRICE_MOVE_PCT,
    volume_ratio: float = settings.VOLUME_RATIO,
    volumes_path: str | None = None,
) -> StreamingQuery:
    """Score every non-empty micro-batch of bars against the stored bars and store its anomalies.

    The baseline is the stored history before the batch's earliest window.
    With ``volumes_path``, a folder of this stream's own, the stream keeps daily
    volumes of the bars it has seen there: a baseline then reads these, and
    stored bars only of the day that the batch begins in. Each batch is
    written under its batch number, so a replayed batch replaces its own rows
    instead of adding them again.
    """
    spark = bars.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            start = batch.agg(F.unix_micros(F.min("window_start"))).first()[0]
            if volumes_path:
                store_volumes(batch, volumes_path, batch_id)
            if start is None:
                return
            history = spark.read.schema(BAR).parquet(history_path)
            if volumes_path:
                baseline = rolled_baseline_sums(history, volumes_before(spark, volumes_path, batch_id), F.timestamp_micros(F.lit(start)))
                anomalies = score(attach_baseline(batch, baseline), price_pct, volume_ratio)
            else:
                anomalies = detect_anomalies(batch, history, price_pct, volume_ratio)
            append_batch(anomalies, out_path, batch_id)
        finally:
            batch.unpersist()

    writer = bars.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


@dataclass(frozen=True)
class LayerPaths:
    """Where the chained stages keep their layers and checkpoints, and the queries still running."""

    root: str
    queries: list[StreamingQuery] = field(default_factory=list)

    def layer(self, name: str) -> str:
        return f"{self.root}/layers/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def run_stages(
    messages: DataFrame,
    root: str,
    trigger: str = settings.TRIGGER,
    available_now: bool = True,
) -> LayerPaths:
    """Run topic-to-Bronze, Bronze-to-Silver, Silver-to-bars and bars-to-anomalies as four stream queries.

    ``messages`` is a stream of topic records, from ``read_topic`` or ``read_topic_folder``. A fifth query writes the invalid
    Bronze rows to a quarantine layer beside Silver. Called again with the same ``root``, all stages resume.

    With ``available_now`` the stages drain one after another, since each sees
    only what its source held when it started; otherwise all of them keep running
    on ``trigger`` and the caller stops them through ``LayerPaths.queries``.
    """
    spark, paths = messages.sparkSession, LayerPaths(root)

    def go(q: StreamingQuery) -> None:
        if available_now:
            q.awaitTermination()
        else:
            paths.queries.append(q)

    go(write_layer_stream(bronze(messages), paths.layer("bronze"), paths.checkpoint("bronze"), trigger, available_now))
    ticks = read_layer_stream(spark, paths.layer("bronze"), TICK)
    go(write_layer_stream(silver(ticks), paths.layer("silver"), paths.checkpoint("silver"), trigger, available_now))
    rejected = quarantine(read_layer_stream(spark, paths.layer("bronze"), TICK))
    go(write_layer_stream(rejected, paths.layer("quarantine"), paths.checkpoint("quarantine"), trigger, available_now))
    clean = read_layer_stream(spark, paths.layer("silver"), TICK)
    go(write_layer_stream(closed_bars(clean), paths.layer("bars"), paths.checkpoint("bars"), trigger, available_now))
    bars = read_layer_stream(spark, paths.layer("bars"), BAR)
    go(
        start_anomalies(
            bars, paths.layer("bars"), paths.layer("anomalies"), paths.checkpoint("anomalies"), trigger, available_now,
            volumes_path=paths.layer("volumes"),
        )
    )
    return paths


def state_counts(query: StreamingQuery) -> dict[str, int]:
    """Rows that a finished stateful query has stored keys for, and rows that its watermark has dropped."""
    found = [op for p in query.recentProgress for op in p.stateOperators]
    return {"stored": sum(op.numRowsUpdated for op in found), "dropped_late": sum(op.numRowsDroppedByWatermark for op in found)}
