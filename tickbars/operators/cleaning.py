"""The Silver stage: validation, event-time lateness and deduplication of ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars import settings
from tickbars.functions import predicates as P
from tickbars.functions.ordering import TICK_PREFERENCE, TICK_PREFERENCE_PER_EXCHANGE
from tickbars.operators.selection import count_copies, expand_copies, keep_first
from tickbars.schemas import TICK_COLUMNS

DEDUP_KEYS = ("symbol", "event_time")
DEDUP_KEYS_PER_EXCHANGE = ("symbol", "exchange", "event_time")


def require_fields(ticks: DataFrame, cols: Sequence[str] = P.REQUIRED_FIELDS) -> DataFrame:
    """Drop ticks with a null required field; null exchange, source and empty strings pass."""
    return ticks.filter(P.has_fields(cols))


def require_ranges(ticks: DataFrame) -> DataFrame:
    """Keep finite prices above zero and volumes of at least zero."""
    return ticks.filter(P.price_ok() & P.volume_ok())


def valid_ticks(ticks: DataFrame) -> DataFrame:
    return require_ranges(require_fields(ticks))


def with_lateness(ticks: DataFrame, delay: str | None = settings.LATENESS, column: str = "event_time") -> DataFrame:
    """Declare the event-time watermark of a stream; rows behind it are dropped by the next stateful step.

    Tables have no arrival order, so on a table this changes nothing.
    """
    if delay is None or not ticks.isStreaming:
        return ticks
    return ticks.withWatermark(column, delay)


def dedup_ticks(
    ticks: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    prefer: Sequence[tuple[str, bool]] = TICK_PREFERENCE,
) -> DataFrame:
    """One tick per key.

    On a stream the first arrival wins and its key is remembered until the
    watermark passes it. On a table the tick lowest in ``prefer`` wins, so the
    result does not depend on file or shuffle order.
    """
    if ticks.isStreaming:
        return ticks.dropDuplicates(list(keys))
    return keep_first(ticks, keys, prefer)


def dedup_ticks_per_exchange(ticks: DataFrame) -> DataFrame:
    """Deduplicate with the exchange in the key, so simultaneous ticks on two exchanges both survive."""
    return dedup_ticks(ticks, DEDUP_KEYS_PER_EXCHANGE, TICK_PREFERENCE_PER_EXCHANGE)


def clean_ticks(ticks: DataFrame, delay: str | None = settings.LATENESS, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Validate, then deduplicate, so an invalid row neither claims a key nor moves the watermark."""
    return dedup_ticks(with_lateness(valid_ticks(ticks), delay), keys)


def rejected_ticks(ticks: DataFrame, keys: Sequence[str] = DEDUP_KEYS) -> DataFrame:
    """Every tick ``clean_ticks`` drops, with the first reason it fails.

    Invalid rows are labelled by a map-side filter. Valid rows that lose to
    another row of their key are 'duplicate'; of identical rows one is kept.
    Identical rows are counted rather than ranked, so a huge group of copies
    costs one aggregated row until the final expansion.
    """
    ticks = ticks.select(*TICK_COLUMNS)
    invalid = ticks.filter(~P.valid_tick()).withColumn("reason", P.reject_reason())
    valid = ticks.filter(P.valid_tick())
    copies = count_copies(valid)
    # The winner of a key is chosen among its distinct rows, which is the same
    # row as among all its rows, from input already collapsed by the count.
    kept = keep_first(copies.drop("_copies"), keys, TICK_PREFERENCE)
    rest = [c for c in TICK_COLUMNS if c not in keys]
    winner = kept.select(*keys, F.struct(*rest).alias("_kept"))
    losers = (
        copies.join(winner, list(keys), "inner")
        .withColumn("_copies", F.col("_copies") - F.struct(*rest).eqNullSafe(F.col("_kept")).cast("long"))
        .filter(F.col("_copies") > 0)
        .select(*TICK_COLUMNS, "_copies")
    )
    duplicates = expand_copies(losers).withColumn("reason", F.lit(P.DUPLICATE))
    return invalid.unionByName(duplicates)
