"""Validity tests of ticks, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIRED_FIELDS = ("event_id", "symbol", "event_time")

# Reasons a tick is rejected by the Silver stage, in the order they are tested.
MISSING_EVENT_ID = "missing_event_id"
MISSING_SYMBOL = "missing_symbol"
MISSING_EVENT_TIME = "missing_event_time"
BAD_PRICE = "bad_price"
BAD_VOLUME = "bad_volume"
DUPLICATE = "duplicate"


def finite_positive(c: Column | str) -> Column:
    """True for a finite number above zero; false for null, NaN, infinities, 0 and negatives.

    Spark orders NaN above +Infinity, so ``c < inf`` is false for NaN too.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c > 0) & (c < F.lit(float("inf"))), F.lit(False))


def finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    inf = F.lit(float("inf"))
    return F.coalesce((c > -inf) & (c < inf), F.lit(False))


def has_fields(cols=REQUIRED_FIELDS) -> Column:
    """True when none of the named columns is null."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


def price_ok() -> Column:
    return finite_positive("price")


def volume_ok() -> Column:
    return F.coalesce(F.col("volume") >= 0, F.lit(False))


def valid_tick() -> Column:
    """A tick the Silver stage accepts: required fields present, sane price and volume.

    Null exchange or source and empty strings pass; zero volume passes.
    """
    return has_fields() & price_ok() & volume_ok()


def reject_reason() -> Column:
    """The first failing test of a tick, or null when it is valid."""
    return (
        F.when(F.col("event_id").isNull(), F.lit(MISSING_EVENT_ID))
        .when(F.col("symbol").isNull(), F.lit(MISSING_SYMBOL))
        .when(F.col("event_time").isNull(), F.lit(MISSING_EVENT_TIME))
        .when(~price_ok(), F.lit(BAD_PRICE))
        .when(~volume_ok(), F.lit(BAD_VOLUME))
    )
