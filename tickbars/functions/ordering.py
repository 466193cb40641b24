"""Total orders used to pick or rank rows deterministically.

Each order lists every column, so ties between different rows never leave the
result to file or shuffle order; rows equal in every column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.schemas import ANOMALY_COLUMNS, BAR_COLUMNS


def _rest(columns, used):
    return [c for c in columns if c not in used]


def recency(columns=BAR_COLUMNS, by_symbol: bool = False) -> list[Column]:
    """Newest first: window_start, symbol, exchange, then the other columns, all descending.

    Nulls sort lowest, that is last. ``by_symbol`` drops symbol for orders
    that run inside one symbol.
    """
    lead = ["window_start", "exchange"] if by_symbol else ["window_start", "symbol", "exchange"]
    used = set(lead) | ({"symbol"} if by_symbol else set())
    return [F.col(c).desc_nulls_last() for c in lead + _rest(columns, used)]


def anomaly_recency(by_symbol: bool = False) -> list[Column]:
    return recency(ANOMALY_COLUMNS, by_symbol)


def ranking(measure: str, columns=BAR_COLUMNS) -> list[Column]:
    """Largest ``measure`` first (nulls last), then symbol, exchange, window_start and the rest ascending."""
    lead = ["symbol", "exchange", "window_start"]
    return [F.col(measure).desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in lead + _rest(columns, set(lead) | {measure})
    ]


# Which tick of a repeated key survives: lowest event_id (nulls last), then the
# lowest exchange, price, volume and source (nulls first). Spark orders NaN
# above every number.
TICK_PREFERENCE = (
    ("event_id", True),
    ("exchange", False),
    ("price", False),
    ("volume", False),
    ("source", False),
)

# The same with the exchange in the key.
TICK_PREFERENCE_PER_EXCHANGE = tuple(p for p in TICK_PREFERENCE if p[0] != "exchange")

# Newest quote of a ticker: greatest bar_time, then polled_at, close, volume.
QUOTE_PREFERENCE = ("bar_time", "polled_at", "close", "volume")
