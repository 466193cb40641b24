"""Declared schemas of every stored layer and message format."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
    "BOOLEAN": BooleanType(),
}


def struct(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` list; every field is nullable."""
    fields = [part.split() for part in ddl.split(",")]
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])

TICK_DDL = (
    "event_id STRING, symbol STRING, exchange STRING, price DOUBLE, "
    "volume BIGINT, event_time TIMESTAMP, source STRING"
)
BAR_DDL = (
    "symbol STRING, exchange STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, "
    "avg_price DOUBLE, price_change DOUBLE, price_change_pct DOUBLE, "
    "total_volume BIGINT, tick_count BIGINT"
)
ANOMALY_DDL = (
    "symbol STRING, exchange STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
    "open_price DOUBLE, close_price DOUBLE, price_change DOUBLE, price_change_pct DOUBLE, "
    "total_volume BIGINT, avg_volume DOUBLE, volume_ratio DOUBLE, anomaly_type STRING"
)
REJECTED_DDL = TICK_DDL + ", reason STRING"
DAILY_VOLUME_DDL = "symbol STRING, day_start TIMESTAMP, day_end TIMESTAMP, volume_sum BIGINT, bar_count BIGINT"
MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
QUOTE_DDL = (
    "ticker STRING, bar_time TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
    "close DOUBLE, volume DOUBLE, polled_at TIMESTAMP"
)
INSTRUMENT_DDL = (
    "instrument_id BIGINT, ticker STRING, symbol STRING, exchange STRING, "
    "company STRING, watched BOOLEAN"
)

TICK = struct(TICK_DDL)
BAR = struct(BAR_DDL)
ANOMALY = struct(ANOMALY_DDL)
REJECTED = struct(REJECTED_DDL)
DAILY_VOLUME = struct(DAILY_VOLUME_DDL)
MESSAGE = struct(MESSAGE_DDL)
QUOTE = struct(QUOTE_DDL)
INSTRUMENT = struct(INSTRUMENT_DDL)

TICK_COLUMNS = TICK.fieldNames()
BAR_COLUMNS = BAR.fieldNames()
ANOMALY_COLUMNS = ANOMALY.fieldNames()

# Stored tables of a tick warehouse folder and their schemas.
TABLES = {
    "tick_messages": MESSAGE,
    "bronze_ticks": TICK,
    "minute_bars": BAR,
    "anomaly_log": ANOMALY,
    "quote_polls": QUOTE,
    "instruments": INSTRUMENT,
}
