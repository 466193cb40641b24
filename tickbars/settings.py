"""Default parameters of the tick flow."""

# Bar width and the event-time lateness allowed before a window closes.
BAR_WIDTH = "1 minute"
LATENESS = "10 minutes"

# Batches of the anomaly stream after which their stored daily volumes are added up.
VOLUME_BATCHES = 100

# Anomaly thresholds: absolute percentage move of a bar, and bar volume over
# the symbol's historical mean bar volume.
PRICE_MOVE_PCT = 1.0
VOLUME_RATIO = 3.0

# Anomaly labels.
PRICE = "PRICE"
VOLUME = "VOLUME"
PRICE_AND_VOLUME = "PRICE_AND_VOLUME"

# Streaming trigger of every stage.
TRIGGER = "10 seconds"

# Topic the producer publishes ticks to, and how listed tickers name symbols.
TICK_TOPIC = "market_ticks"
TICKER_SUFFIX = ".NS"
LISTING_EXCHANGE = "NSE"
QUOTE_SOURCE = "quote_poller"

# Dashboard row limits.
DEFAULT_ROWS = 30
LATEST_RECORDS_ROWS = 10
SNAPSHOT_ROWS = 100
TOP_ROWS = 10
