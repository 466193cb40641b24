"""Market tick analytics on Spark.

Decode keyed JSON tick messages, validate and deduplicate them in event time,
roll them into 1-minute OHLCV bars, flag unusual price and volume moves against
each symbol's history, and answer report and dashboard queries over the results.
Every step is a ``DataFrame -> DataFrame`` operator built from Spark's own
functions, usable on stored tables and inside checkpointed Structured Streaming
jobs.
"""

__version__ = "0.1.0"
