"""What anomalies lead to, and how complete and how far off trend the stored bars are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import settings
from tickbars.functions.predicates import finite, finite_positive
from tickbars.operators.history import one_bar_per_minute
from tickbars.schemas import ANOMALY_COLUMNS

MINUTE_MICROS = 60_000_000


def anomaly_alerts(anomalies: DataFrame, quiet_minutes: int = 10) -> DataFrame:
    """One alert per burst of a symbol's anomalies: each begins at most ``quiet_minutes`` after the one before.

    Exchanges are pooled, repeated records count once, and non-finite moves and ratios are ignored.
    """
    by_time = Window.partitionBy("symbol").orderBy("window_start")
    start = F.unix_micros("window_start")
    pause = start - F.lag(start).over(by_time) > quiet_minutes * MINUTE_MICROS
    marked = anomalies.select(*ANOMALY_COLUMNS).distinct().withColumn("_new", F.coalesce(pause, F.lit(True)).cast("long"))
    bursts = marked.withColumn("_burst", F.sum("_new").over(by_time))  # records of one minute share their sum
    move, ratio = F.col("price_change_pct"), F.col("volume_ratio")
    of = lambda kind: F.count_if(F.col("anomaly_type").isin(kind, settings.PRICE_AND_VOLUME))
    return bursts.groupBy("symbol", "_burst").agg(
        F.min("window_start").alias("alert_start"),
        F.max("window_end").alias("alert_end"),
        F.count("*").alias("anomaly_count"),
        of(settings.PRICE).alias("price_anomalies"),
        of(settings.VOLUME).alias("volume_anomalies"),
        F.max(F.when(finite(move), F.struct(F.abs(move).alias("size"), move.alias("move"))))["move"].alias("largest_move_pct"),
        F.max(F.when(finite(ratio), ratio)).alias("largest_volume_ratio"),
    ).drop("_burst")


def anomaly_aftermath(anomalies: DataFrame, bars: DataFrame, horizons: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """The last bar within each horizon (minutes) after every distinct anomaly, and the change of the close until then.

    Anomalies and bars meet by symbol, exchange and stretches as long as the longest horizon, so a
    busy symbol is spread over its history.
    """
    stretch = max(horizons) * MINUTE_MICROS
    number = lambda c: F.floor(F.unix_micros(c) / stretch)
    records = anomalies.select(*ANOMALY_COLUMNS).distinct()
    asked = records.withColumn("_stretch", F.explode(F.array(number("window_start"), number("window_start") + 1)))
    later = one_bar_per_minute(bars).select(F.col("symbol").alias("_s"), F.col("exchange").alias("_e"), F.col("window_start").alias("_start"),
                                            F.col("close_price").alias("_close"), number("window_start").alias("_n"))
    wait = F.unix_micros("_start") - F.unix_micros("window_start")
    met = asked.join(later, asked["symbol"].eqNullSafe(later["_s"]) & asked["exchange"].eqNullSafe(later["_e"]) & (F.col("_stretch") == F.col("_n"))
                     & (wait > 0) & (wait <= stretch), "left")
    last = [F.max(F.when(wait <= h * MINUTE_MICROS, F.struct("_start", "_close"))).alias(f"_{h}") for h in horizons]
    found = met.groupBy(*ANOMALY_COLUMNS).agg(*last)
    each = F.explode(F.array(*[F.struct(F.lit(h).alias("minutes"), F.col(f"_{h}").alias("bar")) for h in horizons]))
    close, then = F.col("close_price"), F.col("_h.bar._close")
    return found.withColumn("_h", each).select(
        "symbol", "exchange", "window_start", "anomaly_type", "price_change_pct", "close_price",
        F.col("_h.minutes").alias("horizon_minutes"), F.col("_h.bar._start").alias("later_start"), then.alias("later_close"),
        F.when(close != 0, (then - close) / close * 100).alias("later_change_pct"))


def mean_aftermath(aftermath: DataFrame) -> DataFrame:
    """Mean later change per anomaly type and horizon, over the anomalies that have a later bar."""
    change = F.col("later_change_pct")
    return aftermath.groupBy("anomaly_type", "horizon_minutes").agg(
        F.count("*").alias("anomalies"), F.count(change).alias("with_later_bar"), F.avg(F.when(finite(change), change)).alias("mean_change_pct"))


def bar_coverage(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Market minutes without a bar, and the longest run of them, for each watched instrument and UTC date.

    A market minute is one in which any symbol has a bar. A date's minutes are numbered; a gap lies
    between two neighbouring numbers of an instrument's bars.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("window_start") / 86_400_000_000).cast("int"))
    minutes = bars.select("window_start").distinct().groupBy(day.alias("trade_date")).agg(F.array_sort(F.collect_list("window_start")).alias("minutes"))
    numbered = minutes.select("trade_date", F.posexplode("minutes").alias("place", "window_start"))
    present = bars.select("symbol", "window_start").distinct().join(numbered, "window_start")
    present = present.groupBy("symbol", "trade_date").agg(F.array_sort(F.collect_list(F.col("place") + 1)).alias("places"))  # at most a day's minutes
    # Every date's minutes stand in one short list, which each instrument is given.
    calendar = minutes.agg(F.collect_list(F.struct("trade_date", "minutes"))).scalar()
    days = instruments.where("watched").select("instrument_id", "symbol", F.explode(calendar).alias("day")).select("instrument_id", "symbol", "day.*")
    joined = days.join(present, ["symbol", "trade_date"], "left")
    count, places = F.size("minutes"), F.coalesce("places", F.array().cast("array<int>"))
    gaps = F.zip_with(F.concat(F.array(F.lit(0)), places), F.concat(places, F.array(count + 1)),
                      lambda a, b: F.struct((b - a - 1).alias("size"), (-a).alias("before")))
    longest = F.array_max(gaps)  # of equal gaps the earliest
    return joined.withColumn("_gap", longest).select(
        "instrument_id", "symbol", "trade_date", count.cast("long").alias("market_minutes"), F.size(places).cast("long").alias("bar_minutes"),
        F.col("_gap.size").cast("long").alias("longest_gap"), F.when(F.col("_gap.size") > 0, F.get("minutes", -F.col("_gap.before"))).alias("gap_start"))


def symbol_correlations(bars: DataFrame) -> DataFrame:
    """How closely the minute moves of every two symbols follow each other: Pearson's correlation over their common minutes.

    A symbol's move is the mean change of its distinct bars of a minute, exchanges pooled and
    non-finite changes left out. The correlation is null with fewer than two common minutes, or
    where one of the symbols always moved alike. Each task sums up its minutes by pair before
    pairs are shuffled.
    """
    change = F.col("price_change_pct")
    # Summed in ascending order, equal changes always have equal means.
    total = F.aggregate(F.array_sort(F.collect_list(change)), F.lit(0.0), lambda a, x: a + x)
    moves = bars.distinct().where(finite(change)).groupBy("symbol", "window_start").agg((total / F.count(change)).alias("move"))
    # Moves are measured in their symbol's largest one, as squares of very large or small ones leave a double's range.
    largest = moves.groupBy("symbol").agg(F.max(F.abs("move")).alias("largest"))
    scaled = moves.join(largest, "symbol").withColumn("scaled", F.when(F.col("largest") > 0, F.col("move") / F.col("largest")).otherwise(0.0))
    one, other = ([F.col("symbol").alias(f"symbol_{x}"), "window_start", F.col("move").alias(f"_{x}"), F.col("scaled").alias(f"_scaled_{x}")] for x in "ab")
    pairs = scaled.select(*one).join(scaled.select(*other), "window_start").where("symbol_a < symbol_b")
    varied = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    # F.corr fails on moves that are all alike.
    together = F.try_divide(F.covar_pop("_scaled_a", "_scaled_b"), F.stddev_pop("_scaled_a") * F.stddev_pop("_scaled_b"))
    within = F.when(varied & together.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together)))
    return pairs.groupBy("symbol_a", "symbol_b").agg(F.count("*").alias("common_minutes"), within.alias("correlation"))


def _over(keys: Sequence[str], first: int) -> Window:
    return Window.partitionBy(*keys).orderBy("window_start").rowsBetween(first, 0)


def bar_indicators(bars: DataFrame, n: int = 20) -> DataFrame:
    """Moving average of the last ``n`` closes, the close's deviation from it, and the deviation of the log returns among them.

    One bar counts per symbol, exchange and minute; closes that are not finite and above 0 are left out.
    """
    if n < 2:
        raise ValueError("a span needs two bars or more")
    keys, close = ("symbol", "exchange"), F.col("close_price")
    kept = one_bar_per_minute(bars).where(finite_positive(close)).select(*keys, "window_start", "close_price")
    span: Column = F.log(close / F.lag(close).over(Window.partitionBy(*keys).orderBy("window_start")))
    average = F.col("moving_average")
    return kept.withColumn("_return", span).select(
        *keys, "window_start", "close_price",
        F.count("*").over(_over(keys, 1 - n)).alias("span_bars"),
        F.avg(close).over(_over(keys, 1 - n)).alias("moving_average"),
        F.stddev_samp("_return").over(_over(keys, 2 - n)).alias("volatility"),
    ).select(*keys, "window_start", "close_price", "span_bars", "moving_average", ((close - average) / average * 100).alias("deviation_pct"), "volatility")
