"""Longer views of stored bars: days, repaired layers, and scores against a symbol's own past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars import settings
from tickbars.schemas import BAR_COLUMNS

KEY = ["symbol", "exchange", "window_start"]


def one_bar_per_minute(bars: DataFrame) -> DataFrame:
    """Of re-emitted bars of one key the one with the highest remaining columns, in schema order."""
    rest = [c for c in BAR_COLUMNS if c not in KEY]
    return bars.groupBy(*KEY).agg(F.max(F.struct(*rest)).alias("_bar")).select(*KEY, "_bar.*").select(*BAR_COLUMNS)


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol, exchange and UTC date, with the close of its previous day with bars.

    The mean price weighs each minute by its ticks. Repeated input rows change nothing.
    """
    utc_date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("window_start") / 86_400_000_000).cast("int"))
    ticks = F.sum("tick_count")
    days = one_bar_per_minute(bars).groupBy("symbol", "exchange", utc_date.alias("trade_date")).agg(
        F.min_by("open_price", "window_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "window_start").alias("close_price"),
        F.try_divide(F.sum(F.col("avg_price") * F.col("tick_count")), ticks).alias("avg_price"),
        F.sum("total_volume").alias("total_volume"),
        ticks.alias("tick_count"),
    )
    before = Window.partitionBy("symbol", "exchange").orderBy("trade_date")  # one row per day
    move = F.col("close_price") - F.col("open_price")
    return days.select(
        "symbol", "exchange", "trade_date", "open_price", "high_price", "low_price", "close_price", "avg_price",
        F.lag("close_price").over(before).alias("previous_close"),
        F.round(move, 4).alias("price_change"),
        F.round(F.try_divide(move, F.col("open_price")) * 100, 4).alias("price_change_pct"),
        "total_volume", "tick_count",
    )


def replace_bars(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """All rebuilt bars, and the stored ones of every (symbol, exchange, minute) that has no rebuilt bar."""
    same = [stored[c].eqNullSafe(rebuilt[c]) for c in KEY]
    return rebuilt.select(*BAR_COLUMNS).unionByName(stored.join(rebuilt, same, "left_anti").select(*BAR_COLUMNS))


def _unit(value: Column) -> Column:
    """The power of ten in which (number of values * largest value) squared fits 38 digits; 1 for usual values."""
    reach = F.count("*") * F.max(F.abs(value.cast("double")))
    return F.pow(F.lit(10.0), F.greatest(F.lit(0.0), F.ceil(F.log10(reach)) - 18).cast("double"))


def _zscore(value: str, name: str) -> Column:
    """(x - mean) / sample deviation from exact whole-number sums of the earlier rows."""
    n, total, squares = F.col(f"_{name}_n"), F.col(f"_{name}_sum"), F.col(f"_{name}_squares")
    spread = (n * squares - total * total).cast("double")
    deviation = F.sqrt(spread / (n.cast("double") * (n.cast("double") - 1)))
    return F.when((n > 1) & (spread > 0), (F.col(value).cast("double") - total.cast("double") / n) / deviation)


def zscore_anomalies(bars: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Bars whose price move (either way) or volume (upwards) is far from the symbol's earlier bars.

    Bars of the same minute do not count for each other, exchanges are pooled, repeats count. Sums
    are kept per symbol and minute, so a task's window grows with minutes, not with bars. Moves are
    summed in millionths of a percent and volumes one by one; only where a symbol's sums of squares
    would not fit are its values rounded to a larger power of ten, which changes no score noticeably.
    """
    pct = F.col("price_change_pct")
    finite = ~F.isnan(pct) & (F.abs(pct) < float("inf"))
    move, volume = F.when(finite, F.round(pct * 1_000_000)), F.col("total_volume")
    units = bars.groupBy("symbol").agg(_unit(move).alias("_move_unit"), _unit(volume).alias("_volume_unit"))
    larger = F.round(volume.cast("double") / F.col("_volume_unit"))
    rows = bars.join(units, "symbol").withColumns({
        "_move": F.round(move / F.col("_move_unit")).cast("decimal(19,0)"),
        "_volume": F.when(F.col("_volume_unit") == 1, volume.cast("decimal(19,0)")).otherwise(larger.cast("decimal(19,0)")),
    })
    earlier = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    parts = {"n": lambda c: F.count(c).cast("decimal(10,0)"), "sum": F.sum, "squares": lambda c: F.sum(F.col(c) * F.col(c))}
    sums = {f"_{name}_{part}": f(f"_{name}") for name in ("move", "volume") for part, f in parts.items()}
    minutes = rows.groupBy("symbol", "window_start").agg(*[v.cast("decimal(38,0)").alias(k) for k, v in sums.items()])
    past = minutes.select("symbol", "window_start", *[F.sum(k).over(earlier).cast("decimal(38,0)").alias(k) for k in sums])
    scored = rows.join(past, ["symbol", "window_start"]).withColumns({
        "price_zscore": _zscore("_move", "move"), "volume_zscore": _zscore("_volume", "volume")})
    price = F.coalesce(F.abs("price_zscore") >= threshold, F.lit(False))
    volume = F.coalesce(F.col("volume_zscore") >= threshold, F.lit(False))
    kind = F.when(price & volume, settings.PRICE_AND_VOLUME).when(price, settings.PRICE).when(volume, settings.VOLUME)
    return scored.withColumn("anomaly_type", kind).where("anomaly_type IS NOT NULL").select(
        "symbol", "exchange", "window_start", "window_end", "price_change_pct", "total_volume", "price_zscore", "volume_zscore", "anomaly_type")
