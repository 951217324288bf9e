"""Tables of one row per symbol and trading day: complete closes and range forecasts.

Bars and ticks are reduced to days by partial aggregation first. What is then ordered by
day is bounded by the calendar for each symbol, however often the symbol trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import is_finite, round_cents
from quoteline.functions.times import order_key
from quoteline.session import checkpoint_dir


def _usable_cents(price) -> Column:
    """The price in cents if it is finite and above zero, else null."""
    cents = round_cents(price)
    return F.when(is_finite(cents) & (cents > 0), cents)


def complete_closes(daily: DataFrame, ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """A close for every security on every trading day of its exchange while it is listed.

    A trading day is one on which any of the exchange's securities has a bar. ``source`` tells where
    the close comes from: the day's bars (``bar``), else the day's last tick by event time (``tick``), else the
    security's previous day (``carried``). Days before the first close are left out. ``daily`` holds
    daily bars, ``ticks`` clean ticks with their topic partition and offset.
    """
    checkpoint_dir(daily.sparkSession)
    # Read twice, for the calendar and for the closes.
    closes = daily.select("symbol", "day", _usable_cents("close").alias("bar")).checkpoint(eager=True)
    calendar = closes.join(securities.select("symbol", "exchange"), "symbol").select("exchange", "day").distinct()
    listed = (F.col("day") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("day") < F.col("delisted_on")))
    grid = securities.join(calendar, "exchange").where(listed).select("symbol", "day", F.col("day").cast("string").alias("day_text"))
    last_ticks = (
        ticks.select("symbol", "timestamp", "partition", "offset", F.left("market_timestamp", F.lit(10)).alias("day_text"), _usable_cents("price").alias("cents"))
        .where("cents is not null and timestamp is not null")
        .groupBy("symbol", "day_text")
        .agg(F.max_by("cents", order_key("timestamp", ("partition", 5), ("offset", 15))).alias("tick"))
    )
    found = grid.join(closes, ["symbol", "day"], "left").join(last_ticks, ["symbol", "day_text"], "left")
    so_far = Window.partitionBy("symbol").orderBy("day")
    source = F.when(F.col("bar").isNotNull(), "bar").when(F.col("tick").isNotNull(), "tick").otherwise("carried")
    close = F.last(F.coalesce("bar", "tick"), ignorenulls=True).over(so_far)
    return found.select("symbol", "day", close.alias("close"), source.alias("source")).where("close is not null")


def daily_ranges(daily: DataFrame) -> DataFrame:
    """ln(high / low) of every daily bar whose high and low are finite and above zero."""
    usable = is_finite("high") & is_finite("low") & (F.col("high") > 0) & (F.col("low") > 0)
    return daily.where(usable).select("symbol", "day", F.log(F.col("high") / F.col("low")).alias("range"))


def forecast_ranges(daily: DataFrame, days: int = 60) -> DataFrame:
    """Each day's range next to its forecast: the median of the symbol's last ``days`` ranges before that day.

    The median passes over single wild days, such as those with a bad quote in them. A symbol's first
    range has no forecast and is left out.
    """
    before = Window.partitionBy("symbol").orderBy("day").rowsBetween(-days, -1)
    forecast = F.percentile("range", F.lit(0.5)).over(before)
    ranges = daily_ranges(daily).select("symbol", "day", F.col("range").alias("actual"), forecast.alias("forecast"))
    return ranges.where("forecast is not null")
