"""Aggregates and checks over clean ticks (with their record coordinates).

All aggregates here are hash aggregates with map-side partial aggregation:
a hot symbol produces one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import order_key, seconds_between


def _ohlc(ticks: DataFrame, period) -> DataFrame:
    # Room for 100,000 partitions and 10**15 records in each.
    order = order_key("timestamp", ("partition", 5), ("offset", 15))
    return ticks.where(F.col("timestamp").isNotNull()).groupBy("symbol", period).agg(
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
    )


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute OHLC bars per symbol from ticks with an event time."""
    bars = _ohlc(ticks, F.date_trunc("minute", "timestamp").alias("minute"))
    return bars.select("symbol", "minute", "ticks", "open", "high", "low", "close")


def symbol_daily_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC day: tick count, first, last, lowest and highest price."""
    bars = _ohlc(ticks, F.to_date("timestamp").alias("day"))
    return bars.select(
        "symbol", "day", "ticks", F.col("open").alias("first_price"), F.col("close").alias("last_price"), "low", "high"
    )


def with_lag(ticks: DataFrame) -> DataFrame:
    """Ticks with an event time and their delivery lag in seconds."""
    return ticks.where(F.col("timestamp").isNotNull()).withColumn(
        "lag_seconds", seconds_between("timestamp", "broker_ts")
    )


def delivery_lag_by_symbol(ticks: DataFrame, late_after_seconds: float = 600.0) -> DataFrame:
    """Exact delay statistics between poll time and arrival, per symbol."""
    return with_lag(ticks).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
        F.avg("lag_seconds").alias("mean_lag"),
        F.min("lag_seconds").alias("min_lag"),
        F.max("lag_seconds").alias("max_lag"),
        F.count(F.when(F.col("lag_seconds") > late_after_seconds, 1)).cast("bigint").alias("late_ticks"),
    )


def late_messages(ticks: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Ticks that reached the topic more than ``threshold_seconds`` after their poll time."""
    return with_lag(ticks).where(F.col("lag_seconds") > F.lit(threshold_seconds)).select(
        "partition", "offset", "symbol", F.col("timestamp").alias("event_ts"), "broker_ts", "lag_seconds"
    )


def delisted_symbol_ticks(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Ticks of delisted securities dated at or after the delisting day (UTC)."""
    delisted = securities.where(F.col("delisted_on").isNotNull()).select("symbol", "delisted_on")
    joined = ticks.where(F.col("timestamp").isNotNull()).join(delisted, "symbol", "inner")
    return joined.where(F.col("timestamp") >= F.col("delisted_on").cast("timestamp")).select(
        "partition", "offset", "symbol", F.col("timestamp").alias("event_ts"), "delisted_on"
    )


def unknown_symbols(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Symbols of valid ticks that are not listed, with counts and time range."""
    listed = securities.select("symbol").distinct()
    unknown = ticks.join(listed, "symbol", "left_anti").groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("tick_count"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    cleaned = securities.select(F.col("symbol").alias("_listed")).distinct()
    return unknown.join(cleaned, normalize_symbol("symbol") == F.col("_listed"), "left").select(
        "symbol", "tick_count", "first_ts", "last_ts", F.col("_listed").isNotNull().alias("listed_after_cleanup")
    )


# A market_timestamp that names a bar: 'yyyy-MM-dd HH:mm:ss' plus a UTC offset.
BAR_LABEL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"


def bars_vs_ticks(ticks: DataFrame, current_bars: DataFrame) -> DataFrame:
    """Compare each tick that names a minute bar with that bar's close in cents.

    A tick names a bar when its market_timestamp is a local date-time with an
    offset and its clock time is not midnight (midnight labels daily bars).
    A label with an impossible date names no bar.
    """
    named = ticks.where(
        F.col("market_timestamp").rlike(BAR_LABEL_PATTERN)
        & (F.substring("market_timestamp", 12, 8) != F.lit("00:00:00"))
    ).withColumn("bar_ts", F.substring("market_timestamp", 1, 19).try_cast("timestamp_ntz"))
    bars = current_bars.select("symbol", "bar_ts", round_cents("close").alias("bar_close_cents"))
    joined = named.join(bars, ["symbol", "bar_ts"], "inner")
    matched = F.coalesce(F.abs(F.col("price") - F.col("bar_close_cents")) < F.lit(0.005), F.lit(False))
    return joined.select(
        "partition", "offset", "symbol", "market_timestamp", "price", "bar_close_cents", matched.alias("matched")
    )


def daily_symbol_coverage(ticks: DataFrame, securities: DataFrame) -> DataFrame:
    """Per UTC day with valid timed ticks: securities listed that day, those
    of them with at least one tick, and the covered share.

    A security is listed on day d when listed_on <= d and delisted_on is
    null or after d. The listed count of each day is a running sum over
    listing (+1) and delisting (-1) events in date order, so no day is
    paired with every security.
    """
    from pyspark.sql import Window

    listed = securities.select("symbol", "listed_on", "delisted_on")
    days_symbols = ticks.where(F.col("timestamp").isNotNull()).select("symbol", F.to_date("timestamp").alias("day")).distinct()
    covered = (
        days_symbols.join(listed, "symbol", "inner")
        .where((F.col("listed_on") <= F.col("day")) & (F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("day"))))
        .groupBy("day")
        .agg(F.count(F.lit(1)).cast("bigint").alias("ticked_symbols"))
    )
    days = days_symbols.select("day").distinct()
    events = securities.select(F.col("listed_on").alias("day"), F.lit(1).alias("_d")).unionByName(
        securities.where(F.col("delisted_on").isNotNull()).select(F.col("delisted_on").alias("day"), F.lit(-1).alias("_d"))
    )
    # One row per tick day and per listing event: bounded by the calendar
    # and the universe, so one ordered pass suffices.
    timeline = days.select("day", F.lit(0).alias("_d"), F.lit(True).alias("_is_day")).unionByName(
        events.withColumn("_is_day", F.lit(False))
    )
    running = F.sum("_d").over(Window.orderBy("day", "_is_day").rowsBetween(Window.unboundedPreceding, 0))
    listed_per_day = timeline.withColumn("listed_symbols", running.cast("bigint")).where("_is_day").select("day", "listed_symbols")
    return listed_per_day.join(covered, "day", "left").select(
        "day",
        "listed_symbols",
        F.coalesce("ticked_symbols", F.lit(0)).cast("bigint").alias("ticked_symbols"),
        F.when(F.col("listed_symbols") > 0, F.coalesce("ticked_symbols", F.lit(0)) / F.col("listed_symbols")).alias("coverage"),
    )
