"""Reports over the landed tick table: replays, loads, reconciliation, spellings.

A *message* is the tuple (symbol, price, timestamp, market_timestamp).
Spark's grouping treats null as equal to null and NaN as equal to NaN, which
is exactly the message equality, so all of these are plain aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import ts_literal
from quoteline.operators.watchlist import watched_symbols
from quoteline.schemas import MESSAGE_COLUMNS


def dedupe_landed(landed: DataFrame) -> DataFrame:
    """One row per distinct message: first (non-null) processing time and landings."""
    return landed.groupBy(*MESSAGE_COLUMNS).agg(
        F.min("processing_time").alias("first_processing_time"),
        F.count(F.lit(1)).cast("bigint").alias("landings"),
    )


def replay_counts(landed: DataFrame) -> DataFrame:
    """How many messages were landed once, twice, three times..."""
    per_message = landed.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("landings"))
    return per_message.groupBy("landings").agg(F.count(F.lit(1)).cast("bigint").alias("messages")).select(
        "landings", "messages", (F.col("landings") * F.col("messages")).cast("bigint").alias("rows")
    )


def landing_runs(landed: DataFrame) -> DataFrame:
    """Per load (distinct processing_time): rows, messages, replayed rows, copies.

    A row is replayed when its message also occurs in an earlier load. Rows
    are first counted per (message, load) with partial aggregation, so a
    message copied any number of times becomes one row per load; the
    window that finds each message's first load then holds one row per
    load of that message.
    """
    loads = landed.where(F.col("processing_time").isNotNull())
    per_load = loads.groupBy(*MESSAGE_COLUMNS, "processing_time").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("processing_time").over(Window.partitionBy(*MESSAGE_COLUMNS))
    flagged = per_load.withColumn("_replayed", F.col("processing_time") > first)
    out = flagged.groupBy("processing_time").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("_replayed"), F.col("_n"))), F.lit(0)).cast("bigint").alias("replayed_rows"),
    )
    return out.withColumn("copies_in_load", (F.col("rows") - F.col("messages")).cast("bigint"))


def message_key(df: DataFrame) -> DataFrame:
    """The columns that identify a message across the topic and the table:
    symbol, timestamp, market_timestamp and the price in cents."""
    return df.select("symbol", round_cents("price").alias("price"), "timestamp", "market_timestamp")


def reconcile(topic_ticks: DataFrame, landed: DataFrame, first_day, last_day) -> DataFrame:
    """Per day of [first_day, last_day]: distinct messages in the topic, in the
    table, in both, and in only one of them (zeros included)."""
    # Only messages dated inside the reported days matter; the range is on
    # the bare event-time column, so the table scan skips the rest.
    lo = ts_literal(dt.datetime.combine(dt.date.fromisoformat(str(first_day)), dt.time()))
    hi = ts_literal(dt.datetime.combine(dt.date.fromisoformat(str(last_day)) + dt.timedelta(days=1), dt.time()))
    in_range = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    topic_msgs = message_key(topic_ticks.where(in_range)).withColumn("_src", F.lit(1))
    landed_msgs = message_key(landed.where(in_range)).withColumn("_src", F.lit(2))
    both = topic_msgs.unionByName(landed_msgs).groupBy("symbol", "price", "timestamp", "market_timestamp").agg(
        F.max(F.col("_src") == 1).alias("_t"), F.max(F.col("_src") == 2).alias("_l")
    )
    daily = both.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.when(F.col("_t"), 1)).alias("topic_messages"),
        F.count(F.when(F.col("_l"), 1)).alias("landed_messages"),
        F.count(F.when(F.col("_t") & F.col("_l"), 1)).alias("in_both"),
        F.count(F.when(F.col("_t") & ~F.col("_l"), 1)).alias("topic_only"),
        F.count(F.when(~F.col("_t") & F.col("_l"), 1)).alias("landed_only"),
    )
    spark = topic_ticks.sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(first_day)).cast("date"), F.lit(str(last_day)).cast("date"))).alias("day")
    )
    counts = ["topic_messages", "landed_messages", "in_both", "topic_only", "landed_only"]
    # daily has at most one row per requested day.
    return days.join(F.broadcast(daily), "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def symbol_spellings(landed: DataFrame, securities: DataFrame) -> DataFrame:
    """Landed symbol texts that are not listed symbols, and their clean form."""
    listed = securities.select("symbol").distinct()
    odd = landed.groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).join(
        listed, "symbol", "left_anti"
    )
    listed2 = securities.select(F.col("symbol").alias("_listed")).distinct()
    out = odd.withColumn("normalized", normalize_symbol("symbol")).join(
        listed2, F.col("normalized") == F.col("_listed"), "left"
    )
    return out.select(
        "symbol",
        "normalized",
        "rows",
        F.col("_listed").isNotNull().alias("listed"),
        F.col("symbol").contains("�").alias("has_replacement"),
    )


def stale_symbols(
    landed: DataFrame, entries: DataFrame, at, list_name: str, limit: dt.timedelta = dt.timedelta(minutes=15)
) -> DataFrame:
    """Watched symbols whose newest landed event time (at or before ``at``) is
    missing or older than ``limit``."""
    t = ts_literal(at)
    watched = watched_symbols(entries, at, list_name)
    recent = (
        landed.where(F.col("timestamp") <= t)
        .join(watched, "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.max("timestamp").alias("last_event_ts"))
    )
    limit_s = int(limit.total_seconds())
    stale = F.col("last_event_ts").isNull() | (F.col("last_event_ts") < t - F.expr(f"INTERVAL {limit_s} SECONDS"))
    return watched.join(recent, "symbol", "left").select("symbol", "last_event_ts", stale.alias("stale"))


def watchlist_quotes(landed: DataFrame, entries: DataFrame, securities: DataFrame, at, list_name: str) -> DataFrame:
    """Each watched symbol's latest landed quote at ``at`` and its age.

    The latest row has the greatest event time at or before ``at`` (ties:
    later processing time, then higher price, then market_timestamp).
    Watched symbols with no such row get nulls. ``listed`` tells whether
    the symbol is a listed security.
    """
    from quoteline.operators.quotes import newest_per_symbol

    t = ts_literal(at)
    watched = watched_symbols(entries, at, list_name)
    rows = landed.where(F.col("timestamp") <= t).join(watched, "symbol", "left_semi")
    latest = newest_per_symbol(rows.select("symbol", "price", "timestamp", "market_timestamp", "processing_time"))
    listed = securities.select(F.col("symbol").alias("_listed")).distinct()
    age = (F.unix_micros(t) - F.unix_micros("timestamp")).cast("double") / F.lit(60e6)
    return (
        watched.join(latest, "symbol", "left")
        .join(listed, F.col("symbol") == F.col("_listed"), "left")
        .select("symbol", "price", "timestamp", age.alias("age_minutes"), F.col("_listed").isNotNull().alias("listed"))
    )
