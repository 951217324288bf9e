"""Operators over the price-bar log.

Every per-bar and per-symbol reduction is a ``groupBy`` with ``max_by`` /
``min_by`` so Spark aggregates partially before the shuffle: a hot symbol
costs one partial row per input split, not one task holding all its bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.functions.times import format_market_time, local_to_utc, order_key, ts_literal

BAR_COLUMNS = ("bar_seq", "symbol", "bar_ts", "open", "high", "low", "close", "volume", "fetched_at")

# Largest UTC offset of any time zone, in hours; bounds the pushdown filter
# on exchange-local bar times.
_MAX_ZONE_OFFSET_HOURS = 15


def latest_bar_versions(bars: DataFrame) -> DataFrame:
    """One row per (symbol, bar_ts): the copy with the greatest bar_seq, unchanged."""
    cols = [c for c in BAR_COLUMNS if c in bars.columns]
    values = [F.max_by(c, "bar_seq").alias(c) for c in cols if c not in ("symbol", "bar_ts")]
    return bars.groupBy("symbol", "bar_ts").agg(*values).select(*cols)


def bar_history(bars: DataFrame) -> DataFrame:
    """Every bar's values with the period in which they were the current ones, as far as was known then.

    A copy becomes current when it is fetched, if no copy with a greater bar_seq is there already. One row
    covers the longest period without a change of values (null equals null and NaN equals NaN), from
    ``valid_from`` up to but without ``valid_to``, which is null for the values of today. So the rows valid at a time
    are :func:`latest_bar_versions` of the bars fetched by then. One shuffle and one sort serve all steps.
    """
    fetches = Window.partitionBy("symbol", "bar_ts").orderBy("fetched_at", F.desc("bar_seq"))
    values = F.struct("open", "high", "low", "close", "volume")
    newest_before = F.max("bar_seq").over(fetches.rowsBetween(Window.unboundedPreceding, -1))
    current = bars.withColumn("_seen", newest_before).where("_seen is null or bar_seq > _seen")
    changed = current.withColumn("_before", F.lag(values).over(fetches)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select(
        "symbol", "bar_ts", "open", "high", "low", "close", "volume",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(fetches).alias("valid_to"),
    )


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Bars fetched more than once whose closes are not all equal.

    Null equals null and NaN equals NaN when counting distinct closes.
    """
    per_close = bars.groupBy("symbol", "bar_ts", "close").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("bar_seq").alias("_first_seq"),
        F.max("bar_seq").alias("_last_seq"),
    )
    per_bar = per_close.groupBy("symbol", "bar_ts").agg(
        F.sum("_n").cast("bigint").alias("fetches"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_closes"),
        F.min_by("close", "_first_seq").alias("first_close"),
        F.max_by("close", "_last_seq").alias("last_close"),
    )
    return per_bar.where((F.col("fetches") >= 2) & (F.col("distinct_closes") > 1))


def daily_ohlc(current_bars: DataFrame) -> DataFrame:
    """Daily open/high/low/close/volume per symbol and exchange-local date.

    ``current_bars`` holds one version per bar (see latest_bar_versions).
    High and low ignore nulls and treat NaN as greater than every number.
    """
    return current_bars.groupBy("symbol", F.to_date("bar_ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.min_by("open", "bar_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "bar_ts").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def vwap(current_bars: DataFrame) -> DataFrame:
    """Volume-weighted average close per symbol and exchange-local date.

    Bars with a null or NaN close, or a null or non-positive volume, are not
    used; a day with no used bar has a null vwap and volume 0.
    """
    used = F.col("close").isNotNull() & ~F.isnan("close") & F.col("volume").isNotNull() & (F.col("volume") > 0)
    return current_bars.groupBy("symbol", F.to_date("bar_ts").alias("day")).agg(
        (F.sum(F.when(used, F.col("close") * F.col("volume"))) / F.sum(F.when(used, F.col("volume")))).alias("vwap"),
        F.count(F.when(used, 1)).cast("bigint").alias("used_bars"),
        F.coalesce(F.sum(F.when(used, F.col("volume"))), F.lit(0)).cast("bigint").alias("volume"),
    )


def latest_close(bars: DataFrame) -> DataFrame:
    """Each symbol's last bar (greatest bar_ts, then bar_seq) and its close as is."""
    key = order_key("bar_ts", ("bar_seq", 19))
    return bars.groupBy("symbol").agg(*[F.max_by(c, key).alias(c) for c in ("bar_ts", "bar_seq", "close")])


def round_closes(bars: DataFrame) -> DataFrame:
    """Every bar's close rounded to cents as the producer does."""
    return bars.select("bar_seq", "close", round_cents("close").alias("close_cents"))


def with_zone(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Bars of listed symbols with their exchange zone (exact symbol match)."""
    zones = securities.select("symbol", "exchange_zone")
    return bars.join(zones, "symbol", "inner")


def market_times(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """Each listed bar's time as exchange-local text with its UTC offset."""
    zoned = with_zone(bars.select("bar_seq", "symbol", "bar_ts"), securities)
    return zoned.select("bar_seq", format_market_time("bar_ts", "exchange_zone").alias("market_timestamp"))


def _local(value: dt.datetime) -> Column:
    """A zoneless time literal; as text, since Python datetimes pass through the driver's zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def bars_in_window(
    bars: DataFrame,
    securities: DataFrame,
    as_of,
    lookback: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Bars of listed symbols whose exchange-local time, as an instant, lies in
    (as_of - lookback, as_of]. Adds ``bar_time`` (UTC) and ``exchange_zone``.

    A coarse range on the bare ``bar_ts`` column, widened by the largest zone
    offset, is applied first so the Parquet scan skips row groups.
    """
    end = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    if end.tzinfo is not None:
        end = end.astimezone(dt.timezone.utc).replace(tzinfo=None)
    start = end - lookback
    pad = dt.timedelta(hours=_MAX_ZONE_OFFSET_HOURS)
    coarse = bars.where(
        (F.col("bar_ts") > _local(start - pad))
        & (F.col("bar_ts") <= _local(end + pad))
    )
    zoned = with_zone(coarse, securities).withColumn("bar_time", local_to_utc("bar_ts", "exchange_zone"))
    return zoned.where((F.col("bar_time") > ts_literal(start)) & (F.col("bar_time") <= ts_literal(end)))


def bar_scan(bars: DataFrame, securities: DataFrame, as_of, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """All bar rows inside the lookback window, all columns unchanged."""
    cols = [c for c in BAR_COLUMNS if c in bars.columns]
    return bars_in_window(bars, securities, as_of, lookback).select(*cols)


def fetch_delays(bars: DataFrame, securities: DataFrame, bar_length_seconds: int = 60, late_after_seconds: int = 3600) -> DataFrame:
    """How long after a bar closed the quote source delivered it, per symbol.

    A bar closes ``bar_length_seconds`` after its exchange-local start;
    the delay is fetched_at minus that instant, in seconds. Reports the
    bar count, mean, least and greatest delay and the bars later than
    ``late_after_seconds``. Bars of unlisted symbols are left out.
    """
    from quoteline.functions.times import seconds_between

    zoned = with_zone(bars.select("symbol", "bar_ts", "fetched_at"), securities)
    closed = local_to_utc("bar_ts", "exchange_zone") + F.expr(f"INTERVAL {int(bar_length_seconds)} SECONDS")
    delay = seconds_between(closed, "fetched_at")
    return zoned.withColumn("_delay", delay).groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        F.avg("_delay").alias("mean_delay_seconds"),
        F.min("_delay").alias("min_delay_seconds"),
        F.max("_delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("_delay") > late_after_seconds, 1)).cast("bigint").alias("late_bars"),
    )
