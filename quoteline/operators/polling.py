"""The producer's poll, as Spark jobs over the bar log.

The original producer polled each watched symbol's latest daily close every
10 seconds. Here one poll is a per-symbol ``max_by`` over the bars of the
lookback window, and a whole poll grid is an as-of (backward) join done by
bucketing bars to the poll that first sees them and carrying the latest
bar forward along the grid. No inequality join and no per-symbol loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.functions.times import format_market_time, format_poll_time, ts_literal
from quoteline.operators.bars import bars_in_window, with_zone
from quoteline.functions.symbols import normalize_symbol
from quoteline.operators.watchlist import watched_symbols


def poll_ticks(
    bars: DataFrame,
    securities: DataFrame,
    entries: DataFrame,
    poll_time,
    list_name: str,
    lookback: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """One poll's tick fields for every watched symbol with a bar in the lookback.

    price is the latest bar's close rounded to cents (NaN and null kept);
    timestamp is the poll time as zoneless ISO text; market_timestamp is the
    bar's exchange-local time with its UTC offset.
    """
    watched = watched_symbols(entries, poll_time, list_name)
    window = bars_in_window(bars.join(watched, "symbol", "left_semi"), securities, poll_time, lookback)
    latest = window.groupBy("symbol").agg(
        F.max_by(F.struct("bar_ts", "bar_seq", "close", "exchange_zone"), F.struct("bar_time", "bar_seq")).alias("_b")
    )
    return latest.select(
        "symbol",
        round_cents("_b.close").alias("price"),
        format_poll_time(ts_literal(poll_time)).alias("timestamp"),
        format_market_time("_b.bar_ts", "_b.exchange_zone").alias("market_timestamp"),
    )


def fetched_ticks(bars: DataFrame, securities: DataFrame) -> DataFrame:
    """The tick fields of every fetched bar of a listed symbol, with the time of the fetch as the poll time."""
    return with_zone(bars, securities).select(
        "symbol",
        round_cents("close").alias("price"),
        format_poll_time("fetched_at").alias("timestamp"),
        format_market_time("bar_ts", "exchange_zone").alias("market_timestamp"),
    )


def missing_symbols(
    bars: DataFrame,
    securities: DataFrame,
    entries: DataFrame,
    poll_time,
    list_name: str,
    lookback: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """Watched symbols that get no tick because no bar lies in the lookback."""
    watched = watched_symbols(entries, poll_time, list_name)
    seen = bars_in_window(bars.join(watched, "symbol", "left_semi"), securities, poll_time, lookback)
    return watched.join(seen.select("symbol").distinct(), "symbol", "left_anti")


def poll_snapshots(
    bars: DataFrame,
    securities: DataFrame,
    entries: DataFrame,
    start,
    end,
    list_name: str,
    step: dt.timedelta = dt.timedelta(seconds=10),
    lookback: dt.timedelta = dt.timedelta(days=1),
) -> DataFrame:
    """As-of sampling of each watched symbol's latest close on a poll grid.

    Poll k is at ``start + k * step`` up to ``end`` inclusive. At each poll
    the row holds the latest bar (greatest time, then bar_seq) within
    (t - lookback, t]; the same bar repeats until a newer one appears.

    Plan: bars are reduced to the latest one per symbol and poll bucket
    (partial aggregation), the watched (poll, symbol) grid is generated per
    watchlist entry with ``sequence`` (no cross join), and a window per
    symbol carries the last bar forward. The window's rows per symbol are
    bounded by the grid length, not by the bar count.
    """
    start = start if isinstance(start, dt.datetime) else dt.datetime.fromisoformat(str(start))
    end = end if isinstance(end, dt.datetime) else dt.datetime.fromisoformat(str(end))
    step_s = step.total_seconds()
    n_polls = int((end - start).total_seconds() // step_s)
    start_lit = ts_literal(start)

    def poll_index_at_or_after(ts_col):
        secs = F.unix_micros(ts_col).cast("double") / 1e6 - F.unix_micros(start_lit).cast("double") / 1e6
        return F.greatest(F.lit(0), F.ceil(secs / F.lit(step_s)).cast("long"))

    # Watched (poll, symbol) grid: each entry is active for a range of polls.
    entries_l = entries.where(F.col("list_name") == F.lit(list_name)).where(F.col("added_at") <= ts_literal(end))
    entries_l = entries_l.where(F.col("removed_at").isNull() | (F.col("removed_at") > start_lit))
    first_poll = poll_index_at_or_after(F.col("added_at"))
    # active while removed_at > t, i.e. up to the last poll strictly before removed_at
    last_poll = F.when(
        F.col("removed_at").isNull(), F.lit(n_polls)
    ).otherwise(F.least(F.lit(n_polls), poll_index_at_or_after(F.col("removed_at")) - 1))
    grid = (
        entries_l.select(normalize_symbol("symbol").alias("symbol"), first_poll.alias("_from"), last_poll.alias("_to"))
        .where(F.col("_from") <= F.col("_to"))
        .select("symbol", F.explode(F.sequence("_from", "_to")).alias("poll"))
        .distinct()
    )
    watched = grid.select("symbol").distinct()

    # Bars that can be seen by some poll, bucketed to the first poll that sees them.
    window_bars = bars_in_window(
        bars.join(watched, "symbol", "left_semi"), securities, end, (end - start) + lookback
    )
    bucketed = window_bars.withColumn("poll", poll_index_at_or_after(F.col("bar_time")))
    per_bucket = bucketed.groupBy("symbol", "poll").agg(
        F.max_by(F.struct("bar_time", "bar_ts", "bar_seq", "close"), F.struct("bar_time", "bar_seq")).alias("_bar")
    )

    bar_type = per_bucket.schema["_bar"].dataType
    rows = grid.select("symbol", "poll", F.lit(1).alias("_is_poll"), F.lit(None).cast(bar_type).alias("_bar")).unionByName(
        per_bucket.select("symbol", "poll", F.lit(0).alias("_is_poll"), "_bar"), allowMissingColumns=False
    )
    w = Window.partitionBy("symbol").orderBy("poll", "_is_poll").rowsBetween(Window.unboundedPreceding, 0)
    filled = rows.withColumn("_last", F.last("_bar", ignorenulls=True).over(w)).where(F.col("_is_poll") == 1)
    poll_ts = F.timestamp_seconds(F.unix_micros(start_lit) / 1e6 + F.col("poll") * F.lit(step_s))
    lb = int(lookback.total_seconds())
    out = filled.select(
        poll_ts.alias("poll_ts"),
        "symbol",
        F.col("_last.bar_time").alias("_bar_time"),
        F.col("_last.bar_ts").alias("bar_ts"),
        F.col("_last.bar_seq").alias("bar_seq"),
        round_cents("_last.close").alias("price"),
    )
    out = out.where(F.col("_bar_time").isNotNull() & (F.col("_bar_time") > F.col("poll_ts") - F.expr(f"INTERVAL {lb} SECONDS")))
    return out.drop("_bar_time")
