"""Repairs of the landed table: reloading a day, filling outages, mending clock errors and rebuilding the history."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.functions.prices import is_finite, is_positive_price, round_cents
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import format_market_time, local_to_utc, ts_literal
from quoteline.operators import ingest
from quoteline.operators.bars import latest_bar_versions, with_zone
from quoteline.operators.sequence import trading_gaps
from quoteline.plans.common import LOAD_TIME, table, topic_records
from quoteline.plans.loads import write_table
from quoteline.schemas import LANDED_COLUMNS, LANDED_TICK
from quoteline.session import checkpoint_dir, new_work_dir
from quoteline.sources import versions
from quoteline.sources.tables import TableRef, append, read_table


def reload_day(spark: SparkSession, root: str, records: DataFrame, day: dt.date, now=None) -> DataFrame:
    """Replace one UTC day of the landed table at ``root`` by the clean ticks that the topic holds for it.

    The table is one of :mod:`quoteline.sources.versions`. All rows with a timestamp on that day go; other
    rows, those without a timestamp included, stay as they are. Readers see the old day or the new one, and a
    failed run changes nothing. Returns the table afterwards.
    """
    start = dt.datetime(day.year, day.month, day.day)
    of_day = (F.col("timestamp") >= ts_literal(start)) & (F.col("timestamp") < ts_literal(start + dt.timedelta(days=1)))
    versions.replace_rows(spark, root, LANDED_TICK, of_day, ingest.clean_ticks(records, now=now).where(of_day))
    return versions.read_version(spark, root, LANDED_TICK)


def missing_ticks(landed: DataFrame, bars: DataFrame, securities: DataFrame, now, minutes: float = 30.0) -> DataFrame:
    """Ticks made from bars that lie in holes of their symbol's landed history.

    A hole is longer than ``minutes`` and lies between two landed timestamps, so nothing is made before a
    symbol's first or after its last. Bars of unlisted symbols and without a price above zero are left out.
    """
    holes = trading_gaps(landed.select("symbol", "timestamp"), minutes)
    # Bars meet holes by the hour: at most three holes touch one hour of a symbol.
    hours = F.sequence(F.date_trunc("hour", "gap_start"), F.col("gap_end"), F.expr("interval 1 hour"))
    holes = holes.select("symbol", "gap_start", "gap_end", F.explode(hours).alias("hour"))
    made = with_zone(latest_bar_versions(bars), securities).select(
        "symbol",
        round_cents("close").alias("price"),
        local_to_utc("bar_ts", "exchange_zone").alias("timestamp"),
        format_market_time("bar_ts", "exchange_zone").alias("market_timestamp"),
        ts_literal(now).alias("processing_time"),
    )
    made = made.where(is_positive_price("price")).withColumn("hour", F.date_trunc("hour", "timestamp"))
    inside = (F.col("timestamp") > F.col("gap_start")) & (F.col("timestamp") < F.col("gap_end"))
    return made.join(holes, ["symbol", "hour"]).where(inside).select(*LANDED_COLUMNS)


def backfill_outages(spark: SparkSession, target: TableRef, bars: DataFrame, securities: DataFrame, now, minutes: float = 30.0) -> DataFrame:
    """Land the ticks that outages of the producer left out (see :func:`missing_ticks`), and return them.

    Once they are landed, their holes are closed, and a second run appends nothing.
    """
    made = write_table(missing_ticks(read_table(spark, target), bars, securities, now, minutes), new_work_dir(spark, "backfill"))
    append(made, target)
    return made


def clock_errors(records: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """The quotes of the topic whose producer's clock was not on UTC, with the ``shift`` in microseconds that mends them.

    Such a quote reached the broker a whole number of quarter hours after (or before) its own time, to within
    ``tolerance`` seconds: at least one hour, and from -14 to +12, the offsets that time zones have. Of
    repeated quotes the first arrival counts. Those that are merely late are left alone.
    """
    ticks = ingest.clean_ticks(records, now=LOAD_TIME, keep=("broker_ts",)).where("timestamp is not null")
    arrived = ticks.groupBy("symbol", "timestamp", "market_timestamp").agg(F.min("broker_ts").alias("arrived"))
    hour = 3_600_000_000
    delay = F.unix_micros("arrived") - F.unix_micros("timestamp")
    shift = (F.round(delay / (hour // 4)) * (hour // 4)).cast("long")
    known = shift.between(-14 * hour, 12 * hour) & (F.abs(shift) >= hour) & (F.abs(delay - shift) <= int(tolerance * 1e6))
    return arrived.where(known).select("symbol", "timestamp", "market_timestamp", shift.alias("shift"))


def repair_clocks(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """Set the event times of the landed table at ``root`` to UTC where a producer's clock was not (see :func:`clock_errors`).

    The table is one of :mod:`quoteline.sources.versions`: readers see all repairs or none, and a failed
    run changes nothing. All other values and rows stay as they are. Returns the table afterwards.
    """
    checkpoint_dir(spark)
    # Read twice: to find the files and to write them anew.
    errors = clock_errors(records).checkpoint(eager=True)
    mended = F.timestamp_micros(F.unix_micros("timestamp") + F.col("shift"))
    versions.update_rows(spark, root, LANDED_TICK, errors, ["symbol", "timestamp", "market_timestamp"], "timestamp", mended)
    return versions.read_version(spark, root, LANDED_TICK)


class RebuiltHistory(NamedTuple):
    history: DataFrame
    #: The rows that were set aside, with the ``reason``.
    quarantine: DataFrame
    #: One row: input_rows, set_aside_rows and standing_rows, the input rows behind the history; the last two sum up to the first.
    accounts: DataFrame


def rebuild_history(landed: DataFrame, ticks: DataFrame, securities: DataFrame, root: str) -> RebuiltHistory:
    """Merge earlier loads and the topic's ticks into a new history under ``root``, every quote once.

    Symbols are trimmed and upper-cased, and prices rounded to cents. Rows without an event time, of unlisted
    symbols or without a finite price above zero are set aside, under the first of these reasons. Equal quotes become one
    row with their earliest processing time. The landed table is only read, and rebuilding from the
    result changes nothing.
    """
    spark = landed.sparkSession
    rows = landed.select(*LANDED_COLUMNS).unionByName(ticks.select(*LANDED_COLUMNS))
    known = securities.select(F.col("symbol").alias("_listed")).distinct()
    cents = round_cents("price")
    reason = (
        F.when(F.col("timestamp").isNull(), "no_time")
        .when(F.col("_listed").isNull(), "unlisted")
        .when(~F.coalesce(is_finite(cents) & (cents > 0), F.lit(False)), "bad_price")
    )
    judged = rows.join(known, normalize_symbol("symbol") == F.col("_listed"), "left").withColumn("reason", reason)
    aside = write_table(judged.where("reason is not null").select(*LANDED_COLUMNS, "reason"), f"{root}/quarantine")
    quotes = judged.where("reason is null").select(F.col("_listed").alias("symbol"), cents.alias("price"), "timestamp", "market_timestamp", "processing_time")
    # The number of rows behind each quote ties every input row to the result.
    merged = quotes.groupBy("symbol", "price", "timestamp", "market_timestamp").agg(
        F.min("processing_time").alias("processing_time"), F.count("*").alias("rows")
    )
    history = write_table(merged, f"{root}/history")
    counts = aside.select(F.lit(1).cast("long").alias("aside"), F.lit(0).cast("long").alias("standing")).unionAll(history.select(F.lit(0).cast("long"), "rows"))
    accounts = counts.agg(F.coalesce(F.sum("aside"), F.lit(0)).alias("set_aside_rows"), F.coalesce(F.sum("standing"), F.lit(0)).alias("standing_rows"))
    total = rows.agg(F.count("*").alias("input_rows")).first()["input_rows"]
    return RebuiltHistory(history.select(*LANDED_COLUMNS), aside, accounts.withColumn("input_rows", F.lit(total)))


def rebuild_landed_history(spark: SparkSession, tables_dir: str, now=LOAD_TIME, root: str | None = None) -> DataFrame:
    """The landed history rebuilt from the earlier loads and the retained topic."""
    ticks = ingest.clean_ticks(topic_records(spark, tables_dir, topic=None), now=now)
    landed, securities = table(spark, tables_dir, "landed_ticks"), table(spark, tables_dir, "securities")
    return rebuild_history(landed, ticks, securities, root or new_work_dir(spark, "rebuilt")).history


# DuckDB SQL over the tables registered as views.

BACKFILL_OUTAGES_SQL = """
WITH times AS (SELECT DISTINCT symbol, timestamp FROM landed_ticks WHERE timestamp IS NOT NULL),
holes AS (
  SELECT symbol, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_end FROM times
),
current AS (
  SELECT symbol, bar_ts, close, exchange_zone, (bar_ts AT TIME ZONE exchange_zone) AS ts
  FROM price_bars JOIN securities USING (symbol)
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_seq DESC) = 1
)
SELECT c.symbol, c.ts AS timestamp
FROM current c JOIN holes h ON c.symbol = h.symbol AND c.ts > h.gap_start AND c.ts < h.gap_end
WHERE h.gap_end > h.gap_start + INTERVAL 30 MINUTE AND c.close >= 0.0051
"""
