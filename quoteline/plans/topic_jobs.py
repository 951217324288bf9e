"""Jobs over the tick topic: the clean-tick transformation and topic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteline.operators import ingest, sequence, sketches, tickstats, topic_health
from quoteline.plans.common import LOAD_TIME, table, topic_records
from quoteline.schemas import TICK_TOPIC


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = TICK_TOPIC) -> DataFrame:
    """Every retained record of the topic, all seven columns unchanged."""
    return topic_records(spark, tables_dir, topic)


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded and parsed into the four message fields, none dropped."""
    return ingest.parse_records(topic_records(spark, tables_dir))


def clean_ticks(spark: SparkSession, tables_dir: str, now=LOAD_TIME) -> DataFrame:
    """The central transformation: records to typed, validated, stamped ticks."""
    return ingest.clean_ticks(topic_records(spark, tables_dir), now=now)


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the ingest cannot land, with the first reason each fails."""
    return ingest.quarantine(topic_records(spark, tables_dir))


# Reports over clean ticks with their record coordinates.

_COORDS = ("partition", "offset")
_COORDS_BROKER = ("partition", "offset", "broker_ts")


def _ticks(spark, tables_dir, keep=_COORDS, now=LOAD_TIME):
    return ingest.clean_ticks(topic_records(spark, tables_dir), now=now, keep=keep)


def minute_bars_from_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLC bars per symbol from the valid ticks of the topic."""
    return tickstats.minute_bars(_ticks(spark, tables_dir))


def symbol_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day: ticks, first, last, low and high price."""
    return tickstats.symbol_daily_stats(_ticks(spark, tables_dir))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose price differs from the symbol's previous tick."""
    return sequence.price_change_events(_ticks(spark, tables_dir))


def tick_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tick-to-tick log returns per symbol in event-time order."""
    return sequence.tick_returns(_ticks(spark, tables_dir))


def price_spikes(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Ticks that jump more than 20% from the previous tick of the symbol."""
    return sequence.price_spikes(_ticks(spark, tables_dir), threshold)


def trading_gaps(spark: SparkSession, tables_dir: str, minutes: float = 30.0) -> DataFrame:
    """Stretches of more than 30 minutes without a valid tick, per symbol."""
    return sequence.trading_gaps(_ticks(spark, tables_dir), minutes)


def delivery_lag_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics of poll-to-topic delay per symbol."""
    return tickstats.delivery_lag_by_symbol(_ticks(spark, tables_dir, _COORDS_BROKER))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Valid ticks that reached the topic more than 10 minutes after their poll."""
    return tickstats.late_messages(_ticks(spark, tables_dir, _COORDS_BROKER), threshold_seconds)


def delisted_symbol_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks of securities dated on or after their delisting."""
    return tickstats.delisted_symbol_ticks(_ticks(spark, tables_dir), table(spark, tables_dir, "securities"))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols of valid ticks that are not listed securities."""
    return tickstats.unknown_symbols(_ticks(spark, tables_dir), table(spark, tables_dir, "securities"))


def bars_vs_ticks_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks that name a minute bar, checked against the bar's close in cents."""
    from quoteline.operators.bars import latest_bar_versions

    current = latest_bar_versions(table(spark, tables_dir, "price_bars"))
    return tickstats.bars_vs_ticks(_ticks(spark, tables_dir), current)


def daily_symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the listed securities that produced valid ticks, and their share."""
    return tickstats.daily_symbol_coverage(_ticks(spark, tables_dir), table(spark, tables_dir, "securities"))


def approx_delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 delivery lag per symbol."""
    return sketches.lag_quantiles(_ticks(spark, tables_dir, _COORDS_BROKER))


def approx_distinct_symbols_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct symbol spellings per broker day, and exact tick counts."""
    return sketches.distinct_symbols_per_day(_ticks(spark, tables_dir, _COORDS_BROKER))


def approx_heavy_symbols(spark: SparkSession, tables_dir: str, min_share: float = 0.02) -> DataFrame:
    """Symbols with a large share of the valid ticks, found with small memory."""
    return sketches.heavy_symbols(_ticks(spark, tables_dir, ()), min_share)


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: records, offset range, lost offsets, broker time range."""
    return topic_health.partition_summary(topic_records(spark, tables_dir, topic=None))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of missing offsets inside each partition's retained range."""
    return sequence.offset_gaps(topic_records(spark, tables_dir, topic=None))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once, by identical bytes."""
    return topic_health.duplicate_messages(topic_records(spark, tables_dir))


def broker_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per partition and broker hour."""
    return topic_health.hourly_throughput(topic_records(spark, tables_dir, topic=None))


def message_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily record counts per outcome, with the day's share."""
    return topic_health.message_quality(topic_records(spark, tables_dir))


# Result SQL (DuckDB, over the tables registered as views under their
# names) for the topic reports that need no message parsing.

TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", timestamp, timestampType
FROM tick_topic WHERE topic = 'quotes.equity.ticks'
"""

PARTITION_OFFSET_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(timestamp) AS min_broker_ts, max(timestamp) AS max_broker_ts,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM tick_topic GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
WITH seq AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM tick_topic
)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS size
FROM seq WHERE prev IS NOT NULL AND "offset" - prev > 1
"""

DUPLICATE_MESSAGES_SQL = """
SELECT arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset,
       count(*) AS copies, min(timestamp) AS first_broker_ts, max(timestamp) AS last_broker_ts,
       CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM tick_topic WHERE value IS NOT NULL
GROUP BY value HAVING count(*) >= 2
"""

BROKER_HOURLY_THROUGHPUT_SQL = """
SELECT topic, "partition", date_trunc('hour', timestamp) AS hour, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT key) AS distinct_keys
FROM tick_topic GROUP BY topic, "partition", date_trunc('hour', timestamp)
"""
