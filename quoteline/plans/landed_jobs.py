"""Jobs over the landed tick table: checks, previews and replay reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from quoteline.functions.prices import repair_float32_noise
from quoteline.operators import ingest, landed, offsets, quality
from quoteline.operators import watchlist as watch_ops
from quoteline.plans.common import CHECK_TIME, DEFAULT_LIST, LOAD_TIME, POLL_TIME, table, topic_records

_log = logging.getLogger(__name__)

#: Time of the standard staleness check.
STALE_CHECK_TIME = dt.datetime(2026, 3, 9, 20, 0, 0)
#: Days of the standard topic/table reconciliation.
RECONCILE_FIRST_DAY = dt.date(2026, 3, 2)
RECONCILE_LAST_DAY = dt.date(2026, 3, 11)


def freshness_check(spark: SparkSession, tables_dir: str, now=CHECK_TIME, hours: float = 1.0) -> DataFrame:
    """Rows processed within the last hour: the workflow's data check."""
    return quality.freshness_count(table(spark, tables_dir, "landed_ticks"), now, hours)


def recent_rows(spark: SparkSession, tables_dir: str, now=CHECK_TIME, hours: float = 1.0) -> DataFrame:
    """Landed rows processed at or after one hour before ``now``."""
    return quality.recent_rows(table(spark, tables_dir, "landed_ticks"), now, hours)


def freshness_by_symbol(spark: SparkSession, tables_dir: str, now=CHECK_TIME, hours: float = 1.0) -> DataFrame:
    """Per symbol: rows processed in the last hour and the last processing time."""
    return quality.freshness_by_symbol(table(spark, tables_dir, "landed_ticks"), now, hours)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 10, show: bool = True) -> DataFrame:
    """The ten most recently processed rows, in a repeatable order.

    With ``show`` the table schema is printed and the rows shown untruncated.
    """
    rows = table(spark, tables_dir, "landed_ticks")
    return quality.show_preview(rows, n) if show else quality.preview(rows, n)


def landed_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the not-null declaration, per required column."""
    return quality.null_violations(table(spark, tables_dir, "landed_ticks"))


def required_columns_check(spark: SparkSession, tables_dir: str, on_violation: str = "drop") -> DataFrame:
    """Landed rows with all required columns; violating rows are dropped and
    their number is logged. In 'fail' mode a null raises, naming the column."""
    rows = table(spark, tables_dir, "landed_ticks")
    if on_violation == "fail":
        bad = quality.first_violation(rows)
        if bad:
            raise quality.RequiredColumnError(f"required column {bad} is null")
        return rows
    dropped = quality.violation_count(rows)
    _log.info("required columns: %d rows dropped", dropped)
    return quality.require_columns(rows, on_violation="drop")


def price_precision_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed prices with 32-bit float noise undone."""
    rows = table(spark, tables_dir, "landed_ticks")
    return rows.select("symbol", "timestamp", "processing_time", "price", repair_float32_noise("price").alias("repaired_price"))


def replay_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed once, twice, three times and so on."""
    return landed.replay_counts(table(spark, tables_dir, "landed_ticks"))


def landing_runs_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows written, distinct messages and rows repeating earlier loads."""
    return landed.landing_runs(table(spark, tables_dir, "landed_ticks"))


def symbol_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed symbol spellings that are not clean listed symbols."""
    return landed.symbol_spellings(table(spark, tables_dir, "landed_ticks"), table(spark, tables_dir, "securities"))


def stale_symbols(
    spark: SparkSession, tables_dir: str, at=STALE_CHECK_TIME, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Watched symbols whose newest landed tick is missing or older than 15 minutes."""
    return landed.stale_symbols(
        table(spark, tables_dir, "landed_ticks"), table(spark, tables_dir, "watch_entries"), at, list_name
    )


def watchlist_filter(spark: SparkSession, tables_dir: str, at=POLL_TIME, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Landed ticks of the symbols of one watchlist."""
    return watch_ops.watchlist_filter(
        table(spark, tables_dir, "landed_ticks"), table(spark, tables_dir, "watch_entries"), at, list_name
    )


def landed_vs_topic_reconcile(
    spark: SparkSession,
    tables_dir: str,
    first_day=RECONCILE_FIRST_DAY,
    last_day=RECONCILE_LAST_DAY,
) -> DataFrame:
    """Per day: messages in the topic, in the table, in both or in one only."""
    ticks = ingest.clean_ticks(topic_records(spark, tables_dir), now=LOAD_TIME)
    return landed.reconcile(ticks, table(spark, tables_dir, "landed_ticks"), first_day, last_day)


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stopped offset-tracking ingest restarts, and the waiting backlog."""
    return offsets.resume_positions(topic_records(spark, tables_dir, topic=None), table(spark, tables_dir, "ingest_offsets"))


def commit_log_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that skipped or doubled a partition's commit."""
    return offsets.commit_anomalies(table(spark, tables_dir, "ingest_offsets"), topic_records(spark, tables_dir, topic=None))


def watchlist_quotes(spark: SparkSession, tables_dir: str, at=POLL_TIME, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Each watched symbol's latest landed quote at the given time, with its age."""
    return landed.watchlist_quotes(
        table(spark, tables_dir, "landed_ticks"),
        table(spark, tables_dir, "watch_entries"),
        table(spark, tables_dir, "securities"),
        at,
        list_name,
    )


# Result SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return with their default parameters.

_CUTOFF = "TIMESTAMPTZ '2026-03-09 11:00:00+00'"

FRESHNESS_CHECK_SQL = f"""
SELECT count(*) AS record_count FROM landed_ticks WHERE processing_time >= {_CUTOFF}
"""

RECENT_ROWS_SQL = f"""
SELECT symbol, price, timestamp, market_timestamp, processing_time
FROM landed_ticks WHERE processing_time >= {_CUTOFF}
"""

FRESHNESS_BY_SYMBOL_SQL = f"""
SELECT symbol, count(CASE WHEN processing_time >= {_CUTOFF} THEN 1 END) AS recent_rows,
       max(processing_time) AS last_processing_time
FROM landed_ticks GROUP BY symbol
"""

PREVIEW_ROWS_SQL = """
SELECT symbol, price, timestamp, market_timestamp, processing_time
FROM landed_ticks
ORDER BY processing_time DESC NULLS LAST, symbol ASC NULLS LAST, timestamp ASC NULLS LAST,
         price ASC NULLS LAST, market_timestamp ASC NULLS LAST
LIMIT 10
"""

LANDED_NULL_VIOLATIONS_SQL = """
SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS null_rows, count(*) AS total_rows FROM landed_ticks
UNION ALL
SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM landed_ticks
UNION ALL
SELECT 'timestamp', count(*) FILTER (WHERE timestamp IS NULL), count(*) FROM landed_ticks
"""

REQUIRED_COLUMNS_DROP_SQL = """
SELECT symbol, price, timestamp, market_timestamp, processing_time FROM landed_ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL AND timestamp IS NOT NULL
"""

PRICE_PRECISION_REPAIR_SQL = """
SELECT symbol, timestamp, processing_time, price,
       CASE WHEN isfinite(price) AND CAST(CAST(price AS FLOAT) AS DOUBLE) = price
            THEN CAST(CAST(CAST(price AS FLOAT) AS VARCHAR) AS DOUBLE) ELSE price END AS repaired_price
FROM landed_ticks
"""

REPLAY_COUNTS_SQL = """
WITH m AS (
  SELECT count(*) AS landings FROM landed_ticks GROUP BY symbol, price, timestamp, market_timestamp
)
SELECT landings, count(*) AS messages, landings * count(*) AS rows FROM m GROUP BY landings
"""

LANDING_RUNS_SQL = """
WITH per AS (
  SELECT symbol, price, timestamp, market_timestamp, processing_time, count(*) AS n
  FROM landed_ticks WHERE processing_time IS NOT NULL
  GROUP BY symbol, price, timestamp, market_timestamp, processing_time
), flagged AS (
  SELECT *, processing_time > min(processing_time) OVER (PARTITION BY symbol, price, timestamp, market_timestamp) AS replayed
  FROM per
)
SELECT processing_time, sum(n) AS rows, count(*) AS messages,
       coalesce(sum(CASE WHEN replayed THEN n END), 0) AS replayed_rows, sum(n) - count(*) AS copies_in_load
FROM flagged GROUP BY processing_time
"""

SYMBOL_NORMALIZATION_SQL = """
WITH odd AS (
  SELECT symbol, count(*) AS rows FROM landed_ticks
  WHERE symbol NOT IN (SELECT symbol FROM securities) GROUP BY symbol
)
SELECT o.symbol, upper(regexp_replace(o.symbol, '^\\s+|\\s+$', '', 'g')) AS normalized, o.rows,
       upper(regexp_replace(o.symbol, '^\\s+|\\s+$', '', 'g')) IN (SELECT symbol FROM securities) AS listed,
       contains(o.symbol, chr(65533)) AS has_replacement
FROM odd o
"""

STALE_SYMBOLS_SQL = """
WITH w AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watch_entries
  WHERE list_name = 'core' AND added_at <= TIMESTAMPTZ '2026-03-09 20:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-09 20:00:00+00')
), last AS (
  SELECT symbol, max(timestamp) AS last_event_ts FROM landed_ticks
  WHERE timestamp <= TIMESTAMPTZ '2026-03-09 20:00:00+00' GROUP BY symbol
)
SELECT w.symbol, l.last_event_ts,
       l.last_event_ts IS NULL OR l.last_event_ts < TIMESTAMPTZ '2026-03-09 19:45:00+00' AS stale
FROM w LEFT JOIN last l ON w.symbol = l.symbol
"""

WATCHLIST_FILTER_SQL = """
SELECT symbol, price, timestamp, market_timestamp, processing_time FROM landed_ticks
WHERE symbol IN (
  SELECT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) FROM watch_entries
  WHERE list_name = 'core' AND added_at <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-20 15:00:00+00')
)
"""

RESUME_POSITIONS_SQL = """
WITH present AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM tick_topic GROUP BY topic, "partition"
), ends AS (
  SELECT topic, "partition", max(end_offset) AS committed_end, max(run_id) AS last_run_id
  FROM ingest_offsets GROUP BY topic, "partition"
), pos AS (
  SELECT p.topic, p."partition", e.committed_end, e.last_run_id,
         coalesce(e.committed_end, p.first_offset) AS next_offset
  FROM present p LEFT JOIN ends e ON p.topic = e.topic AND p."partition" = e."partition"
)
SELECT pos.topic, pos."partition", pos.committed_end, pos.last_run_id, pos.next_offset,
       count(t."offset") AS backlog, min(t.timestamp) AS backlog_from_ts
FROM pos LEFT JOIN tick_topic t
  ON t.topic = pos.topic AND t."partition" = pos."partition" AND t."offset" >= pos.next_offset
GROUP BY pos.topic, pos."partition", pos.committed_end, pos.last_run_id, pos.next_offset
"""

COMMIT_LOG_ANOMALIES_SQL = """
WITH expected AS (SELECT DISTINCT topic, "partition" FROM tick_topic),
runs AS (SELECT DISTINCT run_id, topic FROM ingest_offsets),
counts AS (SELECT run_id, topic, "partition", count(*) AS commits FROM ingest_offsets GROUP BY ALL),
grid AS (
  SELECT r.run_id, r.topic, e."partition", coalesce(c.commits, 0) AS commits
  FROM runs r JOIN expected e ON r.topic = e.topic
  LEFT JOIN counts c ON c.run_id = r.run_id AND c.topic = r.topic AND c."partition" = e."partition"
)
SELECT run_id, topic, "partition", CASE WHEN commits = 0 THEN 'missing' ELSE 'duplicate' END AS issue, commits
FROM grid WHERE commits = 0 OR commits >= 2
"""

WATCHLIST_QUOTES_SQL = """
WITH w AS (
  SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol FROM watch_entries
  WHERE list_name = 'core' AND added_at <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-20 15:00:00+00')
), latest AS (
  SELECT symbol, price, timestamp FROM landed_ticks
  WHERE timestamp <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
  QUALIFY row_number() OVER (
    PARTITION BY symbol
    ORDER BY timestamp DESC, processing_time DESC NULLS LAST, price DESC, market_timestamp DESC NULLS LAST) = 1
)
SELECT w.symbol, l.price, l.timestamp,
       (epoch_us(TIMESTAMPTZ '2026-03-20 15:00:00+00') - epoch_us(l.timestamp)) / 6e7 AS age_minutes,
       w.symbol IN (SELECT symbol FROM securities) AS listed
FROM w LEFT JOIN latest l ON w.symbol = l.symbol
"""
