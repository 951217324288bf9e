"""Jobs over the price-bar log and the producer's poll."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quoteline.operators import bars as bar_ops
from quoteline.operators import daily, ingest, market, polling
from quoteline.operators import watchlist as watch_ops
from quoteline.plans.common import DEFAULT_LIST, LOAD_TIME, POLL_TIME, table, topic_records

#: Poll grid of the standard snapshot report.
SNAPSHOT_START = dt.datetime(2026, 3, 16, 13, 0, 0)
SNAPSHOT_END = dt.datetime(2026, 3, 16, 17, 0, 0)


def latest_bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per symbol and bar time."""
    return bar_ops.latest_bar_versions(table(spark, tables_dir, "price_bars"))


def bar_history_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar's values with the period in which they were the known ones, for backtests."""
    return bar_ops.bar_history(table(spark, tables_dir, "price_bars"))


def complete_daily_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A close for every listed security and trading day, from bars, else ticks, else carried forward."""
    ticks = ingest.clean_ticks(topic_records(spark, tables_dir), now=LOAD_TIME, keep=("partition", "offset"))
    return daily.complete_closes(daily_ohlc_from_bars(spark, tables_dir), ticks, table(spark, tables_dir, "securities"))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close changed between fetches."""
    return bar_ops.bar_revisions(table(spark, tables_dir, "price_bars"))


def daily_ohlc_from_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV per symbol and exchange-local date from current bar versions."""
    return bar_ops.daily_ohlc(bar_ops.latest_bar_versions(table(spark, tables_dir, "price_bars")))


def vwap_from_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted average close per symbol and exchange-local date."""
    return bar_ops.vwap(bar_ops.latest_bar_versions(table(spark, tables_dir, "price_bars")))


def latest_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's close from its last bar."""
    return bar_ops.latest_close(table(spark, tables_dir, "price_bars"))


def round_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar close rounded to cents by its exact binary value."""
    return bar_ops.round_closes(table(spark, tables_dir, "price_bars"))


def format_market_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed bar's exchange-local time with its UTC offset."""
    return bar_ops.market_times(table(spark, tables_dir, "price_bars"), table(spark, tables_dir, "securities"))


def bar_scan(spark: SparkSession, tables_dir: str, as_of=POLL_TIME, lookback=dt.timedelta(days=1)) -> DataFrame:
    """Bars inside the one-day lookback ending at the poll time."""
    return bar_ops.bar_scan(
        table(spark, tables_dir, "price_bars"), table(spark, tables_dir, "securities"), as_of, lookback
    )


def active_watchlist(spark: SparkSession, tables_dir: str, at=POLL_TIME) -> DataFrame:
    """Clean symbols each list watches at the given time."""
    return watch_ops.active_watchlist(
        table(spark, tables_dir, "watch_entries"), table(spark, tables_dir, "securities"), at
    )


def produce_poll_ticks(
    spark: SparkSession, tables_dir: str, poll_time=POLL_TIME, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """One poll's tick fields for every watched symbol with a recent bar."""
    return polling.poll_ticks(
        table(spark, tables_dir, "price_bars"),
        table(spark, tables_dir, "securities"),
        table(spark, tables_dir, "watch_entries"),
        poll_time,
        list_name,
    )


def missing_symbols(
    spark: SparkSession, tables_dir: str, poll_time=POLL_TIME, list_name: str = DEFAULT_LIST
) -> DataFrame:
    """Watched symbols with no bar in the poll's lookback."""
    return polling.missing_symbols(
        table(spark, tables_dir, "price_bars"),
        table(spark, tables_dir, "securities"),
        table(spark, tables_dir, "watch_entries"),
        poll_time,
        list_name,
    )


def poll_snapshots(
    spark: SparkSession,
    tables_dir: str,
    start=SNAPSHOT_START,
    end=SNAPSHOT_END,
    list_name: str = DEFAULT_LIST,
    step=dt.timedelta(seconds=10),
) -> DataFrame:
    """As-of samples of each watched symbol's latest close every 10 seconds."""
    return polling.poll_snapshots(
        table(spark, tables_dir, "price_bars"),
        table(spark, tables_dir, "securities"),
        table(spark, tables_dir, "watch_entries"),
        start,
        end,
        list_name,
        step,
    )


def bar_fetch_delays(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per symbol, how long after each one-minute bar closed the quote source delivered it."""
    return bar_ops.fetch_delays(
        table(spark, tables_dir, "price_bars"), table(spark, tables_dir, "securities"), 60, late_after_seconds
    )


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.daily_ohlc(latest_bar_versions(spark, tables_dir))


def daily_market_movers(spark: SparkSession, tables_dir: str, most: int = 5) -> DataFrame:
    """Each exchange's largest gainers and losers of every day against the previous close."""
    return market.market_movers(_daily(spark, tables_dir), table(spark, tables_dir, "securities"), most)


def watchlist_index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each watchlist as one equally weighted index, day by day."""
    return market.watchlist_index(_daily(spark, tables_dir), table(spark, tables_dir, "watch_entries"))


# Result SQL (DuckDB, over the tables registered as views under their
# names) stating what the jobs above return with their default parameters.

LATEST_BAR_VERSIONS_SQL = """
SELECT bar_seq, symbol, bar_ts, open, high, low, close, volume, fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY bar_seq DESC) = 1
"""

BAR_REVISIONS_SQL = """
SELECT symbol, bar_ts, count(*) AS fetches,
       count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS distinct_closes,
       arg_min_null(close, bar_seq) AS first_close,
       arg_max_null(close, bar_seq) AS last_close
FROM price_bars
GROUP BY symbol, bar_ts
HAVING count(*) >= 2
   AND count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) > 1
"""

DAILY_OHLC_SQL = f"""
WITH cur AS ({LATEST_BAR_VERSIONS_SQL})
SELECT symbol, CAST(bar_ts AS DATE) AS day, count(*) AS bars,
       arg_min_null(open, bar_ts) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, bar_ts) AS close, sum(volume) AS volume
FROM cur
GROUP BY symbol, CAST(bar_ts AS DATE)
"""

VWAP_SQL = f"""
WITH cur AS ({LATEST_BAR_VERSIONS_SQL}),
used AS (
  SELECT *, close IS NOT NULL AND NOT isnan(close) AND volume IS NOT NULL AND volume > 0 AS ok FROM cur
)
SELECT symbol, CAST(bar_ts AS DATE) AS day,
       sum(CASE WHEN ok THEN close * volume END) / sum(CASE WHEN ok THEN volume END) AS vwap,
       count(CASE WHEN ok THEN 1 END) AS used_bars,
       coalesce(sum(CASE WHEN ok THEN volume END), 0) AS volume
FROM used
GROUP BY symbol, CAST(bar_ts AS DATE)
"""

LATEST_CLOSE_SQL = """
SELECT symbol, bar_ts, bar_seq, close
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC, bar_seq DESC) = 1
"""

ROUND_PRICE_SQL = """
WITH parts AS (
  SELECT bar_seq, close, close * 100 AS y, close * 134217729.0 AS c FROM price_bars
), exact AS (
  SELECT *, c - (c - close) AS hi FROM parts
), err AS (
  SELECT *, (hi * 100 - y) + (close - hi) * 100 AS e, round_even(y, 0) AS r FROM exact
)
SELECT bar_seq, close,
       CASE WHEN isfinite(close) AND abs(close) < 1e15 THEN
            (CASE WHEN abs(y - r) = 0.5 AND e <> 0 THEN y + sign(e) * 0.5 ELSE r END) / 100
            ELSE close END AS close_cents
FROM err
"""

FORMAT_MARKET_TIME_SQL = """
WITH z AS (
  SELECT b.bar_seq, b.bar_ts,
         date_diff('minute', timezone('UTC', timezone(s.exchange_zone, b.bar_ts)), b.bar_ts) AS m
  FROM price_bars b JOIN securities s ON b.symbol = s.symbol
)
SELECT bar_seq,
       strftime(bar_ts, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN m < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0') || ':'
       || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0') AS market_timestamp
FROM z
"""

BAR_SCAN_SQL = """
SELECT b.bar_seq, b.symbol, b.bar_ts, b.open, b.high, b.low, b.close, b.volume, b.fetched_at
FROM price_bars b JOIN securities s ON b.symbol = s.symbol
WHERE timezone(s.exchange_zone, b.bar_ts) >  TIMESTAMPTZ '2026-03-19 15:00:00+00'
  AND timezone(s.exchange_zone, b.bar_ts) <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
"""

ACTIVE_WATCHLIST_SQL = """
WITH active AS (
  SELECT list_name, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol, added_at
  FROM watch_entries
  WHERE added_at <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
    AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-20 15:00:00+00')
)
SELECT a.list_name, a.symbol, min(a.added_at) AS added_at,
       bool_or(s.symbol IS NOT NULL) AS listed
FROM active a LEFT JOIN securities s ON a.symbol = s.symbol
GROUP BY a.list_name, a.symbol
"""

WATCHED_CORE_AT_POLL_SQL = """
SELECT DISTINCT upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
FROM watch_entries
WHERE list_name = 'core'
  AND added_at <= TIMESTAMPTZ '2026-03-20 15:00:00+00'
  AND (removed_at IS NULL OR removed_at > TIMESTAMPTZ '2026-03-20 15:00:00+00')
"""

MISSING_SYMBOLS_SQL = f"""
WITH w AS ({WATCHED_CORE_AT_POLL_SQL}),
seen AS (SELECT DISTINCT b.symbol FROM ({BAR_SCAN_SQL}) b)
SELECT w.symbol FROM w WHERE w.symbol NOT IN (SELECT symbol FROM seen)
"""

PRODUCE_POLL_TICKS_SQL = f"""
WITH w AS ({WATCHED_CORE_AT_POLL_SQL}),
bars AS (
  SELECT b.*, s.exchange_zone FROM ({BAR_SCAN_SQL}) b JOIN securities s ON b.symbol = s.symbol
  WHERE b.symbol IN (SELECT symbol FROM w)
),
latest AS (
  SELECT * FROM bars
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timezone(exchange_zone, bar_ts) DESC, bar_seq DESC) = 1
),
parts AS (
  SELECT *, close * 100 AS y, close * 134217729.0 AS c FROM latest
),
err AS (
  SELECT *, (c - (c - close)) AS hi FROM parts
),
rounded AS (
  SELECT *, (hi * 100 - y) + (close - hi) * 100 AS e, round_even(y, 0) AS r,
         date_diff('minute', timezone('UTC', timezone(exchange_zone, bar_ts)), bar_ts) AS m
  FROM err
)
SELECT symbol,
       CASE WHEN isfinite(close) AND abs(close) < 1e15 THEN
            (CASE WHEN abs(y - r) = 0.5 AND e <> 0 THEN y + sign(e) * 0.5 ELSE r END) / 100
            ELSE close END AS price,
       '2026-03-20T15:00:00' AS timestamp,
       strftime(bar_ts, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN m < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(m) // 60 AS VARCHAR), 2, '0') || ':'
       || lpad(CAST(abs(m) % 60 AS VARCHAR), 2, '0') AS market_timestamp
FROM rounded
"""

POLL_SNAPSHOTS_SQL = """
WITH polls AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-16 13:00:00+00',
                                TIMESTAMPTZ '2026-03-16 17:00:00+00', INTERVAL 10 SECOND)) AS poll_ts
),
watched AS (
  SELECT DISTINCT p.poll_ts, upper(regexp_replace(e.symbol, '^\\s+|\\s+$', '', 'g')) AS symbol
  FROM polls p JOIN watch_entries e
    ON e.list_name = 'core' AND e.added_at <= p.poll_ts
   AND (e.removed_at IS NULL OR e.removed_at > p.poll_ts)
),
bars AS (
  SELECT b.symbol, b.bar_ts, b.bar_seq, b.close, timezone(s.exchange_zone, b.bar_ts) AS bar_time
  FROM price_bars b JOIN securities s ON b.symbol = s.symbol
),
hits AS (
  SELECT w.poll_ts, w.symbol, b.bar_ts, b.bar_seq, b.close
  FROM watched w JOIN bars b
    ON b.symbol = w.symbol AND b.bar_time <= w.poll_ts AND b.bar_time > w.poll_ts - INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY w.poll_ts, w.symbol ORDER BY b.bar_time DESC, b.bar_seq DESC) = 1
),
parts AS (SELECT *, close * 100 AS y, close * 134217729.0 AS c FROM hits),
err AS (SELECT *, (c - (c - close)) AS hi FROM parts),
rounded AS (SELECT *, (hi * 100 - y) + (close - hi) * 100 AS e, round_even(y, 0) AS r FROM err)
SELECT poll_ts, symbol, bar_ts, bar_seq,
       CASE WHEN isfinite(close) AND abs(close) < 1e15 THEN
            (CASE WHEN abs(y - r) = 0.5 AND e <> 0 THEN y + sign(e) * 0.5 ELSE r END) / 100
            ELSE close END AS price
FROM rounded
"""

BAR_FETCH_DELAYS_SQL = """
WITH d AS (
  SELECT b.symbol,
         (epoch_us(b.fetched_at) - epoch_us(timezone(s.exchange_zone, b.bar_ts) + INTERVAL 60 SECOND)) / 1e6 AS delay
  FROM price_bars b JOIN securities s ON b.symbol = s.symbol
)
SELECT symbol, count(*) AS bars, avg(delay) AS mean_delay_seconds, min(delay) AS min_delay_seconds,
       max(delay) AS max_delay_seconds, count(*) FILTER (WHERE delay > 3600) AS late_bars
FROM d GROUP BY symbol
"""

DAILY_CHANGES_SQL = f"""
WITH daily AS ({DAILY_OHLC_SQL}),
pairs AS (SELECT symbol, day, close, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous FROM daily)
SELECT symbol, day, close, close / previous - 1 AS change
FROM pairs WHERE isfinite(close) AND close > 0 AND isfinite(previous) AND previous > 0
"""

DAILY_MARKET_MOVERS_SQL = f"""
WITH moved AS (
  SELECT s.exchange, c.day, CASE WHEN c.change > 0 THEN 'gain' ELSE 'loss' END AS side, c.symbol, c.close, c.change
  FROM ({DAILY_CHANGES_SQL}) c JOIN securities s ON s.symbol = c.symbol
  WHERE c.change <> 0
)
SELECT exchange, day, side,
       row_number() OVER (PARTITION BY exchange, day, side ORDER BY abs(change) DESC, symbol) AS rank,
       symbol, close, change
FROM moved
QUALIFY rank <= 5
"""

WATCHLIST_INDEX_HISTORY_SQL = f"""
WITH members AS (
  SELECT DISTINCT w.list_name, c.day, c.symbol, c.change
  FROM ({DAILY_CHANGES_SQL}) c JOIN watch_entries w ON upper(trim(w.symbol)) = c.symbol
   AND w.added_at <= timezone('UTC', CAST(c.day AS TIMESTAMP))
   AND (w.removed_at IS NULL OR w.removed_at > timezone('UTC', CAST(c.day AS TIMESTAMP)))
), days AS (
  SELECT list_name, day, count(*) AS members, avg(change) AS day_return FROM members GROUP BY list_name, day
)
SELECT list_name, day, members, day_return,
       100 * product(1 + day_return) OVER (PARTITION BY list_name ORDER BY day) AS level
FROM days
"""

BAR_HISTORY_SQL = """
WITH fetches AS (SELECT DISTINCT symbol, bar_ts, fetched_at FROM price_bars),
known AS (
  SELECT f.symbol, f.bar_ts, f.fetched_at, b.open, b.high, b.low, b.close, b.volume
  FROM fetches f JOIN price_bars b ON b.symbol = f.symbol AND b.bar_ts = f.bar_ts AND b.fetched_at <= f.fetched_at
  QUALIFY row_number() OVER (PARTITION BY f.symbol, f.bar_ts, f.fetched_at ORDER BY b.bar_seq DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS place, lag(open) OVER w AS o, lag(high) OVER w AS h, lag(low) OVER w AS l, lag(close) OVER w AS c, lag(volume) OVER w AS v
  FROM known WINDOW w AS (PARTITION BY symbol, bar_ts ORDER BY fetched_at)
)
SELECT symbol, bar_ts, open, high, low, close, volume, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_at) AS valid_to
FROM (SELECT * FROM compared WHERE place = 1 OR open IS DISTINCT FROM o OR high IS DISTINCT FROM h
      OR low IS DISTINCT FROM l OR close IS DISTINCT FROM c OR volume IS DISTINCT FROM v)
"""
