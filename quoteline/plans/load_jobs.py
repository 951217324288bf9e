"""Loads and publications over a folder of tables.

Each job writes into a fresh folder under the session's shared root (see
:func:`quoteline.session.new_work_dir`) unless a target is given, and
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.operators import ingest, landed, polling
from quoteline.plans import loads
from quoteline.plans.bar_jobs import FORMAT_MARKET_TIME_SQL, ROUND_PRICE_SQL, produce_poll_ticks
from quoteline.plans.common import LOAD_TIME, table, topic_records
from quoteline.session import new_work_dir
from quoteline.sources.tables import TableRef, read_table
from quoteline.sources.topic import scan_topic

#: Processing time of the standard run of the whole data flow.
FLOW_TIME = dt.datetime(2026, 3, 31, 0, 0, 0)


def ingest_topic_batch(
    spark: SparkSession,
    tables_dir: str,
    now=LOAD_TIME,
    on_violation: str = "drop",
    target: TableRef | None = None,
) -> DataFrame:
    """Batch-load the whole retained topic into the landed table; return the
    appended rows. The freshness count is printed after the load."""
    target = target or TableRef(path=new_work_dir(spark, "landed"))
    report = loads.batch_ingest(spark, topic_records(spark, tables_dir), target, now, on_violation)
    return report.appended


def dedupe_landed_ticks(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Each distinct landed message once, with its first landing time and count,
    written as a new table."""
    output = output or new_work_dir(spark, "landed-deduped")
    return loads.write_table(landed.dedupe_landed(table(spark, tables_dir, "landed_ticks")), output)


def upsert_current_quotes(spark: SparkSession, tables_dir: str, now=LOAD_TIME, root: str | None = None) -> DataFrame:
    """Current-quote table: the landed table, then the topic's clean ticks, merged."""
    root = root or new_work_dir(spark, "current-quotes")
    loads.upsert_quotes(spark, root, table(spark, tables_dir, "landed_ticks"))
    ticks = ingest.clean_ticks(topic_records(spark, tables_dir), now=now)
    return loads.upsert_quotes(spark, root, ticks)


def republish_landed_ticks(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Replay the distinct landed messages to a topic folder as JSON records."""
    location = location or new_work_dir(spark, "republished")
    loads.republish(table(spark, tables_dir, "landed_ticks"), location)
    return spark.read.parquet(location).select("key", "value", "topic")


def publish_poll_ticks(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Produce one poll's ticks and publish each as a JSON message."""
    location = location or new_work_dir(spark, "published")
    loads.publish_ticks(produce_poll_ticks(spark, tables_dir), location)
    return spark.read.parquet(location).select("key", "value", "topic")


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, now=LOAD_TIME, root: str | None = None) -> DataFrame:
    """Route unlandable records to a dead-letter folder (and the rest to the
    landed folder) in one pass; return the dead letters."""
    root = root or new_work_dir(spark, "routed")
    _, dead = loads.route_records(spark, topic_records(spark, tables_dir), root, now)
    return dead.where(F.col("reason").isNotNull())


def run_data_flow(
    spark: SparkSession, tables_dir: str, now=FLOW_TIME, location: str | None = None, target: TableRef | None = None
) -> DataFrame:
    """The whole way of a quote: every fetched bar becomes a message of a topic, which is then ingested.

    Returns the landed table. Messages that are too long are skipped and logged, as is the
    number of rows that are fresh after the load.
    """
    location = location or new_work_dir(spark, "flow-topic")
    target = target or TableRef(path=new_work_dir(spark, "flow-landed"))
    quotes = polling.fetched_ticks(table(spark, tables_dir, "price_bars"), table(spark, tables_dir, "securities"))
    loads.publish_ticks(quotes, location)
    loads.batch_ingest(spark, scan_topic(spark, location), target, now, "drop")
    return read_table(spark, target)


def mirror_topic(
    spark: SparkSession, tables_dir: str, topic: str = "quotes.equity.ticks.v2", location: str | None = None
) -> DataFrame:
    """Copy the retained topic to a new one; report every record and whether it was delivered."""
    return loads.mirror_records(topic_records(spark, tables_dir, topic=None), topic, location or new_work_dir(spark, "mirrored"))


# Result SQL (DuckDB, over the tables registered as views under their
# names) stating what the loads above return.

DEDUPE_LANDED_SQL = """
SELECT symbol, price, timestamp, market_timestamp, min(processing_time) AS first_processing_time,
       count(*) AS landings
FROM landed_ticks GROUP BY symbol, price, timestamp, market_timestamp
"""

TABLE_APPEND_TWICE_SQL = """
SELECT symbol, price, timestamp, market_timestamp, processing_time FROM landed_ticks
UNION ALL
SELECT symbol, price, timestamp, market_timestamp, processing_time FROM landed_ticks
"""

DEFAULT_PROCESSING_TIME_SQL = """
SELECT symbol, price, timestamp, market_timestamp, TIMESTAMPTZ '2026-03-28 00:00:00+00' AS processing_time
FROM landed_ticks
"""

MIRROR_TOPIC_SQL = """
SELECT topic, partition, "offset", bytes, bytes <= 4096 AS delivered
FROM (SELECT *, coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS bytes FROM tick_topic)
"""

RUN_DATA_FLOW_SQL = f"""
WITH rounded AS ({ROUND_PRICE_SQL}), times AS ({FORMAT_MARKET_TIME_SQL})
SELECT b.symbol, CAST(CAST(r.close_cents AS FLOAT) AS DOUBLE) AS price, b.fetched_at AS timestamp, t.market_timestamp,
       TIMESTAMPTZ '2026-03-31 00:00:00+00' AS processing_time
FROM price_bars b JOIN rounded r USING (bar_seq) JOIN times t USING (bar_seq)
WHERE r.close_cents > 0
"""
