"""Streaming jobs over a folder of tables, run to completion.

Each job streams the table folder's topic (or bar log) with an
``availableNow`` trigger into a fresh folder with its own checkpoint, and
returns the sink's contents. Rerunning a job on the same checkpoint adds
nothing that was already processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteline.operators import bars
from quoteline.plans.common import table
from quoteline.schemas import LANDED_TICK
from quoteline.session import new_work_dir, use_utc
from quoteline.sources import snapshots, versions
from quoteline.sources.folder import table_path
from quoteline.sources.topic import stream_topic
from quoteline.streaming import alerts
from quoteline.streaming import ingest as stream_ingest
from quoteline.streaming import state


def _stream_path(tables_dir: str, name: str) -> str:
    # The file stream source wants a folder or a glob. A table kept as one
    # file is named by a one-alternative glob, which matches just that file
    # and any new files written under it when it is a folder.
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_topic(spark, _stream_path(tables_dir, "tick_topic"))


def stream_ingest_ticks(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Land the topic continuously, exactly once across restarts."""
    work = work or new_work_dir(spark, "stream-ingest")
    stream_ingest.ingest_stream(_topic_stream(spark, tables_dir), f"{work}/landed", f"{work}/checkpoint")
    return spark.read.schema(LANDED_TICK).parquet(f"{work}/landed")


def stream_quarantine(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Route unlandable records to a dead-letter folder while landing the rest."""
    work = work or new_work_dir(spark, "stream-quarantine")
    stream_ingest.quarantine_stream(
        _topic_stream(spark, tables_dir), f"{work}/landed", f"{work}/dead_letter", f"{work}/checkpoint"
    )
    return snapshots.read_units(spark, f"{work}/dead_letter", stream_ingest.DEAD_LETTER)


def stream_dedupe_messages(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each distinct valid message once, resends removed wherever they occur."""
    work = work or new_work_dir(spark, "stream-dedupe")
    stream_ingest.dedupe_stream(_topic_stream(spark, tables_dir), f"{work}/messages", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/messages")


def stream_latest_close(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Each symbol's latest bar close, kept current as bars stream in."""
    use_utc(spark)
    work = work or new_work_dir(spark, "stream-latest-close")
    bars_path = table_path(tables_dir, "price_bars")
    bars = spark.readStream.schema(spark.read.parquet(bars_path).schema).parquet(_stream_path(tables_dir, "price_bars"))
    state.latest_close_stream(bars, f"{work}/latest", f"{work}/checkpoint")
    return snapshots.read_snapshot(spark, f"{work}/latest", state.LATEST_CLOSE)


def stream_upsert_current_quotes(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Merge valid ticks into a current-quote table continuously."""
    work = work or new_work_dir(spark, "stream-quotes")
    state.upsert_quotes_stream(_topic_stream(spark, tables_dir), f"{work}/quotes", f"{work}/checkpoint")
    quotes = snapshots.read_snapshot(spark, f"{work}/quotes", LANDED_TICK)
    return quotes.select("symbol", "price", "timestamp", "market_timestamp")


def stream_hourly_tick_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Valid ticks per symbol and event hour, counted continuously."""
    work = work or new_work_dir(spark, "stream-hourly")
    state.hourly_counts_stream(_topic_stream(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint")
    return versions.read_version(spark, f"{work}/counts", state.HOURLY_COUNTS)


def stream_minute_bars(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Closed one-minute bars, emitted as the watermark passes them."""
    work = work or new_work_dir(spark, "stream-minute-bars")
    state.minute_bars_stream(_topic_stream(spark, tables_dir), f"{work}/bars", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/bars")


def stream_freshness_monitor(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Rows landed per hour of processing time, with an alert for empty hours."""
    work = work or new_work_dir(spark, "stream-monitor")
    state.landing_monitor_stream(_topic_stream(spark, tables_dir), f"{work}/hours", f"{work}/checkpoint")
    return state.landing_alerts(spark, f"{work}/hours")


def stream_price_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The first tick of each day that trades 5% away from the previous close, for every list that watches the symbol."""
    work = work or new_work_dir(spark, "stream-alerts")
    closes = bars.daily_ohlc(bars.latest_bar_versions(table(spark, tables_dir, "price_bars")))
    alerts.price_alerts_stream(
        _topic_stream(spark, tables_dir), closes, table(spark, tables_dir, "watch_entries"), table(spark, tables_dir, "securities"),
        f"{work}/alerts", f"{work}/checkpoint",
    )
    return alerts.read_alerts(spark, f"{work}/alerts")
