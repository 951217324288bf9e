"""Stateful streaming jobs: latest close, current quotes, counts and bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.functions.times import ts_literal
from quoteline.operators import ingest
from quoteline.operators.quotes import STREAM_QUOTE_ORDER, merge_quotes
from quoteline.schemas import LANDED_COLUMNS, LANDED_TICK
from quoteline.sources import snapshots, versions
from quoteline.streaming.runner import start

LATEST_CLOSE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_ts", T.TimestampNTZType()),
        T.StructField("bar_seq", T.LongType()),
        T.StructField("close", T.DoubleType()),
    ]
)
HOURLY_COUNTS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("ticks", T.LongType()),
    ]
)
LANDING_HOURS = T.StructType(
    [
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _merge_snapshot(spark: SparkSession, root: str, batch_id: int, schema, merge) -> None:
    """Write snapshot batch_id + 1 as merge(latest snapshot <= batch_id)."""
    prev = snapshots.read_snapshot(spark, root, schema, snapshots.latest_version(spark, root, at_most=batch_id))
    snapshots.write_snapshot(merge(prev), root, batch_id + 1)


def merge_days(batch: DataFrame, batch_id: int, root: str, schema: T.StructType, day: Column, merge) -> None:
    """Merge a batch's rows into the table at ``root``, writing only the days that it touches.

    The rows are stored first, so the batch is worked out once, and again only if its trigger is repeated.
    """
    spark = batch.sparkSession
    changes = spark.read.schema(schema).parquet(snapshots.write_once(batch.select(schema.names), f"{root}/changes/batch_id={batch_id}"))
    versions.merge_parts(spark, root, schema, day, changes, merge, batch_id + 1)


def latest_close_stream(bars: DataFrame, root: str, checkpoint: str, trigger: str | None = None):
    """Keep each symbol's latest bar (greatest bar_ts, then bar_seq) current.

    The streaming aggregate holds one state row per symbol; each trigger's
    updated symbols are merged into a snapshot table with the same rule, so
    a late older bar never replaces a newer one.
    """
    order = F.struct("bar_ts", "bar_seq")
    latest = bars.groupBy("symbol").agg(F.max_by(F.struct("bar_ts", "bar_seq", "close"), order).alias("_b"))
    updates = latest.select("symbol", "_b.bar_ts", "_b.bar_seq", "_b.close")

    def merge(batch: DataFrame, batch_id: int) -> None:
        def combine(prev: DataFrame) -> DataFrame:
            both = prev.unionByName(batch)
            best = both.groupBy("symbol").agg(F.max_by(F.struct("bar_ts", "bar_seq", "close"), order).alias("_b"))
            return best.select("symbol", "_b.bar_ts", "_b.bar_seq", "_b.close")

        _merge_snapshot(batch.sparkSession, root, batch_id, LATEST_CLOSE, combine)

    writer = updates.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def upsert_quotes_stream(records: DataFrame, root: str, checkpoint: str, trigger: str | None = None):
    """Merge each micro-batch's valid, timed ticks into the current-quote table.

    A symbol's row is replaced by a greater (timestamp, price,
    market_timestamp); the batch's processing time plays no part, so a
    replayed or late batch changes nothing it should not.
    """
    ticks = ingest.clean_ticks(records).where(F.col("timestamp").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LANDED_COLUMNS)
        _merge_snapshot(
            batch.sparkSession, root, batch_id, LANDED_TICK, lambda prev: merge_quotes(prev, rows, STREAM_QUOTE_ORDER)
        )

    writer = ticks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def hourly_counts_stream(
    records: DataFrame, root: str, checkpoint: str, trigger: str | None = None, lateness: str | None = None
):
    """Count valid ticks per symbol and event hour, late ticks included.

    By default there is no watermark: every hour stays open, so a tick
    arriving days late is still counted (state grows with symbols x hours).
    With ``lateness`` (such as ``"7 days"``) hours older than that behind
    the newest event time are closed and their state dropped; later ticks
    for them are then not counted. Updated counts are merged into a
    table (see :mod:`quoteline.sources.versions`) after each trigger, which rewrites only the days they fall on.
    """
    ticks = ingest.clean_ticks(records).where(F.col("timestamp").isNotNull())
    if lateness:
        ticks = ticks.withWatermark("timestamp", lateness)
    # An hour is a tumbling event-time window, which lets a watermark close it.
    counts = (
        ticks.groupBy("symbol", F.window("timestamp", "1 hour").alias("_w"))
        .agg(F.count(F.lit(1)).alias("ticks"))
        .select("symbol", F.col("_w.start").alias("hour"), "ticks")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        def combine(before: DataFrame, changes: DataFrame) -> DataFrame:
            return before.unionByName(changes).groupBy("symbol", "hour").agg(F.max("ticks").alias("ticks"))

        merge_days(batch, batch_id, root, HOURLY_COUNTS, F.to_date("hour"), combine)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def minute_bars_stream(
    records: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = None, lateness: str = "10 minutes"
):
    """One-minute OHLC bars per symbol, emitted once the watermark closes the
    minute; ticks later than ``lateness`` behind the newest event are dropped."""
    ticks = ingest.clean_ticks(records, keep=("partition", "offset")).where(F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    bars = (
        ticks.withWatermark("timestamp", lateness)
        .groupBy("symbol", F.window("timestamp", "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("ticks"),
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
        )
        .select("symbol", F.col("w.start").alias("minute"), "ticks", "open", "high", "low", "close")
    )
    writer = (
        bars.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)


def landing_monitor_stream(records: DataFrame, root: str, checkpoint: str, trigger: str | None = None):
    """Count the rows landed per hour of processing time, continuously."""
    landed = ingest.clean_ticks(records).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull()
    )
    counts = landed.groupBy(F.date_trunc("hour", "processing_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        def combine(prev: DataFrame) -> DataFrame:
            return prev.unionByName(batch).groupBy("hour_start").agg(F.max("rows").alias("rows"))

        _merge_snapshot(batch.sparkSession, root, batch_id, LANDING_HOURS, combine)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def landing_alerts(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Every hour from the first landing hour to ``until`` (default: now) with
    its landed rows; ``alert`` is true for hours in which nothing landed."""
    counts = snapshots.read_snapshot(spark, root, LANDING_HOURS)
    end = F.current_timestamp() if until is None else ts_literal(until)
    bounds = counts.agg(F.min("hour_start").alias("_first"), F.max("hour_start").alias("_last"))
    hours = bounds.select(
        F.explode(
            F.sequence("_first", F.greatest("_last", F.date_trunc("hour", end)), F.expr("INTERVAL 1 HOUR"))
        ).alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").select(
        "hour_start",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("rows").isNull().alias("alert"),
    )
