"""Loads into the landed table and the offset commit log.

These jobs write. Each takes its tables as :class:`TableRef` arguments; a
failing read or write raises (a failed load never looks successful).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from quoteline.functions.messages import encode_tick
from quoteline.functions.times import format_poll_time, ts_literal
from quoteline.operators import ingest, landed, offsets, quality
from quoteline.operators.quotes import merge_quotes
from quoteline.schemas import LANDED_COLUMNS, LANDED_TICK, OFFSET_COMMIT, REQUIRED_COLUMNS, TICK_TOPIC
from quoteline.sources import snapshots
from quoteline.sources.tables import TableRef, append, ensure_table, fill_processing_time, read_table, table_exists
from quoteline.sources.topic import publish
from quoteline.session import checkpoint_dir, new_work_dir


_log = logging.getLogger(__name__)


class ServiceUnavailable(RuntimeError):
    """The topic or the compute cluster cannot be reached."""


@dataclass
class IngestReport:
    """What one load did: the rows it appended, rows dropped, and the freshness count."""

    appended: DataFrame
    dropped_rows: int
    record_count: DataFrame


_FILE_FORMATS = {"parquet", "orc", "json", "csv", "avro", "delta", "text"}


def _utc(now) -> dt.datetime:
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(now, dt.datetime) and now.tzinfo is not None:
        return now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now


def _enforce(df: DataFrame, ref: TableRef, on_violation: str):
    """Required-column enforcement before a write.

    File tables check inline: a violating row fails the write job, whose
    commit protocol then leaves nothing written, all in one pass. Other
    writers (JDBC) cannot undo partial writes, so they check first.
    """
    obs = Observation("required_columns")
    if on_violation == "fail" and ref.fmt not in _FILE_FORMATS:
        bad = quality.first_violation(df)
        if bad:
            raise quality.RequiredColumnError(f"required column {bad} is null")
        return df, obs
    return quality.require_columns(df, REQUIRED_COLUMNS, on_violation, obs), obs


def _write_checked(df: DataFrame, ref: TableRef, on_violation: str) -> int:
    checked, obs = _enforce(df, ref, on_violation)
    try:
        append(checked, ref)
    except Exception as exc:
        text = str(exc)
        if "required column" in text:
            col = next((c for c in REQUIRED_COLUMNS if f"required column {c} is null" in text), "?")
            raise quality.RequiredColumnError(f"required column {col} is null") from exc
        raise
    if on_violation == "drop":
        return int(obs.get.get("dropped_rows") or 0)
    return 0


def batch_ingest(
    spark: SparkSession,
    records: DataFrame,
    target: TableRef,
    now=None,
    on_violation: str = "fail",
    transforms=(),
    hours: float = 1.0,
) -> IngestReport:
    """Load the topic records into the landed table, then check freshness.

    Creates the table if absent (existing rows stay), cleans every record
    (processing_time = ``now``), applies user ``transforms`` in order,
    enforces the required columns by ``on_violation`` ('fail' or 'drop')
    and appends with no deduplication: two runs over the same topic land
    every message twice. Returns the appended rows, the dropped count and
    the count of rows processed within ``hours`` of ``now``.
    """
    stamp = _utc(now)
    ensure_table(spark, target)
    ticks = ingest.clean_ticks(records, now=stamp)
    for t in transforms:
        ticks = ticks.transform(t)
    # Written aside first: exactly these rows are appended and reported.
    staged = TableRef(path=new_work_dir(spark, "load"))
    dropped = _write_checked(ticks.select(*LANDED_COLUMNS), staged, on_violation)
    appended = read_table(spark, staged)
    append(appended, target)
    table = read_table(spark, target)
    fresh = quality.freshness_count(table, stamp, hours)
    _log.info(
        "loaded %s at %s: %d rows dropped for missing required columns, %d rows fresh",
        target.describe(), stamp, dropped, fresh.first()["record_count"],
    )
    return IngestReport(appended, dropped, fresh)


def check_services(
    spark: SparkSession,
    topic_location: str | None,
    topic_format: str = "parquet",
    topic: str = TICK_TOPIC,
    topic_options: dict | None = None,
) -> None:
    """Fail fast when the topic or the cluster is unreachable.

    The cluster is asked for a trivial job; the topic must exist (a folder)
    or answer a one-record bounded read (Kafka).
    """
    try:
        spark.range(1).count()
    except Exception as exc:
        raise ServiceUnavailable("Spark cluster is not reachable") from exc
    if topic_format == "kafka":
        from quoteline.sources.topic import scan_topic

        try:
            scan_topic(spark, topic=topic, fmt="kafka", options=topic_options).limit(1).count()
        except Exception as exc:
            raise ServiceUnavailable(f"topic {topic} is not reachable") from exc
    elif not topic_location or not table_exists(spark, TableRef(path=topic_location)):
        raise ServiceUnavailable(f"topic data not found at {topic_location}")


def run_workflow(
    spark: SparkSession,
    records: DataFrame,
    target: TableRef,
    topic_location: str | None = None,
    topic_format: str = "parquet",
    now=None,
    on_violation: str = "fail",
    hours: float = 1.0,
    min_rows: int | None = None,
    topic_options: dict | None = None,
) -> DataFrame:
    """The workflow's run: check services, create the table if absent, batch
    ingest the topic, then return the freshness count of the table.

    A count of 0 does not fail the run unless ``min_rows`` is given.
    """
    check_services(spark, topic_location, topic_format, topic_options=topic_options)
    report = batch_ingest(spark, records, target, now, on_violation, hours=hours)
    if min_rows is not None:
        count = report.record_count.first()["record_count"]
        if count < min_rows:
            raise RuntimeError(f"freshness check failed: {count} rows < {min_rows}")
    return report.record_count


def append_rows(spark: SparkSession, rows: DataFrame, target: TableRef) -> None:
    """Create the table if absent and append ``rows`` unchanged."""
    ensure_table(spark, target)
    append(rows, target)


def land_with_default_time(spark: SparkSession, rows: DataFrame, target: TableRef, now=None) -> DataFrame:
    """Append rows, filling a missing processing_time with the write's time.

    Returns the rows as written.
    """
    stamp = _utc(now)
    filled = fill_processing_time(rows, stamp).select(*LANDED_COLUMNS)
    written = write_table(filled, new_work_dir(spark, "filled"))
    ensure_table(spark, target)
    append(written, target)
    return written


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def new_messages(records: DataFrame, landed_rows: DataFrame, now) -> DataFrame:
    """Cleaned topic messages not yet in the landed table, each once.

    Candidates lack no required column. Messages match on symbol, event
    time, market_timestamp (null equals null) and the price in cents (NaN
    equals NaN); the output price is the cent value.

    Only landed rows inside the candidates' event-time range can match, so
    the table is read through a range filter on its bare ``timestamp``
    column: the scan skips row groups (or partitions) outside it, and a
    load costs in proportion to the span of new data, not to all history.
    The candidates are written once to the checkpoint folder, since they
    give both that range and the output.
    """
    stamp = _utc(now)
    cands = ingest.clean_ticks(records, now=stamp).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull()
    )
    checkpoint_dir(records.sparkSession)
    cand_keys = landed.message_key(cands).checkpoint(eager=True)
    span = cand_keys.agg(F.unix_micros(F.min("timestamp")).alias("lo"), F.unix_micros(F.max("timestamp")).alias("hi")).first()
    keys = ["symbol", "price", "timestamp", "market_timestamp"]
    if span["lo"] is None:
        return cand_keys.select(*keys).withColumn("processing_time", ts_literal(stamp))
    nearby = landed_rows.where(
        (F.col("timestamp") >= F.timestamp_micros(F.lit(span["lo"]))) & (F.col("timestamp") <= F.timestamp_micros(F.lit(span["hi"])))
    )
    old_keys = landed.message_key(nearby).withColumn("_new", F.lit(False))
    flags = cand_keys.withColumn("_new", F.lit(True)).unionByName(old_keys).groupBy(*keys).agg(
        F.min(F.col("_new").cast("int")).alias("_only_new")
    )
    fresh = flags.where(F.col("_only_new") == 1).select(*keys)
    return fresh.withColumn("processing_time", ts_literal(stamp))


def ingest_new_messages(
    spark: SparkSession, records: DataFrame, target: TableRef, staging_path: str, now=None
) -> DataFrame:
    """Idempotent batch load: append only messages the table does not hold yet.

    The new rows are written to ``staging_path`` first (which also cuts the
    lineage between reading the table and appending to it), then appended.
    A second run after the first appends nothing.
    """
    stamp = _utc(now)
    ensure_table(spark, target)
    fresh = new_messages(records, read_table(spark, target), stamp)
    staged = write_table(fresh.select(*LANDED_COLUMNS), staging_path)
    append(staged, target)
    return staged


def resume_ingest(
    spark: SparkSession,
    records: DataFrame,
    commits: TableRef,
    target: TableRef,
    staging_path: str,
    now=None,
) -> DataFrame:
    """Restart the offset-tracking ingest from the last committed offsets.

    Records that are committed are left out by the topic's scan. The read is planned first: per partition, from its greatest committed
    end offset (or its first record) to its greatest offset now. The plan
    is one row per partition, written once, and both the read and the new
    commits use it, so records that reach the topic during the run are
    neither landed nor committed (the next run takes them). Kept ticks are
    staged, appended to the landed table, and only then one commit per
    partition read is recorded under the next run id. An immediate second
    run lands nothing.
    """
    stamp = _utc(now)
    ensure_table(spark, target)
    ensure_table(spark, commits, OFFSET_COMMIT, required=(), defaults={})
    checkpoint_dir(spark)
    log = read_table(spark, commits, OFFSET_COMMIT)
    backlog = records.where(offsets.after_commits(log))
    plan = offsets.start_offsets(backlog, log).checkpoint(eager=True)
    unread = offsets.unread_records(backlog, plan)
    kept = ingest.clean_ticks(unread, now=stamp, keep=("topic", "partition", "offset")).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull()
    )
    staged = write_table(kept, staging_path)
    append(staged.select(*LANDED_COLUMNS), target)

    maxima = log.agg(F.max("run_id").alias("r"), F.max("commit_id").alias("c")).first()
    run_id = (maxima["r"] or 0) + 1
    first_commit = (maxima["c"] or 0) + 1
    # One row per partition read; numbering them needs only that small set.
    order = Window.orderBy("topic", "partition")
    fresh = offsets.next_commits(plan, run_id, stamp).withColumn(
        "commit_id", (F.lit(first_commit) + F.row_number().over(order) - 1).cast("bigint")
    )
    append(fresh, commits, OFFSET_COMMIT)
    return staged.select("partition", "offset", *LANDED_COLUMNS)


def upsert_quotes(spark: SparkSession, root: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the current-quote table kept under ``root``."""
    version = snapshots.latest_version(spark, root)
    current = snapshots.read_snapshot(spark, root, LANDED_TICK, version)
    merged = merge_quotes(current, updates.select(*LANDED_COLUMNS))
    snapshots.write_snapshot(merged, root, version + 1)
    return snapshots.read_snapshot(spark, root, LANDED_TICK, version + 1)


def republish(landed_rows: DataFrame, location: str, topic: str = TICK_TOPIC, fmt: str = "parquet") -> None:
    """Replay each distinct landed message with an event time to a topic as JSON."""
    msgs = landed.dedupe_landed(landed_rows).where(F.col("timestamp").isNotNull())
    out = msgs.select(
        F.lit(None).cast("binary").alias("key"),
        encode_tick("symbol", "price", format_poll_time("timestamp"), "market_timestamp").alias("value"),
        F.lit(topic).alias("topic"),
    )
    publish(out, location, fmt)


def publish_ticks(
    ticks: DataFrame, location: str | None, topic: str = TICK_TOPIC, fmt: str = "parquet", max_bytes: int = 1_000_000
) -> DataFrame:
    """Publish produced tick rows, one keyless JSON message each.

    A message longer than ``max_bytes``, which the brokers would refuse, is skipped and
    reported: in the log, and as a row (topic, bytes, symbol, timestamp) of the result. The
    limit is that of a broker with default settings. A send that fails for another reason is retried by the
    writer, and fails the run after its last retry.
    """
    value = encode_tick("symbol", "price", "timestamp", "market_timestamp")
    out = ticks.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(topic).alias("topic"), "symbol", "timestamp")
    length = F.octet_length("value").cast("bigint")
    seen = Observation("published")
    publish(out.observe(seen, F.count(F.when(length > max_bytes, 1)).alias("skipped")).where(length <= max_bytes), location, fmt)
    if seen.get["skipped"]:
        _log.warning("%d messages longer than %d bytes were not sent to %s", seen.get["skipped"], max_bytes, topic)
    return out.where(length > max_bytes).select("topic", length.alias("bytes"), "symbol", "timestamp")


def route_records(spark: SparkSession, records: DataFrame, root: str, now=None) -> tuple[DataFrame, DataFrame]:
    """Split the topic in one pass into landable ticks and dead letters.

    One parse per record; the output is written once, partitioned by route,
    under ``root``. Returns (landed rows, dead-letter rows).
    """
    stamp = _utc(now)
    classified = ingest.classify_records(records, keep=("partition", "offset"), fields=True)
    routed = classified.select(
        "partition",
        "offset",
        "reason",
        F.when(F.col("reason") != "ok", F.col("value_text")).alias("value_text"),
        "symbol",
        "price",
        "timestamp",
        "market_timestamp",
        ts_literal(stamp).alias("processing_time"),
        F.when(F.col("reason") == "ok", F.lit("landed")).otherwise(F.lit("dead_letter")).alias("route"),
    )
    routed.write.partitionBy("route").mode("errorifexists").parquet(root)
    back = spark.read.parquet(root)
    good = back.where(F.col("route") == "landed").select(*LANDED_COLUMNS)
    bad = back.where(F.col("route") == "dead_letter").select("partition", "offset", "reason", "value_text")
    return good, bad


def mirror_records(records: DataFrame, topic: str, location: str | None = None, max_bytes: int = 4096, fmt: str = "parquet") -> DataFrame:
    """Copy topic records to another ``topic`` and report each one.

    A record whose key and value together are longer than ``max_bytes`` would be refused
    there, so it is left out of the write and reported with ``delivered`` false. Records
    keep their partition and their order in it; a folder keeps their offsets too.
    """
    length = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    fits = length.cast("bigint") <= max_bytes
    sent = records.where(fits).withColumn("topic", F.lit(topic))
    if fmt == "kafka":
        publish(sent.repartition("partition").sortWithinPartitions("partition", "offset"), fmt=fmt)
    else:
        sent.write.format(fmt).save(location)
    return records.select("topic", "partition", "offset", length.cast("bigint").alias("bytes"), fits.alias("delivered"))
