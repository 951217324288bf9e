"""Streaming jobs: results equal the batch jobs, and restarts add nothing."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteline.operators import bars, ingest
from quoteline.schemas import LANDED_TICK, TOPIC_RECORD
from quoteline.sources import snapshots, versions
from quoteline.sources.topic import scan_topic, stream_topic
from quoteline.streaming import ingest as stream_ingest
from quoteline.streaming import state
from tests.conftest import data_dir, same_rows


def _split_topic(folder, parts):
    """Write the small topic as several files, by offset order, into ``folder``."""
    table = pq.read_table(f"{data_dir('sf0.001')}/tick_topic.parquet").sort_by("offset")
    n = table.num_rows
    step = n // parts + 1
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def topic_dir(tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    _split_topic(str(folder), 3)
    return str(folder)


def test_stream_ingest_lands_each_record_once_across_restarts(spark, topic_dir, tmp_path):
    sink, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    stream_ingest.ingest_stream(stream_topic(spark, topic_dir), sink, ck)
    first = spark.read.schema(LANDED_TICK).parquet(sink).count()
    stream_ingest.ingest_stream(stream_topic(spark, topic_dir), sink, ck)
    landed = spark.read.schema(LANDED_TICK).parquet(sink)
    assert landed.count() == first
    batch = ingest.clean_ticks(scan_topic(spark, topic_dir)).where(
        F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull()
    )
    cols = ["symbol", "price", "timestamp", "market_timestamp"]
    same_rows(landed.select(*cols).collect(), batch.select(*cols).collect())


def test_stream_ingest_picks_up_only_new_files(spark, tmp_path):
    folder = tmp_path / "topic"
    folder.mkdir()
    table = pq.read_table(f"{data_dir('sf0.001')}/tick_topic.parquet").sort_by("offset")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{folder}/a.parquet")
    sink, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    stream_ingest.ingest_stream(stream_topic(spark, str(folder)), sink, ck)
    n1 = spark.read.schema(LANDED_TICK).parquet(sink).count()
    pq.write_table(table.slice(half), f"{folder}/b.parquet")
    stream_ingest.ingest_stream(stream_topic(spark, str(folder)), sink, ck)
    n2 = spark.read.schema(LANDED_TICK).parquet(sink).count()
    full = ingest.clean_ticks(scan_topic(spark, str(folder))).where(F.col("timestamp").isNotNull()).count()
    assert 0 < n1 < n2 == full


def test_stream_quarantine_matches_batch(spark, topic_dir, tmp_path):
    good, bad, ck = str(tmp_path / "landed"), str(tmp_path / "dead"), str(tmp_path / "ck")
    stream_ingest.quarantine_stream(stream_topic(spark, topic_dir), good, bad, ck)
    stream_ingest.quarantine_stream(stream_topic(spark, topic_dir), good, bad, ck)
    dead = snapshots.read_units(spark, bad, stream_ingest.DEAD_LETTER)
    same_rows(dead.collect(), ingest.quarantine(scan_topic(spark, topic_dir)).collect())
    landed = snapshots.read_units(spark, good, LANDED_TICK)
    assert landed.count() + dead.count() == scan_topic(spark, topic_dir).count()


def test_write_once_units_are_never_rewritten(spark, tmp_path):
    root = str(tmp_path / "units")
    first = snapshots.write_once(spark.range(3), f"{root}/batch_id=0")
    again = snapshots.write_once(spark.range(5), f"{root}/batch_id=0")
    assert first == again
    snapshots.write_once(spark.range(2), f"{root}/batch_id=1")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("id", T.LongType())])
    assert snapshots.read_units(spark, root, schema).count() == 5


def test_stream_dedupe_emits_each_message_once(spark, topic_dir, tmp_path):
    sink, ck = str(tmp_path / "msgs"), str(tmp_path / "ck")
    stream_ingest.dedupe_stream(stream_topic(spark, topic_dir), sink, ck)
    stream_ingest.dedupe_stream(stream_topic(spark, topic_dir), sink, ck)
    got = spark.read.parquet(sink)
    valid = ingest.clean_ticks(scan_topic(spark, topic_dir), keep=("value",)).select("value").distinct()
    assert got.count() == valid.count() == got.select("value_text").distinct().count()


def test_stream_latest_close_equals_batch(spark, tmp_path):
    folder = tmp_path / "bars"
    folder.mkdir()
    table = pq.read_table(f"{data_dir('sf0.001')}/price_bars.parquet")
    # Bars arrive in reverse fetch order: later files hold older bars.
    table = table.sort_by([("bar_seq", "descending")])
    step = table.num_rows // 3 + 1
    for i in range(3):
        pq.write_table(table.slice(i * step, step), f"{folder}/bars-{i}.parquet")
    stream = spark.readStream.schema(spark.read.parquet(str(folder)).schema).option("maxFilesPerTrigger", 1).parquet(str(folder))
    state.latest_close_stream(stream, str(tmp_path / "latest"), str(tmp_path / "ck"))
    got = snapshots.read_snapshot(spark, str(tmp_path / "latest"), state.LATEST_CLOSE)
    same_rows(got.collect(), bars.latest_close(spark.read.parquet(str(folder))).collect())


def test_stream_hourly_counts_and_quotes_equal_batch(spark, topic_dir, tmp_path):
    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(topic_dir)
    state.hourly_counts_stream(stream, str(tmp_path / "counts"), str(tmp_path / "ck1"))
    counts = versions.read_version(spark, str(tmp_path / "counts"), state.HOURLY_COUNTS)
    ticks = ingest.clean_ticks(scan_topic(spark, topic_dir)).where(F.col("timestamp").isNotNull())
    batch = ticks.groupBy("symbol", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("ticks"))
    same_rows(counts.collect(), batch.collect())

    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(topic_dir)
    state.upsert_quotes_stream(stream, str(tmp_path / "quotes"), str(tmp_path / "ck2"))
    quotes = snapshots.read_snapshot(spark, str(tmp_path / "quotes"), LANDED_TICK).drop("processing_time")
    from quoteline.operators.quotes import newest_per_symbol

    expected = newest_per_symbol(ticks.drop("processing_time"), ("timestamp", "price", "market_timestamp"))
    same_rows(quotes.collect(), expected.select(*quotes.columns).collect())


def test_stream_minute_bars_only_emit_closed_minutes(spark, topic_dir, tmp_path):
    stream = spark.readStream.schema(TOPIC_RECORD).option("maxFilesPerTrigger", 1).parquet(topic_dir)
    state.minute_bars_stream(stream, str(tmp_path / "bars"), str(tmp_path / "ck"))
    got = spark.read.parquet(str(tmp_path / "bars"))
    batch = {(r["symbol"], r["minute"]): r for r in closed_minute_bars(spark, topic_dir)}
    for r in got.collect():
        assert (r["symbol"], r["minute"]) in batch
        assert r["ticks"] <= batch[(r["symbol"], r["minute"])]["ticks"]


def closed_minute_bars(spark, topic_dir):
    from quoteline.operators.tickstats import minute_bars

    return minute_bars(ingest.clean_ticks(scan_topic(spark, topic_dir), keep=("partition", "offset"))).collect()


def test_landing_monitor_flags_empty_hours(spark, topic_dir, tmp_path):
    root = str(tmp_path / "hours")
    state.landing_monitor_stream(stream_topic(spark, topic_dir), root, str(tmp_path / "ck"))
    later = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(hours=3)
    report = state.landing_alerts(spark, root, until=later).collect()
    assert sum(r["rows"] for r in report) > 0
    assert any(r["alert"] for r in report) and all(r["alert"] == (r["rows"] == 0) for r in report)


def test_continuous_trigger_runs_until_stopped(spark, topic_dir, tmp_path):
    sink, ck = str(tmp_path / "landed"), str(tmp_path / "ck")
    query = stream_ingest.ingest_stream(stream_topic(spark, topic_dir), sink, ck, trigger="1 second")
    try:
        assert query.isActive
        query.processAllAvailable()
        landed = spark.read.schema(LANDED_TICK).parquet(sink).count()
    finally:
        query.stop()
    batch = ingest.clean_ticks(scan_topic(spark, topic_dir)).where(F.col("timestamp").isNotNull()).count()
    assert landed == batch


def test_stream_dedupe_within_a_resend_window(spark, topic_dir, tmp_path):
    sink, ck = str(tmp_path / "msgs"), str(tmp_path / "ck")
    stream_ingest.dedupe_stream(stream_topic(spark, topic_dir), sink, ck, resend_within="30 days")
    got = spark.read.parquet(sink)
    valid = ingest.clean_ticks(scan_topic(spark, topic_dir), keep=("value",)).select("value").distinct()
    assert got.count() == valid.count()
