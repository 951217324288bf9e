"""Loads: appends, required columns, idempotent and resumable ingest, upserts, publishing."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteline.operators import ingest, quality
from quoteline.plans import loads
from quoteline.plans.common import topic_records
from quoteline.schemas import LANDED_TICK, OFFSET_COMMIT, TOPIC_RECORD
from quoteline.sources import snapshots
from quoteline.sources.tables import TableRef, append, ensure_table, fill_processing_time, read_table
from tests.conftest import data_dir, same_rows

NOW = dt.datetime(2026, 3, 28)
SMALL = data_dir("sf0.001")


def _records(spark, values):
    rows = [(None, v, "quotes.equity.ticks", 0, i, dt.datetime(2026, 3, 10, 15, 0), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def test_batch_ingest_appends_every_run(spark, scratch):
    target = TableRef(path=f"{scratch}/landed")
    records = topic_records(spark, SMALL)
    first = loads.batch_ingest(spark, records, target, NOW, on_violation="drop")
    n = first.appended.count()
    expected = ingest.clean_ticks(records, now=NOW).where(F.col("timestamp").isNotNull()).count()
    assert n == expected and first.dropped_rows > 0
    assert first.record_count.first()["record_count"] == n
    loads.batch_ingest(spark, records, target, NOW, on_violation="drop")
    assert read_table(spark, target).count() == 2 * n


def test_fail_mode_writes_nothing(spark, scratch):
    target = TableRef(path=f"{scratch}/landed")
    # Made-up messages: the second has an unparseable event time.
    records = _records(spark, [b'{"symbol":"A","price":1.5,"timestamp":"2026-03-10T10:00:00"}', b'{"symbol":"B","price":2,"timestamp":"junk"}'])
    with pytest.raises(quality.RequiredColumnError, match="timestamp"):
        loads.batch_ingest(spark, records, target, NOW, on_violation="fail")
    assert read_table(spark, target).count() == 0


def test_required_columns_treats_nan_and_empty_as_values(spark):
    rows = [("", math.nan, NOW, None, NOW), ("A", 1.0, None, None, NOW), (None, 1.0, NOW, None, NOW)]
    df = spark.createDataFrame(rows, LANDED_TICK)
    from pyspark.sql import Observation

    obs = Observation("dropped")
    kept = quality.require_columns(df, on_violation="drop", observation=obs)
    assert kept.count() == 1 and obs.get["dropped_rows"] == 2
    assert quality.first_violation(df) == "symbol"
    with pytest.raises(Exception, match="required column"):
        quality.require_columns(df, on_violation="fail").collect()


def test_catalog_table_ddl_is_idempotent(spark, scratch):
    ref = TableRef(name="quotes_test.landed_ticks", path=f"{scratch}/catalog_landed")
    ensure_table(spark, ref)
    rows = spark.createDataFrame([("A", 1.0, NOW, None, NOW)], LANDED_TICK)
    append(rows, ref)
    ensure_table(spark, ref)
    append(rows, ref)
    assert spark.table("quotes_test.landed_ticks").count() == 2
    spark.sql("DROP TABLE quotes_test.landed_ticks")


def test_default_processing_time(spark, scratch):
    rows = spark.createDataFrame([("A", 1.0, NOW, None)], "symbol string, price double, timestamp timestamp, market_timestamp string")
    filled = fill_processing_time(rows, NOW)
    assert filled.first()["processing_time"] == NOW
    explicit = spark.createDataFrame([("A", 1.0, NOW, None, None)], LANDED_TICK)
    assert fill_processing_time(explicit, NOW).first()["processing_time"] is None
    written = loads.land_with_default_time(spark, rows, TableRef(path=f"{scratch}/landed"), NOW)
    assert written.count() == 1


def test_ingest_new_messages_is_idempotent(spark, scratch):
    target = TableRef(path=f"{scratch}/landed")
    ensure_table(spark, target)
    append(spark.read.parquet(f"{SMALL}/landed_ticks.parquet"), target)
    records = topic_records(spark, SMALL)
    first = loads.ingest_new_messages(spark, records, target, f"{scratch}/staged1", NOW)
    assert first.count() > 0
    again = loads.ingest_new_messages(spark, records, target, f"{scratch}/staged2", NOW)
    assert again.count() == 0
    keys = first.select("symbol", "price", "timestamp", "market_timestamp")
    assert keys.count() == keys.distinct().count()


def test_resume_ingest_commits_and_reruns_empty(spark, scratch):
    commits = TableRef(path=f"{scratch}/commits")
    ensure_table(spark, commits, OFFSET_COMMIT, required=(), defaults={})
    log = spark.read.parquet(f"{SMALL}/ingest_offsets.parquet")
    append(log, commits, OFFSET_COMMIT)
    target = TableRef(path=f"{scratch}/landed")
    records = topic_records(spark, SMALL)
    landed = loads.resume_ingest(spark, records, commits, target, f"{scratch}/s1", NOW)
    ends = {(r["partition"]): r["e"] for r in log.groupBy("partition").agg(F.max("end_offset").alias("e")).collect()}
    for r in landed.collect():
        assert r["partition"] not in ends or r["offset"] >= ends[r["partition"]]
    new_log = read_table(spark, commits, OFFSET_COMMIT)
    run = log.agg(F.max("run_id")).first()[0] + 1
    fresh = new_log.where(F.col("run_id") == run).collect()
    assert fresh and len({c["partition"] for c in fresh}) == len(fresh)
    again = loads.resume_ingest(spark, records, commits, target, f"{scratch}/s2", NOW)
    assert again.count() == 0


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    landed = spark.read.parquet(f"{SMALL}/landed_ticks.parquet")
    ticks = ingest.clean_ticks(topic_records(spark, SMALL), now=NOW)
    a = loads.upsert_quotes(spark, f"{scratch}/a", landed)
    a = loads.upsert_quotes(spark, f"{scratch}/a", ticks)
    b = loads.upsert_quotes(spark, f"{scratch}/b", ticks)
    b = loads.upsert_quotes(spark, f"{scratch}/b", landed)
    b_again = loads.upsert_quotes(spark, f"{scratch}/b", ticks)
    same_rows(a.collect(), b.collect())
    same_rows(b.collect(), b_again.collect())
    assert a.count() == a.select("symbol").distinct().count()


def test_republish_round_trip(spark, scratch):
    from quoteline.sources.topic import scan_topic

    landed = spark.read.parquet(f"{SMALL}/landed_ticks.parquet")
    loads.republish(landed, f"{scratch}/topic")
    loads.republish(landed, f"{scratch}/topic")
    records = scan_topic(spark, f"{scratch}/topic")
    assert records.where(F.col("key").isNotNull()).count() == 0
    assert records.select("offset").distinct().count() == records.count()
    back = ingest.clean_ticks(records, now=NOW).select("symbol", "price", "timestamp", "market_timestamp")
    msgs = landed.where(F.col("timestamp").isNotNull()).select("symbol", "price", "timestamp", "market_timestamp").distinct()
    valid = msgs.where(F.col("price") > 0)
    assert back.count() == 2 * valid.count()
    as_float = valid.select("symbol", F.col("price").cast("float").cast("double").alias("price"), "timestamp", "market_timestamp")
    assert back.distinct().exceptAll(as_float).count() == 0


def test_route_records_covers_every_record(spark, scratch):
    records = topic_records(spark, SMALL)
    good, bad = loads.route_records(spark, records, f"{scratch}/routed", NOW)
    assert good.count() + bad.count() == records.count()
    assert good.where(F.col("timestamp").isNull()).count() == 0


NEWEST_LANDED_SQL = """
SELECT symbol, price, timestamp, market_timestamp, processing_time FROM landed_ticks
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY symbol
  ORDER BY timestamp DESC, processing_time DESC NULLS LAST, price DESC, market_timestamp DESC NULLS LAST) = 1
"""


def test_merge_order_matches_sql(spark, scratch):
    from quoteline.operators.quotes import merge_quotes
    from tests.conftest import duck_rows

    for tables in ("sf0.001", "odd"):
        folder = data_dir(tables)
        landed = spark.read.parquet(f"{folder}/landed_ticks.parquet")
        empty = spark.createDataFrame([], LANDED_TICK)
        _, expected = duck_rows(NEWEST_LANDED_SQL, folder)
        same_rows(merge_quotes(empty, landed).collect(), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_new_messages_are_exactly_the_unlanded_ones(spark, tables):
    import pyarrow.parquet as pq

    from tests import brute_force

    folder = data_dir(tables)

    def key(symbol, price, ts, mt):
        cents = math.nan if math.isnan(price) else brute_force.round_cents(price)
        return (symbol, cents, ts, mt)

    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    cands = {key(s, p, ts, mt) for _, _, s, p, ts, mt, _ in brute_force.clean(records, NOW) if ts is not None}
    landed_keys = set()
    for r in pq.read_table(f"{folder}/landed_ticks.parquet").to_pylist():
        if r["timestamp"] is not None and r["price"] is not None:
            ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            landed_keys.add(key(r["symbol"], r["price"], ts, r["market_timestamp"]))
    nan_safe = {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in k) for k in landed_keys}
    expected = [
        k + (NOW,) for k in cands if tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in k) not in nan_safe
    ]
    got = loads.new_messages(topic_records(spark, folder), spark.read.parquet(f"{folder}/landed_ticks.parquet"), NOW)
    same_rows(got.collect(), expected)


def test_kafka_option_maps():
    from quoteline.sources.topic import KAFKA_PUBLISH_OPTIONS, scan_options

    opts = scan_options("quotes.equity.ticks", servers="broker:9092")
    assert opts["subscribe"] == "quotes.equity.ticks"
    assert opts["startingOffsets"] == "earliest" and opts["endingOffsets"] == "latest"
    assert opts["failOnDataLoss"] == "false" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert KAFKA_PUBLISH_OPTIONS["kafka.acks"] == "all" and KAFKA_PUBLISH_OPTIONS["kafka.retries"] == "5"


def test_required_columns_check_reports_and_fails(spark):
    from quoteline.plans import landed_jobs

    rows = landed_jobs.required_columns_check(spark, SMALL)
    landed = spark.read.parquet(f"{SMALL}/landed_ticks.parquet")
    assert rows.count() == landed.count() - quality.violation_count(landed)
    with pytest.raises(quality.RequiredColumnError, match="timestamp"):
        landed_jobs.required_columns_check(spark, SMALL, on_violation="fail")


def test_resume_ingest_takes_up_new_records(spark, scratch):
    import pyarrow.parquet as pq

    from quoteline.sources.topic import scan_topic

    table = pq.read_table(f"{SMALL}/tick_topic.parquet").sort_by("offset")
    topic_dir = f"{scratch}/topic"

    os.makedirs(topic_dir)
    cut = table.num_rows // 2
    pq.write_table(table.slice(0, cut), f"{topic_dir}/a.parquet")
    commits = TableRef(path=f"{scratch}/commits")
    target = TableRef(path=f"{scratch}/landed")
    first = loads.resume_ingest(spark, scan_topic(spark, topic_dir), commits, target, f"{scratch}/s1", NOW)
    pq.write_table(table.slice(cut), f"{topic_dir}/b.parquet")
    second = loads.resume_ingest(spark, scan_topic(spark, topic_dir), commits, target, f"{scratch}/s2", NOW)
    everything = ingest.clean_ticks(scan_topic(spark, topic_dir), now=NOW, keep=("partition", "offset")).where(
        F.col("timestamp").isNotNull()
    )
    got = first.unionByName(second).select("partition", "offset")
    same_rows(got.collect(), everything.select("partition", "offset").collect())
    log = read_table(spark, commits, OFFSET_COMMIT)
    ends = log.groupBy("partition").agg(F.max("end_offset").alias("e")).collect()
    maxima = {r["partition"]: r["m"] for r in scan_topic(spark, topic_dir).groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    assert {r["partition"]: r["e"] for r in ends} == {p: m + 1 for p, m in maxima.items()}


def test_workflow_checks_the_topic_first(spark, scratch):
    with pytest.raises(loads.ServiceUnavailable):
        loads.run_workflow(
            spark, topic_records(spark, SMALL), TableRef(path=f"{scratch}/landed"), topic_location=f"{scratch}/missing"
        )
    assert not os.path.exists(f"{scratch}/landed")


def test_produce_publish_ingest_round_trip(spark, scratch):
    from quoteline.plans import bar_jobs
    from quoteline.sources.topic import scan_topic

    folder = data_dir("sf0.01")
    produced = bar_jobs.produce_poll_ticks(spark, folder)
    loads.publish_ticks(produced, f"{scratch}/topic")
    report = loads.batch_ingest(spark, scan_topic(spark, f"{scratch}/topic"), TableRef(path=f"{scratch}/landed"), NOW)
    got = report.appended.select("symbol", "price", "timestamp", "market_timestamp")
    poll = dt.datetime(2026, 3, 20, 15, 0)
    expected = [
        (r["symbol"], float(np.float32(r["price"])), poll, r["market_timestamp"])
        for r in produced.collect()
        if r["price"] is not None and (math.isnan(r["price"]) or r["price"] > 0)
    ]
    assert expected
    same_rows(got.collect(), expected)


def test_mirror_skips_only_records_that_are_too_large(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    # Made-up records: null and empty values, one at the limit, one above it, one resent.
    rows = [(None, None), (b"", b""), (b"k", b"x" * 4095), (b"k", b"x" * 4096), (None, b"\xff"), (None, b"\xff")]
    records = spark.createDataFrame([(k, v, "old", 1, i, at, 0) for i, (k, v) in enumerate(rows)], TOPIC_RECORD)
    report = loads.mirror_records(records, "new", str(tmp_path / "mirror"))
    assert [r["offset"] for r in report.where("not delivered").collect()] == [3]
    copied = spark.read.parquet(str(tmp_path / "mirror")).orderBy("offset").collect()
    assert [(r["offset"], r["key"], r["value"]) for r in copied] == [(i, k, v) for i, (k, v) in enumerate(rows) if i != 3]
    assert {(r["topic"], r["partition"]) for r in copied} == {("new", 1)}


def test_finding_the_newest_snapshot_costs_the_same_after_many(spark, tmp_path, monkeypatch):
    for version in range(1, 301):
        attempt = tmp_path / f"v={version:012d}" / "attempt=a"
        attempt.mkdir(parents=True)
        if version < 300:
            (attempt / "_SUCCESS").touch()
    looked, complete = [], snapshots.complete_attempt
    monkeypatch.setattr(snapshots, "complete_attempt", lambda s, path: looked.append(path) or complete(s, path))
    assert snapshots.latest_version(spark, str(tmp_path)) == 299
    assert snapshots.latest_version(spark, str(tmp_path), at_most=7) == 7
    assert len(looked) == 3
