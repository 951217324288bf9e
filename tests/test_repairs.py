"""Repairs of the landed table: day reloads, backfills, rebuilt history, compaction, and price alerts."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.operators import bars, ingest, offsets
from quoteline.plans import loads, repairs
from quoteline.plans.common import LOAD_TIME, table, topic_records
from quoteline.schemas import LANDED_TICK
from quoteline.sources import versions
from quoteline.sources.tables import TableRef, append, ensure_table
from quoteline.sources.topic import starting_offsets, stream_topic
from quoteline.streaming import alerts
from tests.conftest import data_dir, duck_rows, norm, rows_of, same_rows

SMALL = data_dir("sf0.001")
DAY = dt.date(2026, 3, 5)


@pytest.fixture()
def landed_root(spark, scratch):
    """A versioned landed table of several files."""
    rows = spark.read.schema(LANDED_TICK).parquet(f"{SMALL}/landed_ticks.parquet")
    rows.repartition(9, "processing_time").write.parquet(f"{scratch}/loads")
    versions.adopt_files(spark, f"{scratch}/table", f"{scratch}/loads")
    return f"{scratch}/table"


def test_reloading_a_day(spark, landed_root):
    records = topic_records(spark, SMALL)
    before = versions.read_version(spark, landed_root, LANDED_TICK)
    old = before.collect()
    on_day = lambda r: r["timestamp"] is not None and r["timestamp"].date() == DAY
    fresh = [r for r in ingest.clean_ticks(records, now=LOAD_TIME).collect() if on_day(r)]
    expected = [tuple(r) for r in old if not on_day(r)] + [tuple(r) for r in fresh]
    assert fresh and any(map(on_day, old))
    for _ in range(2):
        same_rows(map(tuple, repairs.reload_day(spark, landed_root, records, DAY, LOAD_TIME).collect()), expected)
    # A reader that began before the reload finishes on the rows it started with.
    same_rows(map(tuple, before.collect()), map(tuple, old))


def test_a_failed_reload_changes_nothing(spark, landed_root):
    before = rows_of(versions.read_version(spark, landed_root, LANDED_TICK))
    broken = topic_records(spark, SMALL).withColumn("value", F.when(F.col("offset") % 50 == 0, F.raise_error(F.lit("made up"))).otherwise(F.col("value")))
    with pytest.raises(Exception, match="made up"):
        repairs.reload_day(spark, landed_root, broken, DAY, LOAD_TIME)
    assert rows_of(versions.read_version(spark, landed_root, LANDED_TICK)) == before


def test_only_files_with_replaced_rows_are_written_anew(spark, scratch):
    for place in range(4):
        spark.range(place * 10, place * 10 + 10).coalesce(1).write.mode("append").parquet(f"{scratch}/files")
    root, schema = f"{scratch}/table", spark.range(1).schema
    versions.adopt_files(spark, root, f"{scratch}/files")
    old = {f.path for f in versions.version_files(spark, root)}
    versions.replace_rows(spark, root, schema, F.col("id").between(12, 14), spark.createDataFrame([(99,)], schema))
    new = {f.path for f in versions.version_files(spark, root)}
    touched = {r[0] for r in spark.read.parquet(f"{scratch}/files").where("id between 12 and 14").select("_metadata.file_name").distinct().collect()}
    assert {p.rsplit("/", 1)[1] for p in old - new} == touched
    assert sorted(r[0] for r in versions.read_version(spark, root, schema).collect()) == [i for i in range(40) if not 12 <= i <= 14] + [99]


def test_files_are_listed_by_tasks(spark, scratch):
    rows = spark.range(12).selectExpr("id", "concat('a b=', id % 3) as part")
    rows.write.partitionBy("part").parquet(f"{scratch}/files")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        found = versions.list_files(spark, f"{scratch}/files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {f.part for f in found} == {"a b=0", "a b=1", "a b=2"} and all(f.size > 0 for f in found)
    assert sum(spark.read.parquet(f.path).count() for f in found) == 12
    assert spark.sparkContext.statusTracker().getJobIdsForGroup("listing")


def test_mended_clocks(spark, landed_root):
    records = topic_records(spark, SMALL, topic=None)
    arrived = {}
    for r in ingest.clean_ticks(records, keep=("broker_ts",)).collect():
        key = r["symbol"], r["timestamp"], r["market_timestamp"]
        arrived[key] = min(arrived.get(key, r["broker_ts"]), r["broker_ts"])
    offsets_of_zones = [dt.timedelta(minutes=m) for m in range(-14 * 60, 12 * 60 + 1, 15) if abs(m) >= 60]
    expected, mended = [], 0
    for r in versions.read_version(spark, landed_root, LANDED_TICK).collect():
        row = r.asDict()
        broker = arrived.get((r["symbol"], r["timestamp"], r["market_timestamp"])) if r["timestamp"] else None
        for shift in offsets_of_zones if broker else ():
            if abs(broker - r["timestamp"] - shift) <= dt.timedelta(seconds=5):
                row["timestamp"], mended = r["timestamp"] + shift, mended + 1
        expected.append(tuple(row.values()))
    assert mended
    same_rows(map(tuple, repairs.repair_clocks(spark, landed_root, records).collect()), expected)
    version = versions.current_version(spark, landed_root)
    same_rows(map(tuple, repairs.repair_clocks(spark, landed_root, records).collect()), expected)
    assert versions.current_version(spark, landed_root) == version == 2


def test_clock_errors_of_made_up_delays(spark):
    """Delays in seconds next to the shift in hours that they call for."""
    delays = {18000: 5, 18005: 5, 18005.1: None, 17995: 5, 2700: None, 3600: 1, -3600: -1, 43200: 12, 44100: None, -50400: -14, -51300: None, 20700: 5.75, 40: None}
    start = dt.datetime(2026, 3, 2, 12)
    rows = [('{"symbol": "S%d", "price": 1, "timestamp": "%s"}' % (i, start.isoformat()), start + dt.timedelta(seconds=d)) for i, d in enumerate(delays)]
    records = spark.createDataFrame(rows, "value string, timestamp timestamp").withColumn("value", F.col("value").cast("binary"))
    got = {r["symbol"]: r["shift"] / 3.6e9 for r in repairs.clock_errors(records).collect()}
    assert got == {f"S{i}": hours for i, hours in enumerate(delays.values()) if hours is not None}


def test_compaction(spark, landed_root):
    before = versions.read_version(spark, landed_root, LANDED_TICK)
    rows, files = rows_of(before), versions.version_files(spark, landed_root)
    target = sum(f.size for f in files) // 3
    assert versions.compact(spark, landed_root, LANDED_TICK, target) > 0
    merged = versions.version_files(spark, landed_root)
    assert len(merged) <= math.ceil(sum(f.size for f in merged) / target) < len(files)
    assert rows_of(versions.read_version(spark, landed_root, LANDED_TICK)) == rows == rows_of(before)
    version = versions.current_version(spark, landed_root)
    assert versions.compact(spark, landed_root, LANDED_TICK, target) == 0 and versions.current_version(spark, landed_root) == version


def test_many_tasks_open_the_small_files(spark, landed_root, monkeypatch):
    plans, write = [], versions.write_files

    def seen(df, root):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, root)

    monkeypatch.setattr(versions, "write_files", seen)
    assert versions.compact(spark, landed_root, LANDED_TICK) > 1
    assert plans and all("Exchange" in plan and "Coalesce" not in plan for plan in plans)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_backfill(spark, scratch, tables):
    target = TableRef(path=f"{scratch}/landed")
    ensure_table(spark, target)
    append(table(spark, data_dir(tables), "landed_ticks"), target)
    log, securities = table(spark, data_dir(tables), "price_bars"), table(spark, data_dir(tables), "securities")
    made = repairs.backfill_outages(spark, target, log, securities, LOAD_TIME)
    _, expected = duck_rows(repairs.BACKFILL_OUTAGES_SQL, data_dir(tables))
    same_rows(map(tuple, made.select("symbol", "timestamp").collect()), [tuple(map(norm, r)) for r in expected])
    assert expected and repairs.backfill_outages(spark, target, log, securities, LOAD_TIME).count() == 0


def test_bars_meet_holes_by_hash(spark):
    small = [table(spark, SMALL, name) for name in ("landed_ticks", "price_bars", "securities")]
    plan = repairs.missing_ticks(*small, LOAD_TIME)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rebuilt_history(spark, scratch, tables):
    landed, securities = table(spark, data_dir(tables), "landed_ticks"), table(spark, data_dir(tables), "securities")
    ticks = ingest.clean_ticks(topic_records(spark, data_dir(tables), topic=None), now=LOAD_TIME)
    got = repairs.rebuild_history(landed, ticks, securities, f"{scratch}/a")
    listed = {r["symbol"] for r in securities.collect()}
    expected, reasons, total = {}, {"no_time": 0, "unlisted": 0, "bad_price": 0}, 0
    both = landed.select(ticks.columns).unionAll(ticks).withColumn("price", round_cents("price"))
    for symbol, price, ts, market, processed in map(tuple, both.collect()):
        total += 1
        symbol = symbol.strip().upper()
        if ts is None:
            reasons["no_time"] += 1
        elif symbol not in listed:
            reasons["unlisted"] += 1
        elif price is None or not math.isfinite(price) or price <= 0:
            reasons["bad_price"] += 1
        else:
            times = expected.setdefault((symbol, price, ts, market), [])
            times += [processed] if processed else []
    same_rows(map(tuple, got.history.collect()), [(*key, min(times, default=None)) for key, times in expected.items()])
    assert {r["reason"]: r["count"] for r in got.quarantine.groupBy("reason").count().collect()} == {k: n for k, n in reasons.items() if n}
    accounts = got.accounts.first()
    assert accounts["input_rows"] == total == accounts["set_aside_rows"] + accounts["standing_rows"]
    again = repairs.rebuild_history(got.history, ticks, securities, f"{scratch}/b")
    assert rows_of(again.history) == rows_of(got.history)


def test_backlog_filter_reaches_the_scan(spark):
    log = spark.read.parquet(f"{SMALL}/ingest_offsets.parquet")
    backlog = topic_records(spark, SMALL, topic=None).where(offsets.after_commits(log))
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = backlog._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset" in plan.split("PushedFilters", 1)[1]
    ends = {(r["topic"], r["partition"]): r["committed_end"] for r in offsets.committed_ends(log).collect()}
    waits = lambda r: r["offset"] >= ends.get((r["topic"], r["partition"]), 0)
    everything = topic_records(spark, SMALL, topic=None).select("topic", "partition", "offset").collect()
    assert sorted(map(tuple, backlog.select("topic", "partition", "offset").collect())) == sorted(tuple(r) for r in everything if waits(r))


def test_starting_offsets():
    assert starting_offsets({"a": 3, "b": 1}, [("a", 1, 70)]) == '{"a": {"0": -2, "1": 70, "2": -2}, "b": {"0": -2}}'


def test_messages_that_are_too_long_are_skipped_and_reported(spark, scratch, caplog):
    ticks = spark.createDataFrame([("A", 1.5, "t", None), ("B" * 500, 2.5, "t", None)], "symbol string, price double, timestamp string, market_timestamp string")
    skipped = loads.publish_ticks(ticks, f"{scratch}/topic", max_bytes=200).collect()
    assert [r["symbol"] for r in skipped] == ["B" * 500] and "1 messages" in caplog.text
    assert ingest.clean_ticks(spark.read.parquet(f"{scratch}/topic")).select("symbol").collect() == [("A",)]


def plain_alerts(spark, tables):
    """The alerts worked out tick by tick."""
    from zoneinfo import ZoneInfo

    zones = {r["symbol"]: ZoneInfo(r["exchange_zone"]) for r in table(spark, tables, "securities").collect()}
    closes = {}
    for r in bars.daily_ohlc(bars.latest_bar_versions(table(spark, tables, "price_bars"))).collect():
        closes.setdefault(r["symbol"], []).append((r["day"], r["close"]))
    watch = [(r["list_name"], r["symbol"].strip().upper(), r["added_at"], r["removed_at"]) for r in table(spark, tables, "watch_entries").collect()]
    found = {}
    for r in ingest.clean_ticks(topic_records(spark, tables), keep=("partition", "offset")).collect():
        if r["timestamp"] is None or not math.isfinite(r["price"]) or r["symbol"] not in zones:
            continue
        day = r["timestamp"].replace(tzinfo=dt.timezone.utc).astimezone(zones[r["symbol"]]).date()
        earlier = [c for c in closes.get(r["symbol"], []) if c[0] < day]
        close = max(earlier)[1] if earlier else None
        if close is None or not math.isfinite(close) or close <= 0 or abs(r["price"] / close - 1) <= 0.05:
            continue
        for name, symbol, added, removed in watch:
            if symbol == r["symbol"] and added <= r["timestamp"] and (removed is None or removed > r["timestamp"]):
                place = (r["timestamp"], r["partition"], r["offset"], r["price"], close)
                found[name, symbol, day] = min(found.get((name, symbol, day), place), place)
    return [(*key, p[0], p[3], p[4]) for key, p in found.items()]


def test_price_alerts_in_any_order_of_arrival(spark, tmp_path):
    small = data_dir("sf0.01")
    expected = plain_alerts(spark, small)
    static = [table(spark, small, name) for name in ("watch_entries", "securities")]
    closes = bars.daily_ohlc(bars.latest_bar_versions(table(spark, small, "price_bars")))
    topic = pq.read_table(f"{small}/tick_topic.parquet").sort_by([("timestamp", "descending")])
    folder, root = tmp_path / "topic", str(tmp_path / "alerts")
    folder.mkdir()
    half = topic.num_rows // 2
    for name, part in (("a", topic.slice(0, half)), ("b", topic.slice(half)), ("none", None)):
        if part:
            pq.write_table(part, f"{folder}/{name}.parquet")
        # Each run is a restart; the last one finds nothing new.
        alerts.price_alerts_stream(stream_topic(spark, str(folder)), closes, *static, root, str(tmp_path / "ck"))
        sent = alerts.sent_alerts(spark, root)
        assert sent.count() == sent.select("list_name", "symbol", "day").distinct().count() == alerts.read_alerts(spark, root).count()
    assert expected
    same_rows(map(tuple, alerts.read_alerts(spark, root).collect()), expected)
