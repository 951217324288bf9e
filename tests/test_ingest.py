import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteline.operators import ingest
from quoteline.plans import topic_jobs
from quoteline.schemas import TOPIC_RECORD
from tests import brute_force
from tests.conftest import norm, data_dir, same_rows

NOW = dt.datetime(2026, 3, 28)

# Messages made up for the test, covering each parsing rule.
EDGE_MESSAGES = [
    b'{"symbol": "AAPL", "price": 187.44, "timestamp": "2025-03-10T14:30:00.123456", "market_timestamp": "2025-03-10 00:00:00-04:00"}',
    b'{"symbol":"A","price":7,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":"12.5","timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":true,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":NaN,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":Infinity,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":1e39,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":-Infinity,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":1e-50,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":700000.01,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":1,"price":2,"timestamp":"2025-03-10"}',
    b'{"symbol":123,"price":3,"timestamp":"2025-03-10"}',
    b'{"symbol":"","price":3,"timestamp":"2025-03-10"}',
    b'{"Symbol":"A","price":3,"timestamp":"2025-03-10"}',
    b'{"symbol":"A\xffB","price":3,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":3,"timestamp":"2025-03-10"} trailing text',
    b'[{"symbol":"A","price":3}]',
    b'{"symbol":"A","price":3',
    b"null",
    b"{}",
    b"",
    None,
    b"not json",
    b'{"symbol":"A","price":3,"timestamp":"junk"}',
    b'{"symbol":"A","price":3,"timestamp":"2025-02-30T00:00:00"}',
    b'{"symbol":"A","price":0,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":-1.5,"timestamp":"2025-03-10"}',
    b'{"symbol":"A","price":3,"timestamp":"2025-03-10T14:30:00Z","volume":1}',
]


@pytest.fixture(scope="module")
def edge_records(spark):
    rows = [
        (None, v, "quotes.equity.ticks", 0, i, dt.datetime(2025, 3, 10, 15, 0), 0) for i, v in enumerate(EDGE_MESSAGES)
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD)


def _as_dicts(records):
    return [{"partition": r["partition"], "offset": r["offset"], "value": r["value"]} for r in records.collect()]


def test_clean_ticks_edge_cases(spark, edge_records):
    got = ingest.clean_ticks(edge_records, now=NOW, keep=("partition", "offset"))
    expected = brute_force.clean(_as_dicts(edge_records), NOW)
    same_rows(got.collect(), expected)
    by_offset = {r["offset"]: r for r in got.collect()}
    assert by_offset[0]["price"] == pytest.approx(187.44, rel=1e-7)
    assert math.isnan(by_offset[4]["price"]) and math.isinf(by_offset[6]["price"])
    assert by_offset[10]["price"] == 2.0 and by_offset[11]["symbol"] == "123"
    assert by_offset[12]["symbol"] == "" and by_offset[14]["symbol"] == "A�B"
    assert by_offset[23]["timestamp"] is None and by_offset[24]["timestamp"] is None
    assert not {2, 3, 7, 8, 13, 16, 17, 18, 19, 20, 21, 22, 25, 26} & set(by_offset)


def test_classify_edge_cases(spark, edge_records):
    got = {r["offset"]: r["reason"] for r in ingest.classify_records(edge_records).collect()}
    for i, v in enumerate(EDGE_MESSAGES):
        assert got[i] == brute_force.reason(v), (i, v)
    assert got[21] == "null_value" and got[16] == "not_object" and got[13] == "missing_symbol"
    assert got[2] == "bad_price" and got[23] == "bad_timestamp" and got[4] == "ok"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clean_ticks_matches_row_rules(spark, tables):
    folder = data_dir(tables)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    expected = brute_force.clean(records, NOW)
    got = ingest.clean_ticks(topic_jobs.topic_records(spark, folder), now=NOW, keep=("partition", "offset"))
    same_rows(got.collect(), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_parse_ticks_keeps_every_record(spark, tables):
    folder = data_dir(tables)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    expected = [(r["partition"], r["offset"], *brute_force.parse(r["value"])) for r in records]
    got = topic_jobs.parse_ticks(spark, folder)
    same_rows(got.collect(), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_quarantine_and_landing_cover_every_record_once(spark, tables):
    folder = data_dir(tables)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    expected = [
        (r["partition"], r["offset"], brute_force.reason(r["value"]), brute_force.decode(r["value"]))
        for r in records
        if brute_force.reason(r["value"]) != "ok"
    ]
    dead = topic_jobs.quarantine_records(spark, folder)
    same_rows(dead.collect(), expected)
    landable = ingest.clean_ticks(topic_jobs.topic_records(spark, folder), now=NOW).where(
        F.col("timestamp").isNotNull()
    )
    assert landable.count() + dead.count() == len(records)


def test_message_quality_shares_sum_to_one(spark):
    report = topic_jobs.message_quality_report(spark, data_dir("sf0.001"))
    sums = report.groupBy("day").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    reasons = {r["reason"] for r in report.collect()}
    assert reasons <= {"ok", *ingest.QUARANTINE_REASONS}


def test_price_precision_and_finite_only(spark, edge_records):
    wide = {r["offset"]: r["price"] for r in ingest.clean_ticks(edge_records, now=NOW, keep=("offset",), price_precision="float64").collect()}
    assert wide[0] == 187.44 and wide[9] == 700000.01
    narrow = {r["offset"]: r["price"] for r in ingest.clean_ticks(edge_records, now=NOW, keep=("offset",)).collect()}
    assert narrow[9] == 700000.0
    finite = ingest.clean_ticks(edge_records, now=NOW, keep=("offset",), finite_only=True).collect()
    assert all(math.isfinite(r["price"]) for r in finite) and len(finite) == len(narrow) - 3



# Made-up ticks for the encode -> clean round trip.
_SYMBOLS = st.text(alphabet="ABCDEFGHIJKLMNOPQRSTUVWXYZ.-é", min_size=1, max_size=6)
_PRICES = st.floats(min_value=0.01, max_value=100000, allow_nan=False).map(lambda x: round(x, 2))
_TIMES = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(_SYMBOLS, _PRICES, _TIMES, st.one_of(st.none(), _SYMBOLS)), min_size=1, max_size=30))
def test_encode_then_clean_returns_the_ticks(spark, ticks):
    from quoteline.functions.messages import encode_tick
    from quoteline.functions.times import format_poll_time

    rows = [(s, p, t, m) for s, p, t, m in ticks]
    df = spark.createDataFrame(rows, "symbol string, price double, ts timestamp, market_timestamp string")
    records = df.select(
        F.lit(None).cast("binary").alias("key"),
        encode_tick("symbol", "price", format_poll_time("ts"), "market_timestamp").alias("value"),
        F.lit("quotes.equity.ticks").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    back = ingest.clean_ticks(records, now=NOW).select("symbol", "price", "timestamp", "market_timestamp")
    expected = [(s, float(np.float32(p)), t, m) for s, p, t, m in rows]
    same_rows(back.collect(), expected)


def test_encoded_special_prices_are_bare_numbers(spark):
    import json

    from quoteline.functions.messages import encode_tick

    df = spark.createDataFrame(
        [("A", math.nan, "2026-03-20T15:00:00", None), ("B", math.inf, "2026-03-20T15:00:00", "m"), ("C", 12345678.9, "t", "m")],
        "s string, p double, t string, m string",
    )
    texts = [bytes(r[0]).decode() for r in df.select(encode_tick("s", "p", "t", "m")).collect()]
    parsed = [json.loads(t) for t in texts]
    assert math.isnan(parsed[0]["price"]) and parsed[1]["price"] == math.inf and parsed[2]["price"] == 12345678.9
    assert parsed[0]["market_timestamp"] is None and set(parsed[0]) == {"symbol", "price", "timestamp", "market_timestamp"}


def test_odd_symbols_and_repeated_keys(spark):
    # Messages made up for the test.
    texts = [
        '{"symbol":"A","price":5,"price":"x"}', '{"symbol":"A","price":"x","price":5}', '{"symbol":true,"price":5}', '{"symbol":{"a":1},"price":1.5}',
        '{"symbol":[1],"price":1}', '{"symbol":"true","price":1}', '{"symbol":12,"price":"+INF"}', '{"symbol":"A","price":3,"price":1e39} tail',
        '{"symbol":false,"symbol":"Q","price":2.675}', '{"symbol":"A","pr\\u0069ce":7,"price":"NaN","timestamp":"t"}', '{"symbol":[1],"price":1',
    ]
    records = _records_of(spark, [t.encode() for t in texts])
    got = [tuple(norm(v) for v in r) for r in ingest.parse_records(records, keep=()).collect()]
    assert got == [tuple(norm(v) for v in brute_force.parse(t.encode())) for t in texts]


def _records_of(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value binary").coalesce(1)
