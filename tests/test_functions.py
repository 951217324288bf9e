import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteline.functions import messages
from quoteline.functions.prices import repair_float32_noise, round_cents
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import format_market_time, format_poll_time, parse_event_time
from tests import brute_force


def test_round_cents_matches_python_on_ties(spark):
    values = [2.675, 2.665, 0.125, 1.005, 0.004, 1.0, -2.675, 0.0, 123456.785, 1e16, None, math.nan, math.inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    for v, g in zip(values, got):
        want = brute_force.round_cents(v)
        if want is None:
            assert g is None
        elif math.isnan(want):
            assert math.isnan(g)
        else:
            assert g == want, (v, g, want)
    assert got[:5] == [2.67, 2.67, 0.12, 1.0, 0.0]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=50))
def test_round_cents_property(spark, xs):
    ties = [round(x, 3) for x in xs] + [int(x) / 1000 + 0.005 for x in xs]
    df = spark.createDataFrame([(v,) for v in ties], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [round(v, 2) for v in ties]


def test_round_cents_is_idempotent(spark):
    df = spark.range(0, 5000).select((F.col("id") * F.lit(0.001)).alias("x"))
    once = df.select(round_cents("x").alias("y"))
    twice = once.select("y", round_cents("y").alias("z")).where(F.col("y") != F.col("z"))
    assert twice.count() == 0


def test_repair_float32_noise(spark):
    values = [19.40999984741211, 187.0, 187.44, 3.309999942779541, math.nan, math.inf, None, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(repair_float32_noise("x")).collect()]
    assert got[0] == 19.41
    assert got[1] == 187.0
    assert got[2] == 187.44  # no 32-bit float equals this double: unchanged
    assert got[3] == 3.31
    assert math.isnan(got[4]) and math.isinf(got[5]) and got[6] is None
    assert got[7] == 0.1


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(min_value=0.001, max_value=100000, allow_nan=False), min_size=1, max_size=40))
def test_repair_float32_noise_property(spark, xs):
    noisy = [float(np.float32(x)) for x in xs]
    df = spark.createDataFrame([(v,) for v in noisy], "x double")
    got = [(r[0], r[1]) for r in df.select(repair_float32_noise("x").alias("y")).select("y", repair_float32_noise("y")).collect()]
    for v, (once, twice) in zip(noisy, got):
        assert once == float(str(np.float32(v)))
        assert twice == once


def test_parse_event_time_cases(spark):
    cases = [
        "2025-03-10T14:30:00.123456",
        "2025-03-10T14:30:00.123456789",
        "2025-03-10T14:30:00",
        "2025-03-10T14:30:00Z",
        "2025-03-10 00:00:00-04:00",
        "2025-03-10T14:30:00+00:00",
        "2025-03-10",
        "2025-02-30T00:00:00",
        "junk",
        "",
        "T14:30:00",
        "2025-03-10T14:30:00.1234567891",
        "2026-3-1",
        "2025-03-10\n",
        None,
    ]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [brute_force.event_time(c) for c in cases]
    assert got[0] == dt.datetime(2025, 3, 10, 14, 30, 0, 123456)
    assert got[4] == dt.datetime(2025, 3, 10, 4, 0)
    assert got[7] is None and got[10] is None


def test_format_poll_time(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 3, 20, 15, 0, 0),), (dt.datetime(2026, 3, 20, 15, 0, 0, 120),)], "t timestamp"
    )
    got = [r[0] for r in df.select(format_poll_time("t")).collect()]
    assert got == ["2026-03-20T15:00:00", "2026-03-20T15:00:00.000120"]


def test_format_market_time_honours_daylight_saving(spark):
    rows = [
        (dt.datetime(2026, 3, 6, 10, 31), "America/New_York"),
        (dt.datetime(2026, 3, 10, 10, 31), "America/New_York"),
        (dt.datetime(2026, 3, 10, 10, 31), "Asia/Kolkata"),
        (dt.datetime(2026, 3, 10, 10, 31), "UTC"),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, zone string")
    got = [r[0] for r in df.select(format_market_time("ts", "zone")).collect()]
    assert got == [
        "2026-03-06 10:31:00-05:00",
        "2026-03-10 10:31:00-04:00",
        "2026-03-10 10:31:00+05:30",
        "2026-03-10 10:31:00+00:00",
    ]


def test_normalize_symbol(spark):
    df = spark.createDataFrame([(" aapl ",), ("msft\t",), ("brk.b",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_symbol("s")).collect()]
    assert got == ["AAPL", "MSFT", "BRK.B", "", None]


def test_odd_messages_are_found_by_fixed_text():
    """A search that begins with fixed text skips ahead; alternatives are tried at every letter of every message."""
    begins = ('"symbol"', '(?s)"price"', r"\\u00")
    assert len(messages._ODD_MESSAGE) == len(begins) and all(map(str.startswith, messages._ODD_MESSAGE, begins))
    assert not any("|" in pattern for pattern in messages._ODD_MESSAGE)
