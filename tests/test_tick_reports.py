"""Tick reports against straightforward row-by-row computations."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from quoteline.plans import analytics_jobs, topic_jobs
from tests import brute_force
from tests.conftest import data_dir, same_rows

NOW = dt.datetime(2026, 3, 28)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_dir(request.param)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    broker = {(r["partition"], r["offset"]): r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None) for r in records}
    ticks = [
        dict(partition=p, offset=o, symbol=s, price=pr, timestamp=ts, market_timestamp=mt, broker_ts=broker[(p, o)])
        for p, o, s, pr, ts, mt, _ in brute_force.clean(records, NOW)
    ]
    securities = pq.read_table(f"{folder}/securities.parquet").to_pylist()
    return folder, ticks, securities


def _timed_sequences(ticks):
    by_symbol = collections.defaultdict(list)
    for t in ticks:
        if t["timestamp"] is not None:
            by_symbol[t["symbol"]].append(t)
    for rows in by_symbol.values():
        rows.sort(key=lambda t: (t["timestamp"], t["partition"], t["offset"]))
    return by_symbol


def _same_price(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def _high(prices):
    return math.nan if any(math.isnan(p) for p in prices) else max(prices)


def _low(prices):
    finite = [p for p in prices if not math.isnan(p)]
    return min(finite) if finite else math.nan


def test_price_change_events(spark, case):
    folder, ticks, _ = case
    expected = []
    for rows in _timed_sequences(ticks).values():
        prev = None
        for t in rows:
            if prev is None or not _same_price(t["price"], prev):
                expected.append((t["partition"], t["offset"], t["symbol"], t["timestamp"], t["price"], prev))
            prev = t["price"]
    same_rows(topic_jobs.price_change_events(spark, folder).collect(), expected)


def _ok(p):
    return p is not None and math.isfinite(p) and p > 0


def test_tick_returns_and_spikes(spark, case):
    folder, ticks, _ = case
    returns, spikes = [], []
    for rows in _timed_sequences(ticks).values():
        prev = None
        for t in rows:
            p = t["price"]
            r = math.log(p / prev) if prev is not None and _ok(p) and _ok(prev) else None
            returns.append((t["partition"], t["offset"], t["symbol"], t["timestamp"], p, r))
            if prev is not None and _ok(p) and _ok(prev) and abs(p / prev - 1) > 0.2:
                spikes.append((t["partition"], t["offset"], t["symbol"], t["timestamp"], p, prev, p / prev - 1))
            prev = p
    same_rows(topic_jobs.tick_returns(spark, folder).collect(), returns)
    same_rows(topic_jobs.price_spikes(spark, folder).collect(), spikes)


def test_trading_gaps(spark, case):
    folder, ticks, _ = case
    expected = []
    for symbol, rows in _timed_sequences(ticks).items():
        times = sorted({t["timestamp"] for t in rows})
        for a, b in zip(times, times[1:]):
            minutes = (b - a).total_seconds() / 60
            if minutes > 30:
                expected.append((symbol, a, b, minutes))
    same_rows(topic_jobs.trading_gaps(spark, folder).collect(), expected)


def test_ewma(spark, case):
    folder, ticks, _ = case
    expected = []
    for rows in _timed_sequences(ticks).values():
        e = None
        for t in rows:
            p = t["price"]
            if math.isfinite(p):
                e = p if e is None else 0.1 * p + 0.9 * e
            expected.append((t["partition"], t["offset"], t["symbol"], t["timestamp"], p, e))
    same_rows(analytics_jobs.ewma_price(spark, folder).collect(), expected)


def _bars(ticks, period):
    groups = collections.defaultdict(list)
    for t in ticks:
        if t["timestamp"] is not None:
            groups[(t["symbol"], period(t["timestamp"]))].append(t)
    out = {}
    for key, rows in groups.items():
        rows.sort(key=lambda t: (t["timestamp"], t["partition"], t["offset"]))
        prices = [t["price"] for t in rows]
        out[key] = (len(rows), prices[0], _high(prices), _low(prices), prices[-1])
    return out


def test_minute_bars_and_daily_stats(spark, case):
    folder, ticks, _ = case
    minute = _bars(ticks, lambda ts: ts.replace(second=0, microsecond=0))
    expected = [(s, m, n, o, h, lo, c) for (s, m), (n, o, h, lo, c) in minute.items()]
    same_rows(topic_jobs.minute_bars_from_ticks(spark, folder).collect(), expected)
    daily = _bars(ticks, lambda ts: ts.date())
    expected = [(s, d, n, o, c, lo, h) for (s, d), (n, o, h, lo, c) in daily.items()]
    same_rows(topic_jobs.symbol_daily_stats(spark, folder).collect(), expected)


def _lag(t):
    return (t["broker_ts"] - t["timestamp"]) / dt.timedelta(microseconds=1) / 1e6


def test_delivery_lag_and_late_messages(spark, case):
    folder, ticks, _ = case
    lags = collections.defaultdict(list)
    late = []
    for t in ticks:
        if t["timestamp"] is None:
            continue
        lag = _lag(t)
        lags[t["symbol"]].append(lag)
        if lag > 600:
            late.append((t["partition"], t["offset"], t["symbol"], t["timestamp"], t["broker_ts"], lag))
    expected = [(s, len(v), sum(v) / len(v), min(v), max(v), sum(1 for x in v if x > 600)) for s, v in lags.items()]
    same_rows(topic_jobs.delivery_lag_by_symbol(spark, folder).collect(), expected)
    same_rows(topic_jobs.late_messages(spark, folder).collect(), late)


def test_delisted_and_unknown_symbols(spark, case):
    folder, ticks, securities = case
    listed = {s["symbol"]: s for s in securities}
    delisted = [
        (t["partition"], t["offset"], t["symbol"], t["timestamp"], listed[t["symbol"]]["delisted_on"])
        for t in ticks
        if t["symbol"] in listed
        and listed[t["symbol"]]["delisted_on"] is not None
        and t["timestamp"] is not None
        and t["timestamp"] >= dt.datetime.combine(listed[t["symbol"]]["delisted_on"], dt.time())
    ]
    same_rows(topic_jobs.delisted_symbol_ticks(spark, folder).collect(), delisted)
    unknown = collections.defaultdict(list)
    for t in ticks:
        if t["symbol"] not in listed:
            unknown[t["symbol"]].append(t["timestamp"])
    expected = []
    for s, times in unknown.items():
        timed = [x for x in times if x is not None]
        expected.append((s, len(times), min(timed) if timed else None, max(timed) if timed else None, s.strip().upper() in listed))
    same_rows(topic_jobs.unknown_symbols(spark, folder).collect(), expected)


def test_sketches_within_their_bounds(spark, case):
    folder, ticks, _ = case
    lags = collections.defaultdict(list)
    for t in ticks:
        if t["timestamp"] is not None:
            lags[t["symbol"]].append(_lag(t))
    got = {r["symbol"]: r for r in topic_jobs.approx_delivery_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for s, values in lags.items():
        values.sort()
        n = len(values)
        assert got[s]["ticks"] == n
        for q, col in [(0.5, "p50_lag"), (0.95, "p95_lag"), (0.99, "p99_lag")]:
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[s][col]) < 1e-6]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1e-9

    per_day = collections.defaultdict(set)
    counts = collections.Counter()
    for t in ticks:
        per_day[t["broker_ts"].date()].add(t["symbol"])
        counts[t["broker_ts"].date()] += 1
    est = {r["day"]: r for r in topic_jobs.approx_distinct_symbols_per_day(spark, folder).collect()}
    assert set(est) == set(per_day)
    for d, symbols in per_day.items():
        assert abs(est[d]["est_symbols"] - len(symbols)) <= 0.05 * len(symbols)
        assert est[d]["ticks"] == counts[d]

    shares = collections.Counter(t["symbol"] for t in ticks)
    total = sum(shares.values())
    heavy = {r["symbol"]: r["est_share"] for r in topic_jobs.approx_heavy_symbols(spark, folder).collect()}
    for s, n in shares.items():
        share = n / total
        if share >= 0.02:
            assert s in heavy
        if share < 0.01:
            assert s not in heavy
        if s in heavy:
            assert abs(heavy[s] - share) <= 0.1 * share


def test_ewma_kernel_matches_sequential_recurrence():
    import numpy as np

    from quoteline.operators.ewma import make_fold_pieces

    fold = make_fold_pieces()
    rng = np.random.default_rng(3)
    n = 2000
    sym = np.array(sorted(rng.choice(["A", "B", "C"], n)), dtype=object)
    bkt = np.concatenate([np.sort(rng.integers(0, 7, (sym == s).sum())) for s in ["A", "B", "C"]])
    price = rng.choice([0.5, 3.0, 250000.0], n) * rng.uniform(0.9, 1.1, n)
    price[rng.integers(0, n, 60)] = np.nan
    price[rng.integers(0, n, 10)] = np.inf

    def sequential(a=0.1):
        out_k, out_b, out_c, key = [], [], [], None
        for s, b_, p in zip(sym, bkt, price):
            if (s, b_) != key:
                key, k, eb, ec = (s, b_), 0, 0.0, None
            if math.isfinite(p):
                k, eb = k + 1, a * p + (1 - a) * eb
                ec = p if ec is None else a * p + (1 - a) * ec
            out_k.append(k)
            out_b.append(eb)
            out_c.append(math.nan if ec is None else ec)
        return np.array(out_k), np.array(out_b), np.array(out_c)

    want_k, want_b, want_c = sequential()
    carry, parts = None, []
    for lo, hi in [(0, 333), (333, 1000), (1000, 1001), (1001, n)]:
        k, b, c, carry = fold(sym[lo:hi], bkt[lo:hi], price[lo:hi], 0.1, carry)
        parts.append((k, b, c))
    k, b, c = (np.concatenate([p[i] for p in parts]) for i in range(3))
    assert np.array_equal(k, want_k)
    assert np.allclose(b, want_b, rtol=1e-12, atol=0)
    assert np.array_equal(np.isnan(c), np.isnan(want_c))
    assert np.allclose(c[~np.isnan(c)], want_c[~np.isnan(want_c)], rtol=1e-12, atol=0)


def test_with_previous_splits_a_hot_key(spark):
    from quoteline.operators.sequence import with_previous

    # Made-up rows: one key holds most of them, with repeated order values
    # broken by a sequence number, and NaN values that must survive.
    rows = []
    for i in range(3000):
        key = "HOT" if i % 10 else f"K{i % 7}"
        value = math.nan if i % 97 == 0 else float(i % 13)
        rows.append((key, i // 3, i, value))
    df = spark.createDataFrame(rows, "k string, t long, seq long, v double")
    got = with_previous(df, ["k"], ["t", "seq"], ["v", "seq"], partitions=11)
    expected = []
    last = {}
    for k, t, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev = last.get(k)
        expected.append((k, t, seq, v, None if prev is None else prev[0], None if prev is None else prev[1]))
        last[k] = (v, seq)
    same_rows(got.select("k", "t", "seq", "v", "prev_v", "prev_seq").collect(), expected)


def test_hot_key_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from quoteline.operators.sequence import with_previous

    # Made-up rows: one key holds two thirds of all rows.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 != 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id").alias("t"),
        (F.col("id") % 17).cast("double").alias("v"),
    )
    out = with_previous(df, ["k"], ["t"], ["v"], partitions=8)
    sizes = [r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == 30000
    assert max(sizes) <= 2.5 * (30000 / 8)
    assert out.where(F.col("k") == "HOT").where(F.col("prev_v").isNull()).count() == 1


def test_daily_symbol_coverage(spark, case):
    folder, ticks, securities = case
    days = {t["timestamp"].date() for t in ticks if t["timestamp"] is not None}
    by_day = collections.defaultdict(set)
    for t in ticks:
        if t["timestamp"] is not None:
            by_day[t["timestamp"].date()].add(t["symbol"])

    def listed_on(s, d):
        return s["listed_on"] <= d and (s["delisted_on"] is None or s["delisted_on"] > d)

    expected = []
    for d in days:
        listed = {s["symbol"] for s in securities if listed_on(s, d)}
        ticked = len(by_day[d] & listed)
        expected.append((d, len(listed), ticked, ticked / len(listed) if listed else None))
    same_rows(topic_jobs.daily_symbol_coverage(spark, folder).collect(), expected)
