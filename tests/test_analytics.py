"""Return correlation, clusters, anomaly scores, and the topic/table reconciliations."""

import collections
import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from quoteline.operators import bars as bar_ops
from quoteline.operators import returns
from quoteline.plans import analytics_jobs, bar_jobs, landed_jobs, topic_jobs
from tests import brute_force
from tests.conftest import data_dir, duck_rows, same_rows

NOW = dt.datetime(2026, 3, 28)


def _daily_returns(folder):
    _, rows = duck_rows(bar_jobs.DAILY_OHLC_SQL, folder)
    by_symbol = collections.defaultdict(list)
    for symbol, day, _n, _o, _h, _l, close, _v in rows:
        by_symbol[symbol].append((day, close))
    out = collections.defaultdict(dict)
    for symbol, days in by_symbol.items():
        days.sort()
        for (d0, c0), (d1, c1) in zip(days, days[1:]):
            ok = all(c is not None and math.isfinite(c) and c > 0 for c in (c0, c1))
            if ok:
                out[symbol][d1] = math.log(c1 / c0)
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_pairwise_correlation_matches_numpy(spark, tables):
    folder = data_dir(tables)
    rets = _daily_returns(folder)
    expected = []
    symbols = sorted(rets)
    for i, a in enumerate(symbols):
        for b in symbols[i + 1 :]:
            days = sorted(set(rets[a]) & set(rets[b]))
            if len(days) < 5:
                continue
            x = np.array([rets[a][d] for d in days])
            y = np.array([rets[b][d] for d in days])
            corr = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
            expected.append((a, b, len(days), corr))
    got = analytics_jobs.daily_return_correlation(spark, folder)
    rows = [(r[0], r[1], r[2], r[3]) for r in got.collect()]
    assert len(rows) == len(expected)
    exp = {(a, b): (n, c) for a, b, n, c in expected}
    for a, b, n, c in rows:
        en, ec = exp[(a, b)]
        assert n == en
        assert (c is None) == (ec is None) or (c is not None and ec is not None)
        if c is not None and ec is not None:
            assert abs(c - ec) < 1e-6


def test_pairwise_correlation_blocks_agree(spark):
    folder = data_dir("sf0.001")
    daily = returns.daily_returns(bar_ops.daily_ohlc(bar_ops.latest_bar_versions(spark.read.parquet(f"{folder}/price_bars.parquet"))))
    one = returns.pairwise_correlation(daily, block=512)
    many = returns.pairwise_correlation(daily, block=7)
    same_rows(one.collect(), many.collect())


def test_return_clusters_assign_every_symbol(spark):
    folder = data_dir("sf0.01")
    got = analytics_jobs.return_clusters(spark, folder, k=5).collect()
    symbols = set(_daily_returns(folder))
    assert {r["symbol"] for r in got} == symbols
    assert {r["cluster"] for r in got} <= set(range(5))
    assert all(r["distance"] >= 0 for r in got)


def test_tick_anomaly_scores_cover_valid_ticks(spark):
    folder = data_dir("sf0.001")
    scored = analytics_jobs.tick_anomaly_scores(spark, folder)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    timed = [t for t in brute_force.clean(records, NOW) if t[4] is not None]
    rows = scored.collect()
    assert len(rows) == len(timed)
    assert all(r["score"] >= 0 for r in rows)
    flagged = [r for r in rows if r["anomalous"]]
    assert len(flagged) < 0.2 * len(rows)


def _message_key(symbol, price, ts, mt):
    cents = "NaN" if price is not None and math.isnan(price) else brute_force.round_cents(price)
    return (symbol, cents, ts, mt)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_landed_vs_topic_reconcile(spark, tables):
    folder = data_dir(tables)
    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    topic = {_message_key(s, p, ts, mt) for _, _, s, p, ts, mt, _ in brute_force.clean(records, NOW) if ts is not None}
    landed = set()
    for r in pq.read_table(f"{folder}/landed_ticks.parquet").to_pylist():
        if r["timestamp"] is not None:
            ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            landed.add(_message_key(r["symbol"], r["price"], ts, r["market_timestamp"]))
    expected = []
    day = dt.date(2026, 3, 2)
    while day <= dt.date(2026, 3, 11):
        t = {m for m in topic if m[2].date() == day}
        lnd = {m for m in landed if m[2].date() == day}
        expected.append((day, len(t), len(lnd), len(t & lnd), len(t - lnd), len(lnd - t)))
        day += dt.timedelta(days=1)
    same_rows(landed_jobs.landed_vs_topic_reconcile(spark, folder).collect(), expected)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_bars_vs_ticks(spark, tables):
    folder = data_dir(tables)
    import re

    records = pq.read_table(f"{folder}/tick_topic.parquet").to_pylist()
    current = {}
    for b in pq.read_table(f"{folder}/price_bars.parquet").to_pylist():
        key = (b["symbol"], b["bar_ts"])
        if key not in current or b["bar_seq"] > current[key]["bar_seq"]:
            current[key] = b
    pattern = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}")
    expected = []
    for p, o, s, price, _ts, mt, _ in brute_force.clean(records, NOW):
        if mt is None or not pattern.fullmatch(mt) or mt[11:19] == "00:00:00":
            continue
        bar = current.get((s, dt.datetime.fromisoformat(mt[:19])))
        if bar is None:
            continue
        cents = brute_force.round_cents(bar["close"])
        matched = cents is not None and not math.isnan(cents) and not math.isnan(price) and abs(price - cents) < 0.005
        expected.append((p, o, s, mt, price, cents, matched))
    same_rows(topic_jobs.bars_vs_ticks_reconcile(spark, folder).collect(), expected)


def test_anomaly_scores_catch_planted_bad_quotes(spark):
    from quoteline.operators import anomaly

    # A made-up tick series: a random walk with normal delivery lags, plus
    # planted bad quotes (price jumps) and planted late deliveries.
    rng = np.random.default_rng(5)
    start = dt.datetime(2026, 3, 2, 14, 0)
    rows, bad = [], set()
    price = 50.0
    for i in range(1500):
        price *= math.exp(rng.normal(0, 0.001))
        ts = start + dt.timedelta(seconds=20 * i)
        lag = max(1.0, rng.normal(60, 10))
        p = price
        if i % 150 == 75:
            p, lag = price * 1.5, lag
            bad.add(i)
        if i % 150 == 120:
            lag = 3 * 86400.0
            bad.add(i)
        rows.append((0, i, "TST", ts, float(p), ts + dt.timedelta(seconds=lag)))
    ticks = spark.createDataFrame(
        rows, "partition int, offset long, symbol string, timestamp timestamp, price double, broker_ts timestamp"
    )
    vwap = spark.createDataFrame([], "symbol string, day date, vwap double, used_bars long, volume long")
    feats = anomaly.tick_features(ticks, vwap)
    scored = {r["offset"]: r for r in anomaly.score(feats, anomaly.fit_model(feats)).collect()}
    flagged = {o for o, r in scored.items() if r["anomalous"]}
    planted_jumps = {i for i in bad if i % 150 == 75}
    assert planted_jumps <= flagged
    assert {i for i in bad if i % 150 == 120} <= flagged
    # The tick after a jump returns to normal, so it is flagged too; nothing
    # else should be.
    after = {i + 1 for i in planted_jumps}
    assert len(flagged - bad - after) <= 0.01 * len(rows)


def test_return_clusters_recover_planted_groups(spark):
    # Made-up daily returns: three groups of symbols, each driven by its own factor.
    rng = np.random.default_rng(11)
    days = [dt.date(2026, 1, 1) + dt.timedelta(days=d) for d in range(60)]
    factors = rng.normal(0, 0.02, size=(3, len(days)))
    rows, group = [], {}
    for g in range(3):
        for j in range(8):
            symbol = f"G{g}S{j}"
            group[symbol] = g
            noise = rng.normal(0, 0.004, size=len(days))
            for d, day in enumerate(days):
                rows.append((symbol, day, float(factors[g, d] + noise[d])))
    rets = spark.createDataFrame(rows, "symbol string, day date, ret double")
    got = {r["symbol"]: r["cluster"] for r in returns.return_clusters(rets, k=3, seed=3).collect()}
    by_cluster = collections.defaultdict(set)
    for symbol, c in got.items():
        by_cluster[c].add(group[symbol])
    assert len(by_cluster) == 3 and all(len(g) == 1 for g in by_cluster.values())


def test_bars_vs_ticks_ignores_impossible_labels(spark):
    from quoteline.operators import tickstats

    # Made-up ticks: one names a real bar, one an impossible date.
    ticks = spark.createDataFrame(
        [(0, 1, "A", 10.0, "2026-03-10 10:31:00-04:00"), (0, 2, "A", 10.0, "2026-02-30 10:31:00-05:00")],
        "partition int, offset long, symbol string, price double, market_timestamp string",
    )
    bars = spark.createDataFrame([("A", dt.datetime(2026, 3, 10, 10, 31), 10.004)], "symbol string, bar_ts timestamp_ntz, close double")
    rows = tickstats.bars_vs_ticks(ticks, bars).collect()
    assert [(r["offset"], r["bar_close_cents"], r["matched"]) for r in rows] == [(1, 10.0, True)]
