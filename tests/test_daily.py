"""Complete daily closes, range forecasts and the bar history, against plain Python and their own promises."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from quoteline.functions.prices import round_cents
from quoteline.operators import bars, daily, ingest
from quoteline.plans import analytics_jobs, bar_jobs
from quoteline.plans.common import table, topic_records
from tests.conftest import data_dir, rows_of, same_rows


def plain_closes(spark, tables):
    """The complete closes, worked out one security and day at a time."""
    usable = lambda price: price is not None and math.isfinite(price) and price > 0
    securities = table(spark, tables, "securities").collect()
    exchange = {r["symbol"]: r["exchange"] for r in securities}
    from_bars, days = {}, {}
    for r in bar_jobs.daily_ohlc_from_bars(spark, tables).withColumn("close", round_cents("close")).collect():
        if r["symbol"] in exchange:
            days.setdefault(exchange[r["symbol"]], set()).add(r["day"])
            from_bars[r["symbol"], r["day"]] = r["close"]
    from_ticks = {}
    ticks = ingest.clean_ticks(topic_records(spark, tables), keep=("partition", "offset"))
    for r in ticks.withColumn("price", round_cents("price")).collect():
        if usable(r["price"]) and r["timestamp"] and r["market_timestamp"]:
            key, place = (r["symbol"], r["market_timestamp"][:10]), (r["timestamp"], r["partition"], r["offset"], r["price"])
            from_ticks[key] = max(from_ticks.get(key, place), place)
    rows = []
    for s in securities:
        close = None
        for day in sorted(days.get(s["exchange"], ())):
            if day < s["listed_on"] or s["delisted_on"] and day >= s["delisted_on"]:
                continue
            source = "carried"
            if usable(from_bars.get((s["symbol"], day))):
                close, source = from_bars[s["symbol"], day], "bar"
            elif (s["symbol"], day.isoformat()) in from_ticks:
                close, source = from_ticks[s["symbol"], day.isoformat()][3], "tick"
            if close is not None:
                rows.append((s["symbol"], day, close, source))
    return rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_complete_closes(spark, tables):
    got = bar_jobs.complete_daily_closes(spark, data_dir(tables)).collect()
    assert {r["source"] for r in got} == {"bar", "tick", "carried"}
    same_rows(map(tuple, got), plain_closes(spark, data_dir(tables)))


def test_forecasts_are_medians_of_earlier_ranges_and_beat_the_last_range(spark):
    tables = data_dir("sf0.01")
    ranges = {}
    for r in sorted(bar_jobs.daily_ohlc_from_bars(spark, tables).collect(), key=lambda r: r["day"]):
        if all(v is not None and math.isfinite(v) and v > 0 for v in (r["high"], r["low"])):
            ranges.setdefault(r["symbol"], []).append((r["day"], math.log(r["high"] / r["low"])))
    start, expected, ours, naive = dt.date(2026, 3, 16), [], 0.0, 0.0
    for symbol, seen in ranges.items():
        for place in range(1, len(seen)):
            if seen[place][0] >= start:
                day, actual = seen[place]
                forecast = statistics.median(r for _, r in seen[max(0, place - 60) : place])
                expected.append((symbol, day, actual, forecast))
                ours, naive = ours + abs(forecast - actual), naive + abs(seen[place - 1][1] - actual)
    same_rows(map(tuple, analytics_jobs.forecast_daily_range(spark, tables).collect()), expected)
    assert ours <= 0.9 * naive


def test_forecasts_do_not_look_ahead(spark):
    days = bar_jobs.daily_ohlc_from_bars(spark, data_dir("sf0.001"))
    until = F.lit(dt.date(2026, 3, 18))
    changed = days.withColumn("high", F.when(F.col("day") >= until, F.col("high") * 3).otherwise(F.col("high")))
    forecasts = lambda d: rows_of(daily.forecast_ranges(d).where(F.col("day") <= until).select("symbol", "day", "forecast"))
    assert forecasts(days) == forecasts(changed) != []


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_at_any_time_is_what_was_current_then(spark, tables):
    log = table(spark, data_dir(tables), "price_bars")
    history = bars.bar_history(log).cache()
    columns = ["symbol", "bar_ts", "open", "high", "low", "close", "volume"]
    for at in ("2026-02-10 15:00:00", "2026-03-03 20:15:00.5", "2026-04-30"):
        at = F.lit(at).cast("timestamp")
        valid = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert rows_of(valid.select(columns)) == rows_of(bars.latest_bar_versions(log.where(F.col("fetched_at") <= at)).select(columns)) != []


def test_history_of_made_up_fetches(spark):
    """Repeats, late copies with a lower number, copies fetched at once, and null and NaN closes."""
    at = lambda minute: dt.datetime(2026, 3, 2, 12, minute)
    nan = float("nan")
    log = [(1, 1.0, 0), (2, 1.0, 1), (4, 2.0, 2), (3, 9.0, 3), (5, nan, 4), (6, nan, 5), (8, None, 6), (7, 8.0, 6), (9, None, 7), (10, 1.0, 8)]
    made = spark.createDataFrame([(n, "A", close, at(m)) for n, close, m in log], "bar_seq long, symbol string, close double, fetched_at timestamp")
    made = made.selectExpr("*", "timestamp_ntz'2026-03-02 10:00:00' as bar_ts", "1D as open", "1D as high", "1D as low", "null as volume")
    got = bars.bar_history(made).select("close", "valid_from", "valid_to")
    same_rows(map(tuple, got.collect()), [(1.0, at(0), at(2)), (2.0, at(2), at(4)), (nan, at(4), at(6)), (None, at(6), at(8)), (1.0, at(8), None)])
