"""Each job against the SQL statement of its result."""

import math

import pytest

from quoteline.plans import bar_jobs, landed_jobs, load_jobs, topic_jobs
from tests.conftest import data_dir, duck_rows, same_rows

CASES = [
    (bar_jobs.latest_bar_versions, bar_jobs.LATEST_BAR_VERSIONS_SQL),
    (bar_jobs.bar_revisions, bar_jobs.BAR_REVISIONS_SQL),
    (bar_jobs.daily_ohlc_from_bars, bar_jobs.DAILY_OHLC_SQL),
    (bar_jobs.vwap_from_bars, bar_jobs.VWAP_SQL),
    (bar_jobs.latest_close, bar_jobs.LATEST_CLOSE_SQL),
    (bar_jobs.round_price, bar_jobs.ROUND_PRICE_SQL),
    (bar_jobs.format_market_time, bar_jobs.FORMAT_MARKET_TIME_SQL),
    (bar_jobs.bar_scan, bar_jobs.BAR_SCAN_SQL),
    (bar_jobs.active_watchlist, bar_jobs.ACTIVE_WATCHLIST_SQL),
    (bar_jobs.missing_symbols, bar_jobs.MISSING_SYMBOLS_SQL),
    (bar_jobs.produce_poll_ticks, bar_jobs.PRODUCE_POLL_TICKS_SQL),
    (bar_jobs.poll_snapshots, bar_jobs.POLL_SNAPSHOTS_SQL),
    (landed_jobs.freshness_check, landed_jobs.FRESHNESS_CHECK_SQL),
    (landed_jobs.recent_rows, landed_jobs.RECENT_ROWS_SQL),
    (landed_jobs.freshness_by_symbol, landed_jobs.FRESHNESS_BY_SYMBOL_SQL),
    (landed_jobs.preview_rows, landed_jobs.PREVIEW_ROWS_SQL),
    (landed_jobs.landed_null_violations, landed_jobs.LANDED_NULL_VIOLATIONS_SQL),
    (landed_jobs.required_columns_check, landed_jobs.REQUIRED_COLUMNS_DROP_SQL),
    (landed_jobs.price_precision_repair, landed_jobs.PRICE_PRECISION_REPAIR_SQL),
    (landed_jobs.replay_counts, landed_jobs.REPLAY_COUNTS_SQL),
    (landed_jobs.landing_runs_summary, landed_jobs.LANDING_RUNS_SQL),
    (landed_jobs.symbol_normalization_report, landed_jobs.SYMBOL_NORMALIZATION_SQL),
    (landed_jobs.stale_symbols, landed_jobs.STALE_SYMBOLS_SQL),
    (landed_jobs.watchlist_filter, landed_jobs.WATCHLIST_FILTER_SQL),
    (landed_jobs.resume_positions, landed_jobs.RESUME_POSITIONS_SQL),
    (landed_jobs.commit_log_anomalies, landed_jobs.COMMIT_LOG_ANOMALIES_SQL),
    (topic_jobs.topic_scan, topic_jobs.TOPIC_SCAN_SQL),
    (topic_jobs.partition_offset_summary, topic_jobs.PARTITION_OFFSET_SUMMARY_SQL),
    (topic_jobs.offset_gaps, topic_jobs.OFFSET_GAPS_SQL),
    (topic_jobs.duplicate_messages, topic_jobs.DUPLICATE_MESSAGES_SQL),
    (topic_jobs.broker_hourly_throughput, topic_jobs.BROKER_HOURLY_THROUGHPUT_SQL),
    (load_jobs.dedupe_landed_ticks, load_jobs.DEDUPE_LANDED_SQL),
    (load_jobs.mirror_topic, load_jobs.MIRROR_TOPIC_SQL),
    (load_jobs.run_data_flow, load_jobs.RUN_DATA_FLOW_SQL),
    (bar_jobs.bar_history_as_known, bar_jobs.BAR_HISTORY_SQL),
    (bar_jobs.bar_fetch_delays, bar_jobs.BAR_FETCH_DELAYS_SQL),
    (landed_jobs.watchlist_quotes, landed_jobs.WATCHLIST_QUOTES_SQL),
    (bar_jobs.daily_market_movers, bar_jobs.DAILY_MARKET_MOVERS_SQL),
    (bar_jobs.watchlist_index_history, bar_jobs.WATCHLIST_INDEX_HISTORY_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_result_sql(spark, tables, job, sql):
    folder = data_dir(tables)
    columns, expected = duck_rows(sql, folder)
    got = job(spark, folder)
    assert got.columns == columns
    same_rows(got.collect(), expected)


def test_poll_snapshots_on_built_tables(spark, tmp_path):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = str(tmp_path)
    utc = dt.timezone.utc
    # Made-up watchlist, securities and bars around the standard poll grid
    # (2026-03-16 13:00 to 17:00 UTC; New York is at UTC-4 then).
    pq.write_table(
        pa.table(
            {
                "entry_id": [1, 2, 3, 4],
                "list_name": ["core", "core", "core", "other"],
                "symbol": ["AAA", "BBB", " ccc ", "AAA"],
                "added_at": [
                    dt.datetime(2026, 3, 16, 14, 0, 0, tzinfo=utc),
                    dt.datetime(2026, 1, 1, tzinfo=utc),
                    dt.datetime(2026, 1, 1, tzinfo=utc),
                    dt.datetime(2026, 1, 1, tzinfo=utc),
                ],
                "removed_at": [None, dt.datetime(2026, 3, 16, 15, 30, 5, tzinfo=utc), None, None],
            },
            schema=pa.schema(
                [("entry_id", pa.int64()), ("list_name", pa.string()), ("symbol", pa.string()),
                 ("added_at", pa.timestamp("us", tz="UTC")), ("removed_at", pa.timestamp("us", tz="UTC"))]
            ),
        ),
        f"{folder}/watch_entries.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "symbol": ["AAA", "BBB", "CCC"],
                "issuer_name": ["a", "b", "c"],
                "exchange": ["X", "X", "Y"],
                "exchange_zone": ["America/New_York", "America/New_York", "Europe/London"],
                "currency": ["USD", "USD", "GBP"],
                "listed_on": [dt.date(2000, 1, 1)] * 3,
                "delisted_on": pa.array([None, None, None], type=pa.date32()),
            }
        ),
        f"{folder}/securities.parquet",
    )
    local = dt.datetime
    bars = [
        (1, "AAA", local(2026, 3, 16, 9, 30), 10.005),   # 13:30 UTC, exactly on a poll
        (2, "AAA", local(2026, 3, 16, 11, 0), math.nan),
        (3, "AAA", local(2026, 3, 16, 11, 0), 11.125),   # re-fetch of the same bar wins
        (4, "BBB", local(2026, 3, 15, 9, 0, 5), 20.0),   # 13:00:05 UTC the day before
        (5, "BBB", local(2026, 3, 16, 10, 0), None),
        (6, "CCC", local(2026, 3, 16, 14, 0, 3), 2.675),
        (7, "CCC", local(2026, 3, 16, 16, 59, 59), 2.665),
        (8, "DDD", local(2026, 3, 16, 10, 0), 1.0),
    ]
    pq.write_table(
        pa.table(
            {
                "bar_seq": [b[0] for b in bars],
                "symbol": [b[1] for b in bars],
                "bar_ts": pa.array([b[2] for b in bars], type=pa.timestamp("us")),
                "open": [1.0] * len(bars),
                "high": [1.0] * len(bars),
                "low": [1.0] * len(bars),
                "close": [b[3] for b in bars],
                "volume": [1] * len(bars),
                "fetched_at": pa.array([dt.datetime(2026, 3, 17, tzinfo=utc)] * len(bars), type=pa.timestamp("us", tz="UTC")),
            }
        ),
        f"{folder}/price_bars.parquet",
    )
    for name in ("tick_topic", "landed_ticks", "ingest_offsets"):
        pq.write_table(pa.table({"x": [1]}), f"{folder}/{name}.parquet")
    columns, expected = duck_rows(bar_jobs.POLL_SNAPSHOTS_SQL, folder)
    got = bar_jobs.poll_snapshots(spark, folder)
    assert got.columns == columns
    same_rows(got.collect(), expected)
    symbols = {r[1] for r in expected}
    assert symbols == {"AAA", "BBB", "CCC"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_poll_ticks_and_missing_symbols_cover_the_watchlist_once(spark, tables):
    folder = data_dir(tables)
    produced = [r["symbol"] for r in bar_jobs.produce_poll_ticks(spark, folder).collect()]
    missing = [r["symbol"] for r in bar_jobs.missing_symbols(spark, folder).collect()]
    _, watched = duck_rows(bar_jobs.WATCHED_CORE_AT_POLL_SQL, folder)
    assert sorted(produced + missing) == sorted(r[0] for r in watched)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_identities(spark, tables):
    from pyspark.sql import functions as F

    folder = data_dir(tables)
    landed_rows = spark.read.parquet(f"{folder}/landed_ticks.parquet").count()
    fresh = landed_jobs.freshness_check(spark, folder).first()["record_count"]
    assert landed_jobs.recent_rows(spark, folder).count() == fresh
    assert landed_jobs.freshness_by_symbol(spark, folder).agg(F.sum("recent_rows")).first()[0] == fresh
    assert landed_jobs.replay_counts(spark, folder).agg(F.sum("rows")).first()[0] == landed_rows
    assert load_jobs.dedupe_landed_ticks(spark, folder).agg(F.sum("landings")).first()[0] == landed_rows
    gaps = {(r[0], r[1]): r[2] for r in topic_jobs.offset_gaps(spark, folder).groupBy("topic", "partition").agg(F.sum("size")).collect()}
    for r in topic_jobs.partition_offset_summary(spark, folder).collect():
        assert gaps.get((r["topic"], r["partition"]), 0) == r["missing_offsets"]
    recon = landed_jobs.landed_vs_topic_reconcile(spark, folder).collect()
    assert all(r["topic_only"] + r["in_both"] == r["topic_messages"] and r["landed_only"] + r["in_both"] == r["landed_messages"] for r in recon)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_bar_and_load_identities(spark, tables):
    from pyspark.sql import functions as F

    folder = data_dir(tables)
    landed = spark.read.parquet(f"{folder}/landed_ticks.parquet")
    runs = landed_jobs.landing_runs_summary(spark, folder).agg(F.sum("rows"), F.sum("replayed_rows")).first()
    assert runs[0] == landed.where(F.col("processing_time").isNotNull()).count()
    assert 0 <= runs[1] <= runs[0]
    current = bar_jobs.latest_bar_versions(spark, folder).count()
    daily = bar_jobs.daily_ohlc_from_bars(spark, folder)
    assert daily.agg(F.sum("bars")).first()[0] == current
    vwap_keys = bar_jobs.vwap_from_bars(spark, folder).select("symbol", "day")
    assert vwap_keys.exceptAll(daily.select("symbol", "day")).count() == 0
    assert vwap_keys.count() == daily.count()
