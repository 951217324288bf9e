"""Physical-plan properties the jobs rely on: pushdown, pruning, one parse, broadcasts."""

import re

import pytest

from quoteline.plans import bar_jobs, landed_jobs, topic_jobs
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_freshness_filter_reaches_the_scan_and_prunes_columns(spark):
    plan = _plan(landed_jobs.freshness_check(spark, FOLDER))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(processing_time,", plan)
    assert "ReadSchema: struct<processing_time:timestamp>" in plan


def test_bar_window_pushes_a_range_on_bar_time(spark):
    plan = _plan(bar_jobs.bar_scan(spark, FOLDER))
    assert re.search(r"PushedFilters: \[.*GreaterThan\(bar_ts,.*LessThanOrEqual\(bar_ts,", plan)
    assert "BroadcastHashJoin" in plan


def test_clean_ticks_parses_each_record_once(spark):
    plan = _plan(topic_jobs.clean_ticks(spark, FOLDER))
    # Only the generator's arguments mention the parse; filters and
    # projections read fields of its output.
    details = [line for line in plan.splitlines() if "from_json(" in line]
    assert len(details) == 1 and "inline(array(struct(_m, from_json(" in details[0]
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_watchlist_is_broadcast_to_the_landed_scan(spark):
    plan = _plan(landed_jobs.watchlist_filter(spark, FOLDER))
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize(
    "job", [bar_jobs.latest_bar_versions, bar_jobs.latest_close, topic_jobs.minute_bars_from_ticks, topic_jobs.symbol_daily_stats]
)
def test_first_and_last_values_need_no_sorted_input(spark, job):
    plan = _plan(job(spark, FOLDER))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
