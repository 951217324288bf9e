"""Shared defaults and table access of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quoteline.schemas import TICK_TOPIC
from quoteline.session import use_utc
from quoteline.sources.folder import read_table, table_path
from quoteline.sources.topic import scan_topic

#: Processing time stamped by the standard batch loads.
LOAD_TIME = dt.datetime(2026, 3, 28, 0, 0, 0)
#: Time at which the standard freshness reports look at the landed table.
CHECK_TIME = dt.datetime(2026, 3, 9, 12, 0, 0)
#: Poll time of the standard producer and watchlist reports.
POLL_TIME = dt.datetime(2026, 3, 20, 15, 0, 0)
#: The default watchlist.
DEFAULT_LIST = "core"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def topic_records(spark: SparkSession, tables_dir: str, topic: str | None = TICK_TOPIC) -> DataFrame:
    """The retained records of one topic kept in the folder, or of all with ``None``."""
    use_utc(spark)
    return scan_topic(spark, table_path(tables_dir, "tick_topic"), topic=topic)
