"""The offset-tracking batch ingest: where to resume and what the commit log says.

Per-partition tables (one row per topic partition) are small by
construction, so Spark broadcasts them to the record scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def committed_ends(commits: DataFrame) -> DataFrame:
    """Per (topic, partition): the greatest committed end offset and run id.
    A commit recorded twice changes neither maximum."""
    return commits.groupBy("topic", "partition").agg(
        F.max("end_offset").alias("committed_end"), F.max("run_id").alias("last_run_id")
    )


def after_commits(commits: DataFrame) -> Column:
    """True for records that no commit covers: at or after their partition's committed end, or in a partition without one.

    The condition compares bare columns with constants, one group for each topic partition, so it reaches the
    topic's scan, which skips what has been read before.
    """
    waiting = F.lit(True)
    for end in committed_ends(commits).collect():
        elsewhere = (F.col("topic") != end["topic"]) | (F.col("partition") != end["partition"])
        waiting = waiting & (elsewhere | (F.col("offset") >= end["committed_end"]))
    return waiting


def start_offsets(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition present in the topic: where the next run starts reading.

    The last committed end offset, or the partition's first retained offset
    when it has no commit. ``last_offset`` is the partition's greatest
    offset at planning time, the end of what a run started now reads.
    """
    present = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("_first"), F.max("offset").alias("last_offset")
    )
    ends = committed_ends(commits)
    return present.join(ends, ["topic", "partition"], "left").select(
        "topic",
        "partition",
        "committed_end",
        "last_run_id",
        F.coalesce("committed_end", "_first").alias("next_offset"),
        "last_offset",
    )


def resume_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per partition: committed end, last run, next offset and the waiting backlog."""
    # The commit log has one row per partition here, so one pass over the records suffices.
    known = records.select("topic", "partition", "offset", "timestamp").join(committed_ends(commits), ["topic", "partition"], "left")
    waits = F.col("committed_end").isNull() | (F.col("offset") >= F.col("committed_end"))
    return known.groupBy("topic", "partition", "committed_end", "last_run_id").agg(
        F.coalesce("committed_end", F.min("offset")).alias("next_offset"),
        F.count(F.when(waits, 1)).cast("bigint").alias("backlog"),
        F.min(F.when(waits, F.col("timestamp"))).alias("backlog_from_ts"),
    )


def unread_records(records: DataFrame, plan: DataFrame) -> DataFrame:
    """The records of each partition from its resume offset up to its planned
    last offset (see :func:`start_offsets`)."""
    bounds = plan.select("topic", "partition", F.col("next_offset").alias("_start"), F.col("last_offset").alias("_end"))
    joined = records.join(bounds, ["topic", "partition"], "inner")
    return joined.where((F.col("offset") >= F.col("_start")) & (F.col("offset") <= F.col("_end"))).drop("_start", "_end")


def commit_anomalies(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Runs that skipped a partition's commit ('missing') or recorded it twice
    or more ('duplicate'). Expected partitions are those present in the topic."""
    expected = records.select("topic", "partition").distinct()
    runs = commits.select("run_id", "topic").distinct()
    grid = runs.join(expected, "topic", "inner")
    counts = commits.groupBy("run_id", "topic", "partition").agg(F.count(F.lit(1)).alias("commits"))
    joined = grid.join(counts, ["run_id", "topic", "partition"], "left").withColumn(
        "commits", F.coalesce("commits", F.lit(0)).cast("bigint")
    )
    issue = F.when(F.col("commits") == 0, F.lit("missing")).when(F.col("commits") >= 2, F.lit("duplicate"))
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "run_id", "topic", "partition", "issue", "commits"
    )


def next_commits(plan: DataFrame, run_id: int, committed_at) -> DataFrame:
    """One commit per partition with records to read: [next_offset, last_offset + 1)."""
    from quoteline.functions.times import ts_literal

    return plan.where(F.col("last_offset") >= F.col("next_offset")).select(
        F.lit(None).cast("bigint").alias("commit_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "topic",
        "partition",
        F.col("next_offset").cast("bigint").alias("start_offset"),
        (F.col("last_offset") + 1).cast("bigint").alias("end_offset"),
        ts_literal(committed_at).alias("committed_at"),
    )
