"""Numbering of the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.llm.stored import stored


def with_ranks(rows: DataFrame, group: str, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number the rows of each ``group`` from 0 by ``order``, nulls first, as column ``name``.

    The rows are sorted in ranges of group and order, and each range starts where the ones
    before it end, so a group that holds most rows is numbered by many tasks. Rows equal in
    all of ``order`` follow each other in any way. Null is a group like others.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The number holds the range above its 33 lower bits and the row's place there in them.
    placed = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "ranks")
    in_range = F.shiftright("_at", 33)
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(F.col(group).alias("_group"), in_range.alias("_range"))
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
        .select("_group", "_range", (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_zero"))
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (in_range == F.col("_range"))
    return placed.join(starts, same).withColumn(name, F.col("_at") - F.col("_zero")).drop("_at", "_group", "_range", "_zero")
