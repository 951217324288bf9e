"""Data checks on the landed table: required columns, freshness, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quoteline.functions.times import ts_literal
from quoteline.schemas import REQUIRED_COLUMNS


class RequiredColumnError(ValueError):
    """A row lacks a value in a required column."""


def require_columns(
    df: DataFrame,
    columns: Sequence[str] = REQUIRED_COLUMNS,
    on_violation: str = "fail",
    observation: Observation | None = None,
) -> DataFrame:
    """Enforce NOT NULL on ``columns``.

    ``on_violation="fail"``: every row is checked as it is written; a null in
    a required column raises an error that names the column, which fails the
    write job before its commit, so nothing is written. ``"drop"``: rows with
    a null are left out and counted in ``observation`` (metric
    ``dropped_rows``) as the rows flow, without a second pass.
    NaN and empty strings are values, not nulls.
    """
    if on_violation == "fail":
        checked = [
            F.coalesce(F.col(c).cast("string"), F.raise_error(F.lit(f"required column {c} is null"))).isNotNull()
            for c in columns
        ]
        cond = checked[0]
        for c in checked[1:]:
            cond = cond & c
        return df.where(cond)
    if on_violation != "drop":
        raise ValueError(f"on_violation must be 'fail' or 'drop', not {on_violation!r}")
    ok = F.lit(True)
    for c in columns:
        ok = ok & F.col(c).isNotNull()
    flagged = df.withColumn("_required_ok", ok)
    if observation is not None:
        flagged = flagged.observe(
            observation, F.sum(F.when(~F.col("_required_ok"), 1).otherwise(0)).alias("dropped_rows")
        )
    return flagged.where("_required_ok").drop("_required_ok")


def first_violation(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> str | None:
    """The first required column holding a null, or None. One aggregate pass."""
    row = df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in columns]).first()
    for c in columns:
        if row[c]:
            return c
    return None


def violation_count(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> int:
    """Rows with a null in any required column."""
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.col(c).isNull()
    return df.where(bad).count()


def null_violations(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: rows with a null there, and all rows."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    )
    return counts.select("total_rows", stacked.alias("_v")).select(
        "_v.column_name", F.col("_v.null_rows").cast("bigint").alias("null_rows"), F.col("total_rows").cast("bigint")
    )


def freshness_cutoff(now=None, hours: float = 1.0):
    """now minus ``hours``; ``now`` defaults to the query's start time."""
    base = F.current_timestamp() if now is None else ts_literal(now)
    return base - F.make_interval(mins=F.lit(int(round(hours * 60))))


def recent_rows(df: DataFrame, now=None, hours: float = 1.0, time_col: str = "processing_time") -> DataFrame:
    """Rows whose ``time_col`` is at or after now minus ``hours``.

    The bound is inclusive and there is no upper bound, so rows stamped in
    the future are kept; null times never qualify. The comparison is on the
    bare column, so it is pushed down to the Parquet scan.
    """
    return df.where(F.col(time_col) >= freshness_cutoff(now, hours))


def freshness_count(df: DataFrame, now=None, hours: float = 1.0, time_col: str = "processing_time") -> DataFrame:
    """Exactly one row, ``record_count``: the rows of :func:`recent_rows`."""
    return recent_rows(df, now, hours, time_col).agg(F.count(F.lit(1)).cast("bigint").alias("record_count"))


def freshness_by_symbol(df: DataFrame, now=None, hours: float = 1.0) -> DataFrame:
    """Per symbol: rows processed in the window and the last processing time."""
    cutoff = freshness_cutoff(now, hours)
    return df.groupBy("symbol").agg(
        F.count(F.when(F.col("processing_time") >= cutoff, 1)).cast("bigint").alias("recent_rows"),
        F.max("processing_time").alias("last_processing_time"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently processed rows, in a repeatable order.

    Order: processing_time descending (nulls last), then symbol, timestamp,
    price (NaN last) and market_timestamp ascending with nulls last. The
    top-n is taken per partition before one small final sort.
    """
    order = [
        F.col("processing_time").desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("timestamp").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("market_timestamp").asc_nulls_last(),
    ]
    return df.orderBy(*order).limit(n)


def show_preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Print the schema and the preview rows untruncated; return the preview."""
    rows = preview(df, n)
    df.printSchema()
    rows.show(n, truncate=False)
    return rows
