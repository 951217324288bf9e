"""Approximate answers at small memory: quantiles, distinct counts, heavy hitters.

Each is a mergeable sketch computed as a partial aggregate per task and
merged after the shuffle, so memory per task is bounded by the sketch size,
not by the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.operators.tickstats import with_lag


def lag_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95 and p99 delivery lag per symbol.

    ``percentile_approx`` returns values present in the data with a rank
    error of at most n / accuracy: 0.1% by default, a tenth of the 1% the
    report allows, while each symbol's sketch stays a few thousand entries
    however many lags it summarizes.
    """
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], accuracy)
    return with_lag(ticks).groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("ticks"), q.alias("_q")).select(
        "symbol",
        "ticks",
        F.col("_q")[0].alias("p50_lag"),
        F.col("_q")[1].alias("p95_lag"),
        F.col("_q")[2].alias("p99_lag"),
    )


def distinct_symbols_per_day(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbol spellings per broker day."""
    return ticks.groupBy(F.to_date("broker_ts").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("est_symbols"),
        F.count(F.lit(1)).cast("bigint").alias("ticks"),
    )


def heavy_symbols(ticks: DataFrame, min_share: float = 0.02, counters: int = 10_000) -> DataFrame:
    """Symbols holding at least ``min_share`` of the ticks, with estimated shares.

    One frequent-items sketch of at most ``counters`` symbols is kept per task and merged.
    Its estimates are never below the true count and exceed it by a few
    ``ticks / counters`` at most, so no heavy symbol is missed.
    """
    # At most 1 / min_share symbols can be as heavy; the estimates may add a few.
    most = min(counters, 2 * int(1 / min_share))
    top = ticks.agg(F.expr(f"approx_top_k(symbol, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("total"))
    shares = top.select(F.explode("top").alias("heavy"), "total").select(
        F.col("heavy.item").alias("symbol"), (F.col("heavy.count") / F.col("total")).alias("est_share")
    )
    return shares.where(F.col("est_share") >= F.lit(min_share))
