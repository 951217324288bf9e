"""Market reports over daily closes: the largest movers, and watchlists followed as indexes.

The daily table has one row per symbol and trading day, so its size is set by the
instruments and the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import is_finite
from quoteline.functions.symbols import normalize_symbol


def daily_changes(daily: DataFrame) -> DataFrame:
    """close / previous close - 1 per symbol and day (``change``), where both closes are finite and above 0."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    usable = [is_finite(c) & (F.col(c) > 0) for c in ("close", "previous")]
    return (
        daily.select("symbol", "day", "close", before.alias("previous"))
        .where(usable[0] & usable[1])
        .select("symbol", "day", "close", (F.col("close") / F.col("previous") - 1).alias("change"))
    )


def market_movers(daily: DataFrame, securities: DataFrame, most: int = 5) -> DataFrame:
    """Each exchange's ``most`` largest gains and losses of every day.

    Equal changes rank by symbol; unchanged and unlisted symbols are left out.
    """
    moved = daily_changes(daily).where("change <> 0").join(securities.select("symbol", "exchange"), "symbol")
    side = F.when(F.col("change") > 0, "gain").otherwise("loss")
    order = Window.partitionBy("exchange", "day", "side").orderBy(F.abs("change").desc(), "symbol")
    ranked = moved.withColumn("side", side).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= most).select("exchange", "day", "side", "rank", "symbol", "close", "change")


def watchlist_index(daily: DataFrame, entries: DataFrame, base: float = 100.0) -> DataFrame:
    """Every watchlist as an equally weighted index that starts at ``base``.

    A day's members are the symbols watched at its start (UTC) that have a change that day.
    """
    watched = entries.select("list_name", normalize_symbol("symbol").alias("symbol"), "added_at", "removed_at")
    start = F.col("day").cast("timestamp")
    active = (F.col("added_at") <= start) & (F.col("removed_at").isNull() | (F.col("removed_at") > start))
    members = (
        daily_changes(daily).join(watched, "symbol").where(active).select("list_name", "day", "symbol", "change").distinct()
    )
    days = members.groupBy("list_name", "day").agg(
        F.count("*").alias("members"), F.avg("change").alias("day_return")
    )
    so_far = Window.partitionBy("list_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("level", F.lit(base) * F.product(1 + F.col("day_return")).over(so_far))
