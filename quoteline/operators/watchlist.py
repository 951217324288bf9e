"""Watchlists: resolving hand-typed entries and restricting data to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import ts_literal


def active_entries(entries: DataFrame, at, list_name: str | None = None) -> DataFrame:
    """Entries active at ``at`` (added at or before, not removed by then),
    with the symbol trimmed and upper-cased."""
    t = ts_literal(at)
    active = entries.where(
        (F.col("added_at") <= t) & (F.col("removed_at").isNull() | (F.col("removed_at") > t))
    )
    if list_name is not None:
        active = active.where(F.col("list_name") == F.lit(list_name))
    return active.withColumn("symbol", normalize_symbol("symbol"))


def active_watchlist(entries: DataFrame, securities: DataFrame, at) -> DataFrame:
    """One row per list and clean symbol watched at ``at``: first added_at and
    whether the symbol is listed."""
    lists = active_entries(entries, at).groupBy("list_name", "symbol").agg(F.min("added_at").alias("added_at"))
    listed = securities.select("symbol").distinct().withColumn("listed", F.lit(True))
    return lists.join(listed, "symbol", "left").select(
        "list_name", "symbol", "added_at", F.coalesce("listed", F.lit(False)).alias("listed")
    )


def watched_symbols(entries: DataFrame, at, list_name: str) -> DataFrame:
    """The distinct clean symbols of one list at ``at``."""
    return active_entries(entries, at, list_name).select("symbol").distinct()


def watchlist_filter(rows: DataFrame, entries: DataFrame, at, list_name: str) -> DataFrame:
    """Rows whose symbol equals a watched symbol exactly, repeats kept.

    The rows' own symbols are not normalized. The watchlist is joined as a
    broadcast semi join, so each row is kept at most once.
    """
    watched = watched_symbols(entries, at, list_name)
    return rows.join(watched, "symbol", "left_semi")
