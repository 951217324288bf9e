"""Rendezvous hashing of records onto weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteline.sources.folder import read_table


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to len(weights) - 1) that ``key`` belongs to.

    Every shard draws a number for the key, in proportion to its weight, and the
    highest draw wins. A draw depends on the key and that shard alone, so an added
    shard takes keys from the others and moves none between them. A shard of
    weight zero takes nothing. Null keys all belong to one shard.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above zero")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
            uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(2.0**53)
            draws.append(F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], pieces: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as column ``slot``.

    A shard is numbered in ``pieces`` hashed pieces, each starting where the ones
    before it end, so no task sorts a whole shard. Slots follow the rows' content
    (``order``), and only rows equal in all of it may swap slots between runs.
    """
    cut = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    before = Window.partitionBy(shard).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(shard, "_piece").count().select(
        shard, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(shard, "_piece").orderBy(*order)
    # One row per shard and piece, however many records there are.
    return (
        cut.withColumn("_nth", F.row_number().over(within))
        .join(F.broadcast(starts), [shard, "_piece"])
        .withColumn("slot", F.col("_start") + F.col("_nth") - 1)
        .drop("_piece", "_nth", "_start")
    )


def shard_records(docs: DataFrame, weights: Sequence[float], grown_weight: float | None = None) -> DataFrame:
    """Give every record of ``docs`` (doc_id, text) its shard and its slot there.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the record's header),
    text_crc32, shard, slot and grown_shard: the shard once another one of
    ``grown_weight`` (by default the last shard's weight) is added. A null text
    counts as an empty one.
    """
    grown = [*weights, weights[-1] if grown_weight is None else grown_weight]
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), grown).alias("grown_shard"),
    )
    return with_slots(rows, "shard", ["doc_id", "text_crc32", "size"])


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents on equally weighted shards, placed by doc_id and shard count alone."""
    placed = shard_records(read_table(spark, tables_dir, "documents"), [1.0] * shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
