"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (a, b): rows (node, component).

    A component is named by its smallest node. Every round, each node points its
    larger neighbours, then its smaller ones, to the smallest node it sees, which
    halves the longest chain; the rounds end when no link changes. Nodes are joined
    to their minima, so no task holds the neighbours of a node with many links. Each
    round is written to the checkpoint folder.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.unionAll(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        near = wide.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = near.unionAll(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
