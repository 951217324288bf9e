"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(key: Column, seed: int = 0) -> Column:
    """A number from 0 to 1 that depends on ``key`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11)) / F.lit(2.0**53)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """The columns doc_id, text and ``label`` of about ``rows`` labelled documents, or of all if there are fewer.

    Documents are picked by a hash of their id. Labels without an id or a value are
    left out. The labels sent to every task are at most about ``rows``.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).select("doc_id", label)
    total = known.count()
    picked = known.where(hash_share(F.col("doc_id")) < rows / total) if total > rows else known
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
