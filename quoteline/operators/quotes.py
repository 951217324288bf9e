"""Current-quote merging: one row per symbol, newest tick wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which row of a symbol is newer: event time, then processing time (null
#: least), then price (NaN greatest), then market_timestamp (null least).
QUOTE_ORDER = ("timestamp", "processing_time", "price", "market_timestamp")
#: The same without processing time, for streams where it is only the batch time.
STREAM_QUOTE_ORDER = ("timestamp", "price", "market_timestamp")


def newest_per_symbol(rows: DataFrame, order=QUOTE_ORDER) -> DataFrame:
    """The newest row per symbol by ``order`` (struct ordering: null least, NaN greatest).

    ``max_by`` over the struct is a partial aggregate, so a hot symbol is
    reduced in every task before the shuffle.
    """
    cols = [c for c in rows.columns if c != "symbol"]
    key = F.struct(*[F.col(c) for c in order if c in rows.columns])
    best = rows.groupBy("symbol").agg(F.max_by(F.struct(*cols), key).alias("_q"))
    return best.select("symbol", *[F.col(f"_q.{c}").alias(c) for c in cols])


def merge_quotes(current: DataFrame, updates: DataFrame, order=QUOTE_ORDER) -> DataFrame:
    """Merge ``updates`` over ``current``: a symbol's row is replaced only by a
    strictly newer one, new symbols are inserted, nothing is deleted.

    Rows without an event time never enter. Merging the same rows again, or
    in another order, gives the same table.
    """
    cols = current.columns
    incoming = updates.where(F.col("timestamp").isNotNull()).select(*cols)
    return newest_per_symbol(current.unionByName(incoming), order).select(*cols)
