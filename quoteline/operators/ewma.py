"""Exponentially weighted moving average of tick prices, safe under key skew.

The EWMA is a linear recurrence, ``e' = alpha * p + (1 - alpha) * e``. Over a
run of k finite prices it is the affine map ``e -> (1 - alpha)**k * e + B``.
So the ticks are range-partitioned on their full order (symbol, time,
partition, offset), which splits any hot symbol, burst or group of resends
into partitions of similar size, and cut into pieces: one symbol's rows
within one partition. Each piece is evaluated once from an unknown start
(giving k and B per row, plus the value C it takes when the symbol's
history starts inside the piece). A scan over the piece summaries of each
symbol -- at most one row per partition, not per tick -- then gives every
piece its incoming value, and a final narrow projection finishes each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.session import checkpoint_dir

#: Longest run of rows folded by one rescaled cumulative sum. The rescaling
#: factors grow like (1 - alpha) ** -CHUNK, so runs are kept short enough
#: for the sums to stay accurate to about 1e-13.
CHUNK = 32


def make_fold_pieces():
    """The EWMA piece kernel, built as a closure so that Spark ships it to
    tasks by value (tasks need only numpy, not this package)."""
    chunk = CHUNK

    def fold_pieces(sym, bkt, price, alpha: float, carry=None):
        """Evaluate the EWMA recurrence over rows sorted by (symbol, piece, order).

        A new (symbol, piece) restarts the recurrence. Returns, per row,
        the finite-price count ``k`` of its piece so far, the value ``b`` of the
        recurrence started from 0, the value ``c`` started from the piece's
        first finite price (NaN before it), and the carry to pass with the next
        rows of the same sorted stream. Within runs of at most chunk rows the
        recurrence is a rescaled cumulative sum, and only run boundaries are
        stepped through in order, so the Python work is per run, not per row.
        """
        import numpy as np

        decay = 1.0 - alpha
        carry_key, carry_b, carry_k, carry_first = carry if carry is not None else (None, 0.0, 0, np.nan)
        n = len(price)
        finite = np.isfinite(price)
        f = finite.astype("int64")
        rows = np.arange(n)

        new = np.ones(n, dtype=bool)
        new[1:] = (sym[1:] != sym[:-1]) | (bkt[1:] != bkt[:-1])
        continues = carry_key is not None and (sym[0], bkt[0]) == carry_key
        new[0] = not continues

        # Runs: split at piece starts and every chunk rows.
        starts = new | (rows % chunk == 0)
        run = np.cumsum(starts) - 1
        run_first = np.flatnonzero(starts)
        cf = np.cumsum(f)
        r = cf - (cf - f)[run_first][run]
        w = np.where(finite, alpha * np.where(finite, price, 0.0) * decay ** (-r.astype("float64")), 0.0)
        # Cumulative sums within each run, on a (runs x chunk) array so that
        # no run's rounding reaches another's.
        at = rows - run_first[run]
        grid = np.zeros((len(run_first), chunk))
        grid[run, at] = w
        b = decay ** r * np.cumsum(grid, axis=1)[run, at]
        # Runs that continue a piece take the piece's value before them.
        run_end = np.append(run_first[1:], n)
        for first, end in zip(run_first, run_end):
            if new[first]:
                continue
            incoming = b[first - 1] if first > 0 else carry_b
            b[first:end] += decay ** r[first:end] * incoming

        # Finite count and first finite price of each piece.
        piece = np.cumsum(new) - 1 if new[0] else np.cumsum(new)
        piece_first = np.flatnonzero(new) if new[0] else np.append(0, np.flatnonzero(new))
        k = cf - (cf - f)[piece_first][piece]
        finite_at = np.flatnonzero(finite)
        pos = np.searchsorted(finite_at, piece_first)
        piece_end = np.append(piece_first[1:], n)
        has = pos < len(finite_at)
        first_idx = np.where(has, finite_at[np.minimum(pos, max(len(finite_at) - 1, 0))] if len(finite_at) else n, n)
        first_price = np.where(has & (first_idx < piece_end), price[np.minimum(first_idx, n - 1)], np.nan)
        if not new[0]:
            k[piece == 0] += carry_k
            if carry_k > 0:
                first_price[0] = carry_first
        p_first = first_price[piece]
        c = np.where(k > 0, b + decay ** k * p_first, np.nan)

        carry_key = (sym[-1], bkt[-1])
        carry_b, carry_k, carry_first = float(b[-1]), int(k[-1]), float(p_first[-1])
        return k, b, c, (carry_key, carry_b, carry_k, carry_first)

    return fold_pieces


def _piece_schema():
    return (
        "partition int, offset long, symbol string, timestamp long, price double, "
        "_bucket int, _k long, _b double, _c double, _nan boolean"
    )


def ewma(ticks: DataFrame, alpha: float = 0.1, partitions: int | None = None) -> DataFrame:
    """EWMA of each symbol's finite prices in (timestamp, partition, offset) order.

    Rows before a symbol's first finite price get null; a non-finite price
    carries the previous value.
    """
    decay = 1.0 - alpha
    spark = ticks.sparkSession
    checkpoint_dir(spark)
    # Written once: the range sampler and the exchange both read it, so the
    # JSON parse behind the ticks runs once.
    timed = (
        ticks.where(F.col("timestamp").isNotNull())
        # As microseconds: pandas holds no dates far from today.
        .select("partition", "offset", "symbol", F.unix_micros("timestamp").alias("timestamp"), "price")
        .checkpoint(eager=True)
    )

    fold_pieces = make_fold_pieces()

    def evaluate_pieces(batches):
        # Rows of one range partition arrive sorted by symbol and tick order.
        carry = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            k, b, c, carry = fold_pieces(
                pdf["symbol"].to_numpy(dtype=object), pdf["_bucket"].to_numpy(), pdf["price"].to_numpy(dtype="float64"),
                alpha, carry,
            )
            out = pdf[["partition", "offset", "symbol", "timestamp", "price", "_bucket"]].copy()
            out["_k"] = k
            out["_b"] = b
            out["_c"] = c
            # Arrow turns a pandas NaN into null on the way back; the flag
            # restores NaN prices.
            out["_nan"] = out["price"].isna()
            yield out

    checkpoint_dir(ticks.sparkSession)
    # Range partitions on the full tick order split any hot symbol, burst
    # or resend group; a piece is one symbol's rows within one partition.
    pieces = (
        (
            timed.repartitionByRange(partitions, "symbol", "timestamp", "partition", "offset")
            if partitions
            else timed.repartitionByRange("symbol", "timestamp", "partition", "offset")
        )
        .sortWithinPartitions("symbol", "timestamp", "partition", "offset")
        .withColumn("_bucket", F.spark_partition_id())
        .mapInPandas(evaluate_pieces, _piece_schema())
        # Written once to the checkpoint folder: the summaries and the final
        # projection both read it without evaluating the pieces again.
        .checkpoint(eager=True)
    )
    pieces = pieces.withColumn("_c", F.when(F.col("_k") > 0, F.col("_c"))).withColumn(
        "price", F.when(F.col("_nan"), F.lit(float("nan"))).otherwise(F.col("price"))
    )

    order = F.struct("timestamp", "partition", "offset")
    summaries = pieces.groupBy("symbol", "_bucket").agg(
        F.max_by(F.struct("_k", "_b", "_c"), order).alias("_s")
    ).select("symbol", "_bucket", "_s._k", "_s._b", "_s._c")

    def scan_buckets(batches):
        # Piece summaries arrive sorted by symbol and partition.
        import numpy as np

        symbol, state = None, None
        for pdf in batches:
            incoming = np.full(len(pdf), np.nan)
            rows = zip(pdf["symbol"], pdf["_k"], pdf["_b"], pdf["_c"])
            for i, (sym, k, b, c) in enumerate(rows):
                if sym != symbol:
                    symbol, state = sym, None
                if state is not None:
                    incoming[i] = state
                    state = decay ** int(k) * state + b
                elif k > 0:
                    state = c
            out = pdf[["symbol", "_bucket"]].copy()
            out["_in"] = incoming
            yield out

    starts = (
        summaries.repartition("symbol")
        .sortWithinPartitions("symbol", "_bucket")
        .mapInPandas(scan_buckets, "symbol string, _bucket int, _in double")
        .withColumn("_in", F.when(~F.isnan("_in"), F.col("_in")))
    )

    joined = pieces.join(starts, ["symbol", "_bucket"], "inner")
    value = F.when(
        F.col("_in").isNull(), F.col("_c")
    ).otherwise(F.pow(F.lit(decay), F.col("_k")) * F.col("_in") + F.col("_b"))
    return joined.select(
        "partition", "offset", "symbol", F.timestamp_micros("timestamp").alias("timestamp"), "price", value.alias("ewma")
    )
