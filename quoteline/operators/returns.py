"""Daily returns of the bar log, their pairwise correlation and clusters.

The daily table has one row per symbol and trading day, so its size is set
by the instrument universe and the calendar, not by the tick volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import is_finite
from quoteline.session import checkpoint_dir


def daily_returns(daily: DataFrame) -> DataFrame:
    """ln(close / previous day's close) per symbol, when both closes are
    finite and above zero. One row per symbol-day with a return."""
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("close").over(w)
    ok = F.col("close").isNotNull() & is_finite("close") & (F.col("close") > 0)
    staged = daily.select("symbol", "day", "close", prev.alias("_prev"))
    ok_prev = F.col("_prev").isNotNull() & is_finite("_prev") & (F.col("_prev") > 0)
    return staged.where(ok & ok_prev).select("symbol", "day", F.log(F.col("close") / F.col("_prev")).alias("ret"))


def symbol_index(returns: DataFrame) -> DataFrame:
    """Dense 0-based index of the symbols in code-point order.

    One row per instrument; numbering needs the whole (small) universe in
    one sorted pass.
    """
    symbols = returns.select("symbol").distinct()
    return symbols.select("symbol", (F.row_number().over(Window.orderBy("symbol")) - 1).alias("idx"))


def pairwise_correlation(returns: DataFrame, min_days: int = 5, block: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every symbol pair a < b with
    at least ``min_days`` common days.

    The symbol x symbol statistics are a Gram product of the (day x symbol)
    return matrix, computed in blocks of ``block`` symbols: each return is
    copied once to every block pair that involves its block, and one task
    per block pair turns its (days x block) matrices into six block x block
    sums (count, sums, sums of squares, cross products) with matrix
    products. A task holds at most days x 2 blocks of returns, bounded by
    the calendar and the block size, not by the data volume. No join of
    symbols against symbols.
    """
    # The daily returns feed the symbol index, its count and the Gram sums;
    # they are small (symbols x days) and written once to the checkpoint folder.
    checkpoint_dir(returns.sparkSession)
    returns = returns.checkpoint(eager=True)
    index = symbol_index(returns).checkpoint(eager=True)
    n_symbols = index.count()
    if n_symbols < 2:
        return returns.sparkSession.createDataFrame(
            [], "symbol_a string, symbol_b string, days bigint, corr double"
        )
    n_blocks = (n_symbols + block - 1) // block
    indexed = returns.join(index, "symbol", "inner").withColumn("_blk", F.floor(F.col("idx") / block))
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    copies = indexed.select("day", "idx", "ret", "_blk", other.alias("_other")).select(
        "day",
        "idx",
        "ret",
        F.least("_blk", "_other").alias("bi"),
        F.greatest("_blk", "_other").alias("bj"),
    )

    def fold(pdf):
        # One block pair: rows are (day, idx, ret) of the two blocks. The
        # day x block matrices of returns (0 where missing) and presence
        # masks give all six pair statistics as matrix products.
        import numpy as np
        import pandas as pd

        bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
        days, row = np.unique(pdf["day"].to_numpy(), return_inverse=True)
        idx = pdf["idx"].to_numpy(dtype="int64")
        ret = pdf["ret"].to_numpy(dtype="float64")

        def matrices(block_id):
            sel = idx // block == block_id
            x = np.zeros((len(days), block))
            m = np.zeros((len(days), block))
            x[row[sel], idx[sel] - block_id * block] = ret[sel]
            m[row[sel], idx[sel] - block_id * block] = 1.0
            return x, m

        xa, ma = matrices(bi)
        xb, mb = (xa, ma) if bi == bj else matrices(bj)
        n = ma.T @ mb
        sx = xa.T @ mb
        sy = ma.T @ xb
        sxx = (xa * xa).T @ mb
        syy = ma.T @ (xb * xb)
        sxy = xa.T @ xb
        ii, jj = np.nonzero(n >= min_days)
        if bi == bj:
            keep = ii < jj
            ii, jj = ii[keep], jj[keep]
        nn = n[ii, jj]
        mx, my = sx[ii, jj] / nn, sy[ii, jj] / nn
        vx = sxx[ii, jj] / nn - mx * mx
        vy = syy[ii, jj] / nn - my * my
        cov = sxy[ii, jj] / nn - mx * my
        flat = (vx <= 1e-12 * np.maximum(sxx[ii, jj] / nn, 1e-300)) | (vy <= 1e-12 * np.maximum(syy[ii, jj] / nn, 1e-300))
        with np.errstate(invalid="ignore", divide="ignore"):
            corr = np.where(flat, np.nan, np.clip(cov / np.sqrt(np.abs(vx * vy)), -1.0, 1.0))
        return pd.DataFrame(
            {
                "idx_a": (ii + bi * block).astype("int64"),
                "idx_b": (jj + bj * block).astype("int64"),
                "days": nn.astype("int64"),
                "corr": corr,
                "_flat": np.isnan(corr),
            }
        )

    pairs = (
        copies.groupBy("bi", "bj")
        .applyInPandas(fold, "idx_a long, idx_b long, days long, corr double, _flat boolean")
        .withColumn("corr", F.when(~F.col("_flat"), F.col("corr")))
        .drop("_flat")
    )
    names = index
    a = names.select(F.col("idx").alias("idx_a"), F.col("symbol").alias("symbol_a"))
    b = names.select(F.col("idx").alias("idx_b"), F.col("symbol").alias("symbol_b"))
    return pairs.join(a, "idx_a").join(b, "idx_b").select("symbol_a", "symbol_b", "days", "corr")


def return_clusters(returns: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """Cluster symbols by their standardized daily returns with k-means.

    Each symbol's feature vector has one entry per day of the table (its
    z-scored return, 0 on days without one). Spark ML's KMeans runs the
    reassignment iterations as distributed jobs. Returns symbol, cluster,
    the number of days with a return and the distance to the centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    checkpoint_dir(returns.sparkSession)
    returns = returns.checkpoint(eager=True)
    days = returns.select("day").distinct()
    n_days = days.count()
    day_index = days.select("day", (F.row_number().over(Window.orderBy("day")) - 1).alias("d"))
    stats = Window.partitionBy("symbol")
    spread = F.stddev_pop("ret").over(stats)
    # A symbol whose returns never vary has no shape to cluster by: all zeros.
    z = F.when(spread > 0, (F.col("ret") - F.avg("ret").over(stats)) / spread).otherwise(F.lit(0.0))
    scored = returns.join(day_index, "day").select("symbol", "d", F.coalesce(z, F.lit(0.0)).alias("z"))
    per_symbol = scored.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("d", "z"))).alias("_m"), F.count(F.lit(1)).alias("days")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(max(n_days - 1, 0))), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    # KMeans passes over its input once per iteration; the feature vectors
    # (one per symbol) are written once so no pass recomputes the returns.
    features = per_symbol.select("symbol", "days", array_to_vector(dense).alias("features")).checkpoint(eager=True)
    n_symbols = features.count()
    if n_symbols == 0:
        return returns.sparkSession.createDataFrame([], "symbol string, cluster int, days bigint, distance double")
    model = KMeans(k=min(k, n_symbols), seed=seed, maxIter=max_iter, featuresCol="features").fit(features)
    assigned = model.transform(features)
    centers = returns.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "prediction int, centre array<double>"
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), "centre", lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    # One row per cluster: at most k rows.
    return assigned.join(F.broadcast(centers), "prediction").select(
        "symbol", F.col("prediction").alias("cluster"), F.col("days").cast("bigint"), dist.alias("distance")
    )
