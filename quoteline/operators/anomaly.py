"""Scoring ticks for unusual price and timing with a per-symbol robust model.

Training: for every symbol, the median and the median size of the non-zero
deviations from it (the spread) of three features over its whole tick history -- the tick-to-tick
log return, the delivery lag, and the log distance of the price from the
day's volume-weighted bar close. Medians come from mergeable quantile
sketches (``percentile_approx``), so training is one partial aggregate.

Scoring: each feature's robust z-score |x - median| / (1.4826 * spread); the
tick's score is the largest of them, and a tick is flagged when the score
exceeds the threshold (default 6). A price that is no finite number scores
infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.functions.prices import is_finite
from quoteline.functions.times import seconds_between
from quoteline.operators.sequence import tick_sequence

FEATURES = ("log_return", "lag_seconds", "bar_gap")
_MAD_TO_SIGMA = 1.4826
#: A symbol's spread counts up to this many times the median spread of all symbols.
MOST_SPREAD = 3.0


def tick_features(ticks: DataFrame, daily_vwap: DataFrame) -> DataFrame:
    """Valid, timed ticks with their log return, delivery lag and distance
    from the day's VWAP of bar closes (null where undefined)."""
    seq = tick_sequence(ticks)
    good = F.col("price").isNotNull() & is_finite("price") & (F.col("price") > 0)
    good_prev = F.col("prev_price").isNotNull() & is_finite("prev_price") & (F.col("prev_price") > 0)
    feats = seq.select(
        "partition",
        "offset",
        "symbol",
        "timestamp",
        "price",
        F.when(good & good_prev, F.log(F.col("price") / F.col("prev_price"))).alias("log_return"),
        seconds_between("timestamp", "broker_ts").alias("lag_seconds"),
        F.to_date("timestamp").alias("day"),
    )
    vw = daily_vwap.where(F.col("vwap").isNotNull() & (F.col("vwap") > 0)).select("symbol", "day", "vwap")
    joined = feats.join(vw, ["symbol", "day"], "left")
    gap = F.when(good, F.log(F.col("price") / F.col("vwap")))
    return joined.withColumn("bar_gap", gap).drop("vwap", "day")


def fit_model(features: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per symbol: median and spread of each feature (one row per symbol)."""
    medians = features.groupBy("symbol").agg(
        # Returns lie around 0, also for a symbol with few ticks.
        F.lit(0.0).alias("log_return_med"),
        *[F.percentile_approx(f, 0.5, accuracy).alias(f"{f}_med") for f in FEATURES if f != "log_return"],
    )
    centred = features.join(medians, "symbol").select(
        "symbol", *[F.abs(F.col(f) - F.col(f"{f}_med")).alias(f"{f}_dev") for f in FEATURES]
    )
    # Quotes repeat, so most deviations may be 0; the usual size of the others is the scale.
    spread = [F.percentile_approx(F.when(F.col(f"{f}_dev") > 0, F.col(f"{f}_dev")), 0.5, accuracy).alias(f"{f}_spread") for f in FEATURES]
    own = medians.join(centred.groupBy("symbol").agg(*spread), "symbol")
    # One row per symbol. A symbol with few ticks, or many bad ones, is held to what is usual for all.
    everyone = Window.partitionBy()
    usual = {f: F.percentile_approx(f"{f}_spread", 0.5, accuracy).over(everyone) for f in FEATURES}
    return own.withColumns({
        f"{f}_spread": F.least(F.coalesce(F.col(f"{f}_spread"), usual[f]), usual[f] * MOST_SPREAD) for f in FEATURES
    })


def score(features: DataFrame, model: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Robust z-scores per feature, the tick's score, and the anomaly flag."""
    scored = features.join(model, "symbol", "left")
    zs = []
    for f in FEATURES:
        scale = F.col(f"{f}_spread") * F.lit(_MAD_TO_SIGMA)
        zs.append(F.coalesce(F.when(scale > 0, F.abs(F.col(f) - F.col(f"{f}_med")) / scale), F.lit(0.0)).alias(f"{f}_z"))
    staged = scored.select("partition", "offset", "symbol", "timestamp", "price", *zs)
    unusable = F.col("price").isNull() | ~is_finite("price")
    price_score = F.when(unusable, F.lit(float("inf"))).otherwise(F.greatest("log_return_z", "bar_gap_z"))
    return (
        staged.withColumn("price_score", price_score)
        .withColumn("score", F.greatest("price_score", "lag_seconds_z"))
        .withColumn("anomalous", F.col("score") > F.lit(threshold))
    )
