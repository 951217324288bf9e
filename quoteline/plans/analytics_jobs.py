"""Analytic jobs: moving averages, return correlation and clusters, anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.operators import anomaly, bars, daily, ewma, ingest, returns
from quoteline.plans.common import LOAD_TIME, table, topic_records
from quoteline.session import checkpoint_dir


def _daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = bars.latest_bar_versions(table(spark, tables_dir, "price_bars"))
    return returns.daily_returns(bars.daily_ohlc(current))


def ewma_price(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each symbol's tick prices."""
    ticks = ingest.clean_ticks(topic_records(spark, tables_dir), now=LOAD_TIME, keep=("partition", "offset"))
    return ewma.ewma(ticks, alpha)


def daily_return_correlation(spark: SparkSession, tables_dir: str, min_days: int = 5) -> DataFrame:
    """Pearson correlation of daily returns for every pair of symbols."""
    return returns.pairwise_correlation(_daily_returns(spark, tables_dir), min_days)


def return_clusters(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Symbols grouped by similar daily return behaviour (k-means)."""
    return returns.return_clusters(_daily_returns(spark, tables_dir), k)


def tick_anomaly_scores(spark: SparkSession, tables_dir: str, threshold: float = 6.0) -> DataFrame:
    """Every valid tick scored for unusual price and timing against its symbol's history."""
    ticks = ingest.clean_ticks(
        topic_records(spark, tables_dir), now=LOAD_TIME, keep=("partition", "offset", "broker_ts")
    )
    vwap = bars.vwap(bars.latest_bar_versions(table(spark, tables_dir, "price_bars")))
    checkpoint_dir(spark)
    # The features feed two model aggregates and the scoring; they are
    # written once to the checkpoint folder instead of being derived thrice.
    feats = anomaly.tick_features(ticks, vwap).checkpoint(eager=True)
    return anomaly.score(feats, anomaly.fit_model(feats), threshold)


def forecast_daily_range(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2026, 3, 16)) -> DataFrame:
    """How far each symbol's price ranged on every day from ``start`` on, and the forecast from the days before."""
    current = bars.latest_bar_versions(table(spark, tables_dir, "price_bars"))
    return daily.forecast_ranges(bars.daily_ohlc(current)).where(F.col("day") >= F.lit(start))
