"""Continuous price alerts for the owners of watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.functions.prices import is_finite
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import order_key
from quoteline.operators import ingest
from quoteline.session import checkpoint_dir
from quoteline.sources import snapshots, versions
from quoteline.streaming.runner import start
from quoteline.streaming.state import merge_days

_KEY = ["list_name", "symbol", "day"]
_FIRST = ["alert_ts", "price", "prev_close", "partition", "offset"]
ALERT = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("alert_ts", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("prev_close", T.DoubleType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def previous_closes(closes: DataFrame) -> DataFrame:
    """For each day after one in ``closes`` (symbol, day, close), up to the next one there, that earlier close.

    Rows (symbol, day, prev_close), and for each symbol one with a null day that holds for all days after the last one.
    """
    following = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    spans = closes.select("symbol", "day", F.col("close").alias("prev_close"), following.alias("_next"))
    days = F.when(F.col("_next").isNull(), F.array(F.lit(None).cast("date"))).otherwise(F.sequence(F.date_add("day", 1), F.col("_next")))
    return spans.select("symbol", "prev_close", F.col("day").alias("after"), F.explode(days).alias("day"))


def watched_moves(ticks: DataFrame, closes: DataFrame, entries: DataFrame, securities: DataFrame, threshold: float) -> DataFrame:
    """Every tick that lies more than ``threshold`` from its symbol's previous close, once for each entry that watches it then.

    ``closes`` is what :func:`previous_closes` gives. A day is that of the symbol's exchange.
    """
    timed = ticks.where(F.col("timestamp").isNotNull() & is_finite("price")).join(securities.select("symbol", "exchange_zone"), "symbol")
    local = F.convert_timezone(F.lit("UTC"), F.col("exchange_zone"), F.col("timestamp").cast("timestamp_ntz"))
    dated = timed.withColumn("day", F.to_date(local))
    between = closes.where("day is not null").select("symbol", "day", "prev_close")
    last = closes.where("day is null").select("symbol", F.col("after").alias("_after"), F.col("prev_close").alias("_last"))
    priced = dated.join(between, ["symbol", "day"], "left").join(last, "symbol", "left")
    prev_close = F.when(F.col("day") > F.col("_after"), F.col("_last")).otherwise(F.col("prev_close"))
    priced = priced.withColumn("prev_close", prev_close).where(is_finite("prev_close") & (F.col("prev_close") > 0))
    moved = priced.where(F.abs(F.col("price") / F.col("prev_close") - 1) > threshold)
    watch = entries.select("list_name", normalize_symbol("symbol").alias("symbol"), "added_at", "removed_at")
    seen = (F.col("added_at") <= F.col("timestamp")) & (F.col("removed_at").isNull() | (F.col("removed_at") > F.col("timestamp")))
    return moved.join(watch, "symbol").where(seen).select(*_KEY, F.col("timestamp").alias("alert_ts"), *_FIRST[1:])


def first_alerts(moves: DataFrame) -> DataFrame:
    """The first of ``moves`` for each list, symbol and day, by event time, then partition and offset."""
    place = order_key("alert_ts", ("partition", 5), ("offset", 15))
    return moves.groupBy(*_KEY).agg(*[F.min_by(c, place).alias(c) for c in _FIRST])


def price_alerts_stream(
    records: DataFrame, closes: DataFrame, entries: DataFrame, securities: DataFrame,
    root: str, checkpoint: str, trigger: str | None = None, threshold: float = 0.05,
):
    """Alert each watchlist once a day for a watched symbol that trades more than ``threshold`` from its previous close.

    ``closes`` (symbol, day, close), ``entries`` and ``securities`` are read when the stream starts. After each trigger, the
    alerts that are new go to the folder of that trigger under ``root/sent``, and a repeated trigger sends none again. If an
    earlier tick arrives later, the kept alert is corrected (see :func:`read_alerts`) but not sent once more, so
    the order of arrival does not change the final result. Only the days of a trigger's alerts are written.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    known = previous_closes(closes).checkpoint()
    ticks = ingest.clean_ticks(records, keep=("partition", "offset"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        def combine(before: DataFrame, found: DataFrame) -> DataFrame:
            return first_alerts(before.unionByName(found))

        merge_days(first_alerts(watched_moves(batch, known, entries, securities, threshold)), batch_id, root, ALERT, F.col("day"), combine)
        before = versions.current_version(spark, root, at_most=batch_id)
        after, known_before = (versions.read_version(spark, root, ALERT, version) for version in (batch_id + 1, before))
        snapshots.write_once(after.join(known_before, _KEY, "left_anti"), f"{root}/sent/batch_id={batch_id}")

    writer = ticks.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One row for each list, symbol and day with an alert."""
    return versions.read_version(spark, root, ALERT).drop("partition", "offset")


def sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they were sent after each trigger."""
    return snapshots.read_units(spark, f"{root}/sent", ALERT).drop("partition", "offset")
