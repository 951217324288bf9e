"""Health of the tick topic itself: partitions, offsets, resends and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteline.operators.ingest import classify_records


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, lost offsets, broker time range."""
    agg = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_broker_ts"),
        F.max("timestamp").alias("max_broker_ts"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("bigint").alias("null_values"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return agg.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        missing.cast("bigint").alias("missing_offsets"), "min_broker_ts", "max_broker_ts", "null_values",
    )


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Values sent more than once, compared byte for byte.

    Records are grouped by the SHA-256 digest and length of the value rather
    than by the value itself, so the shuffle moves 40 bytes per record
    whatever the message size; equal digests of equal length are taken as
    equal values.
    """
    keyed = records.where(F.col("value").isNotNull()).select(
        F.sha2("value", 256).alias("_digest"),
        F.length("value").alias("value_bytes"),
        F.struct("partition", "offset").alias("_pos"),
        "timestamp",
    )
    groups = keyed.groupBy("_digest", "value_bytes").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.min("_pos").alias("_first"),
        F.min("timestamp").alias("first_broker_ts"),
        F.max("timestamp").alias("last_broker_ts"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies", "first_broker_ts", "last_broker_ts", F.col("value_bytes").cast("int"),
    )


def hourly_throughput(records: DataFrame) -> DataFrame:
    """Records, bytes, null values and distinct keys per partition and broker hour."""
    return records.groupBy("topic", "partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("value").isNull(), 1)).cast("bigint").alias("null_values"),
        F.countDistinct("key").cast("bigint").alias("distinct_keys"),
    )


def message_quality(records: DataFrame) -> DataFrame:
    """Daily record counts per outcome ('ok' or the quarantine reason) and share."""
    classified = classify_records(records, keep=("timestamp",))
    daily = classified.groupBy(F.to_date("timestamp").alias("day"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("records")
    )
    day_total = F.sum("records").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("records") / day_total)
