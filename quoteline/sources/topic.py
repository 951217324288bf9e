"""The tick topic: bounded and streaming reads, and publishing.

On a cluster the topic is Kafka. The same record layout can also be kept as
Parquet (a retained copy of the topic, or an offline export); every reader
and writer here takes the format as an argument and returns or accepts
DataFrames in the Kafka record schema, so the jobs are the same for both.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteline.schemas import TICK_TOPIC, TOPIC_RECORD

#: Kafka reader options of the bounded topic scan: subscribe by name, start at
#: the earliest retained offset, end at the latest, and skip lost offsets.
KAFKA_SCAN_OPTIONS = {
    "startingOffsets": "earliest",
    "endingOffsets": "latest",
    "failOnDataLoss": "false",
}

#: Kafka writer options of the publisher: wait for all in-sync replicas and
#: retry a failed send up to 5 times, waiting up to 10 s for each.
KAFKA_PUBLISH_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.delivery.timeout.ms": "60000",
    "kafka.request.timeout.ms": "10000",
}


def scan_options(topic: str = TICK_TOPIC, servers: str | None = None, **extra) -> dict:
    """Kafka options for a bounded read of every retained record of ``topic``."""
    options = {"subscribe": topic, **KAFKA_SCAN_OPTIONS}
    if servers:
        options["kafka.bootstrap.servers"] = servers
    options.update(extra)
    return options


def starting_offsets(partitions: Mapping[str, int], ends: Iterable[tuple[str, int, int]]) -> str:
    """Kafka's ``startingOffsets`` for reading on after committed ends (topic, partition, offset).

    ``partitions`` gives each topic's number of partitions, as Kafka wants all of them named; those
    without a committed end start at their earliest record.
    """
    starts = {topic: {str(p): -2 for p in range(count)} for topic, count in partitions.items()}
    for topic, partition, offset in ends:
        starts[topic][str(partition)] = offset
    return json.dumps(starts)


def scan_topic(
    spark: SparkSession,
    location: str | None = None,
    topic: str | None = TICK_TOPIC,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Bounded read of every retained record of the topic.

    Each call reads the whole retained topic again and keeps no position.
    With ``fmt="kafka"`` the read subscribes to ``topic`` from the earliest
    offset (or from ``startingOffsets`` in ``options``, see :func:`starting_offsets`) and tolerates lost offsets; ``min_partitions`` splits large
    Kafka partitions into more Spark tasks, so that parsing uses every core.
    With a file format ``location`` holds the records in the Kafka record
    schema and ``topic`` selects them; ``None`` reads every topic there.
    """
    if fmt == "kafka":
        extra = dict(options or {})
        if min_partitions:
            extra["minPartitions"] = str(int(min_partitions))
        opts = scan_options(topic, **extra)
        return spark.read.format("kafka").options(**opts).load()
    reader = spark.read.format(fmt).schema(TOPIC_RECORD)
    if options:
        reader = reader.options(**options)
    records = reader.load(location)
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


def stream_topic(
    spark: SparkSession,
    location: str | None = None,
    topic: str = TICK_TOPIC,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Streaming read of the topic from its earliest offset."""
    if fmt == "kafka":
        opts = {"subscribe": topic, "startingOffsets": "earliest", "failOnDataLoss": "false"}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(TOPIC_RECORD)
    if options:
        reader = reader.options(**options)
    return reader.load(location).where(F.col("topic") == F.lit(topic))


def publish(
    messages: DataFrame,
    location: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write messages (key, value, topic) to the topic.

    With Kafka each record is sent with ``acks=all`` and up to 5 retries.
    With a file format the records are appended to ``location`` in the
    topic's full record layout, so the folder reads like the topic: one
    partition (0), offsets that continue after the folder's greatest offset
    and increase in write order (with gaps, as retention leaves them), the
    write time as broker timestamp, and create-time timestamps (type 0).
    """
    if fmt == "kafka":
        cols = [c for c in ("key", "value", "topic", "partition") if c in messages.columns]
        opts = dict(KAFKA_PUBLISH_OPTIONS)
        opts.update(options or {})
        messages.select(*cols).write.format("kafka").options(**opts).save()
        return
    spark = messages.sparkSession
    from quoteline.sources.tables import TableRef, table_exists

    base = 0
    if table_exists(spark, TableRef(path=location)):
        existing = spark.read.format(fmt).schema(TOPIC_RECORD).load(location)
        top = existing.agg(F.max("offset").alias("m")).first()["m"]
        base = 0 if top is None else top + 1
    records = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.lit(0).alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    writer = records.write.format(fmt).mode("append")
    if options:
        writer = writer.options(**options)
    writer.save(location)
