"""Continuous ingest of the tick topic: landing, dead letters and resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.functions.messages import decode_value
from quoteline.operators import ingest
from quoteline.schemas import LANDED_COLUMNS
from quoteline.sources import snapshots
from quoteline.streaming.runner import start


#: Layout of a dead letter: the record's coordinates, first reason and text.
DEAD_LETTER = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)


def _required(df: DataFrame) -> DataFrame:
    return df.where(F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("timestamp").isNotNull())


def ingest_stream(records: DataFrame, sink_path: str, checkpoint: str, trigger: str | None = None, fmt: str = "parquet"):
    """Clean every record, drop rows missing a required column and append each
    micro-batch to the landed table. processing_time is the micro-batch's
    start time. Late records are landed like any other."""
    rows = _required(ingest.clean_ticks(records)).select(*LANDED_COLUMNS)
    writer = (
        rows.writeStream.format(fmt)
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)


def quarantine_stream(
    records: DataFrame, landed_root: str, dead_letter_root: str, checkpoint: str, trigger: str | None = None
):
    """Land the good records of each micro-batch and route the rest to dead letters.

    Each batch is parsed once and held (persisted) while its two outputs
    are written: landed rows to ``landed_root/batch_id=n`` and dead letters
    (partition, offset, first reason, value text) to
    ``dead_letter_root/batch_id=n``, each as a write-once unit (see
    :mod:`quoteline.sources.snapshots`). A replayed batch finds its units
    complete and writes nothing, so every record is written once however
    often the query restarts. Read the outputs with
    ``snapshots.read_units``.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_records(batch, keep=("partition", "offset"), fields=True).withColumn(
            "processing_time", F.current_timestamp()
        )
        classified.persist()
        try:
            good = classified.where(F.col("reason") == "ok").select(*LANDED_COLUMNS)
            snapshots.write_once(good, f"{landed_root}/batch_id={batch_id}")
            bad = classified.where(F.col("reason") != "ok").select(*DEAD_LETTER.names)
            snapshots.write_once(bad, f"{dead_letter_root}/batch_id={batch_id}")
        finally:
            classified.unpersist()

    writer = records.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return start(writer, trigger)


def dedupe_stream(
    records: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: str | None = None,
    resend_within: str | None = None,
):
    """Pass on each distinct valid message once.

    Records are compared by the SHA-256 digest and length of their bytes.
    By default copies are removed however far apart they are, so the state
    keeps one digest per distinct message (use the RocksDB state store for
    large topics). With ``resend_within`` (such as ``"1 day"``), copies are
    only looked for within that broker-time distance, and the state is
    bounded by a watermark on the broker timestamp.
    """
    keyed = records.select(
        F.sha2("value", 256).alias("_digest"),
        F.length("value").alias("_len"),
        decode_value("value").alias("value_text"),
        "value",
        F.col("timestamp").alias("_broker_ts"),
    )
    parsed = ingest.clean_ticks(keyed, now=F.current_timestamp(), keep=("_digest", "_len", "value_text", "_broker_ts"))
    if resend_within:
        unique = parsed.withWatermark("_broker_ts", resend_within).dropDuplicatesWithinWatermark(["_digest", "_len"])
    else:
        unique = parsed.dropDuplicates(["_digest", "_len"])
    unique = unique.select("value_text", "symbol", "price", "timestamp", "market_timestamp")
    writer = (
        unique.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, trigger)
