"""Schemas of the tick message, the topic record and the landed table."""

from pyspark.sql import types as T

#: The four fields of a tick message, as the ingest parses them. The price is
#: parsed as a 32-bit float, as the producer's consumers always have.
TICK_MESSAGE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("market_timestamp", T.StringType()),
    ]
)

#: The same message with the price parsed as a 64-bit double, for producers
#: whose prices need more precision than a 32-bit float holds.
TICK_MESSAGE_DOUBLE = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("market_timestamp", T.StringType()),
    ]
)

#: The record layout of the tick topic (the Kafka source schema).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: The landed tick table. symbol, price and timestamp are required.
LANDED_TICK = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("market_timestamp", T.StringType()),
        T.StructField("processing_time", T.TimestampType()),
    ]
)

LANDED_COLUMNS = [f.name for f in LANDED_TICK.fields]
REQUIRED_COLUMNS = ("symbol", "price", "timestamp")
MESSAGE_COLUMNS = ("symbol", "price", "timestamp", "market_timestamp")

#: A commit of the offset-tracking ingest: the run read [start_offset, end_offset).
OFFSET_COMMIT = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

#: The default topic of tick messages.
TICK_TOPIC = "quotes.equity.ticks"
