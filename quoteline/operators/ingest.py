"""From topic records to clean ticks: decode, parse, validate and stamp.

The whole chain is narrow (no shuffle): each topic partition is decoded,
parsed once and filtered in one pass, so it scales with the number of
input splits and stays inside whole-stage code generation, except for the
JSON parser itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteline.functions.messages import decode_value, parse_once
from quoteline.functions.prices import is_positive_price, widen_float32
from quoteline.functions.times import parse_event_time, ts_literal

#: Reasons for which a record cannot be landed, in the order they are tested.
QUARANTINE_REASONS = ("null_value", "not_object", "missing_symbol", "bad_price", "bad_timestamp")


def parse_records(
    records: DataFrame, keep: Sequence[str] = ("partition", "offset"), price_precision: str = "float32"
) -> DataFrame:
    """Decode and parse every record into the four message fields, dropping nothing.

    ``price`` is the JSON number rounded to a 32-bit float and widened to a
    double of the same value; ``timestamp`` and ``market_timestamp`` stay text.
    """
    parsed = records.select(*keep, parse_once(decode_value("value"), price_precision=price_precision))
    return parsed.select(
        *keep,
        F.col("_m.symbol").alias("symbol"),
        widen_float32(F.col("_m.price")).alias("price"),
        F.col("_m.timestamp").alias("timestamp"),
        F.col("_m.market_timestamp").alias("market_timestamp"),
    )


def valid_ticks(parsed: DataFrame, finite_only: bool = False) -> DataFrame:
    """Keep rows with a non-null symbol and a price above zero.

    NaN and +Infinity count as above zero;
    ``finite_only=True`` drops them too.
    """
    cond = F.col("symbol").isNotNull() & is_positive_price("price")
    if finite_only:
        cond = cond & ~F.isnan("price") & (F.col("price") != F.lit(float("inf")))
    return parsed.where(cond)


def clean_ticks(
    records: DataFrame,
    now=None,
    keep: Sequence[str] = (),
    finite_only: bool = False,
    price_precision: str = "float32",
) -> DataFrame:
    """Topic records to typed, validated ticks stamped with the processing time.

    Decode -> parse -> validate -> type the event time -> stamp. The event
    time becomes null (and the row stays) when its text is not ISO-8601.
    ``processing_time`` is ``now`` when given, else the query's start time.
    ``keep`` carries record columns such as partition, offset and the broker
    timestamp (renamed ``broker_ts``) through to the output. Prices are
    parsed as 32-bit floats (widened exactly to doubles) unless
    ``price_precision="float64"``; ``finite_only`` also drops NaN and
    infinite prices.
    """
    record_cols = [F.col("timestamp").alias("broker_ts") if c == "broker_ts" else F.col(c) for c in keep]
    parsed = records.select(*record_cols, parse_once(decode_value("value"), price_precision=price_precision))
    ticks = parsed.select(
        *keep,
        F.col("_m.symbol").alias("symbol"),
        widen_float32(F.col("_m.price")).alias("price"),
        F.col("_m.timestamp").alias("_ts_text"),
        F.col("_m.market_timestamp").alias("market_timestamp"),
    )
    ticks = valid_ticks(ticks, finite_only=finite_only)
    stamp = F.current_timestamp() if now is None else ts_literal(now)
    return ticks.select(
        *keep,
        "symbol",
        "price",
        parse_event_time("_ts_text").alias("timestamp"),
        "market_timestamp",
        stamp.alias("processing_time"),
    )


def classify_records(
    records: DataFrame, keep: Sequence[str] = ("partition", "offset"), fields: bool = False
) -> DataFrame:
    """Give every record the first reason it cannot be landed, or 'ok'.

    Reasons, first that applies: null_value, not_object (not a complete JSON
    object), missing_symbol, bad_price (null or not above zero), then
    bad_timestamp (no event time). Also returns the value as UTF-8 text and,
    with ``fields=True``, the parsed tick fields from the same single parse.
    """
    text = decode_value("value")
    staged = records.select(
        *keep,
        F.col("value").isNull().alias("_null"),
        text.alias("value_text"),
    ).select(*keep, "_null", "value_text", parse_once("value_text"))
    # A complete JSON object parses as a map; anything else gives null. Only
    # rows whose typed parse has no field at all can be non-objects, so the
    # second parse runs for those rows alone.
    no_field = (
        F.col("_m.symbol").isNull()
        & F.col("_m.price").isNull()
        & F.col("_m.timestamp").isNull()
        & F.col("_m.market_timestamp").isNull()
    )
    staged = staged.withColumn(
        "_not_object", no_field & F.from_json("value_text", "map<string,string>").isNull()
    )
    price = widen_float32(F.col("_m.price"))
    event_time = parse_event_time(F.col("_m.timestamp"))
    reason = (
        F.when(F.col("_null"), F.lit("null_value"))
        .when(F.col("_not_object"), F.lit("not_object"))
        .when(F.col("_m.symbol").isNull(), F.lit("missing_symbol"))
        .when(~is_positive_price(price), F.lit("bad_price"))
        .when(event_time.isNull(), F.lit("bad_timestamp"))
        .otherwise(F.lit("ok"))
    )
    extra = []
    if fields:
        extra = [
            F.col("_m.symbol").alias("symbol"),
            price.alias("price"),
            event_time.alias("timestamp"),
            F.col("_m.market_timestamp").alias("market_timestamp"),
        ]
    return staged.select(*keep, reason.alias("reason"), "value_text", *extra)


def quarantine(records: DataFrame) -> DataFrame:
    """The records the ingest cannot land, with the first reason and the text."""
    return classify_records(records).where(F.col("reason") != "ok")
