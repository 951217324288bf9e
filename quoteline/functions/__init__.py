"""Column -> Column helpers. All are built-in Spark expressions (no UDFs)."""

from quoteline.functions.messages import decode_value, encode_tick, parse_message
from quoteline.functions.prices import (
    is_finite,
    is_positive_price,
    repair_float32_noise,
    round_cents,
    widen_float32,
)
from quoteline.functions.symbols import normalize_symbol
from quoteline.functions.times import (
    format_market_time,
    format_poll_time,
    local_to_utc,
    parse_event_time,
    seconds_between,
    ts_literal,
)

__all__ = [
    "decode_value",
    "encode_tick",
    "parse_message",
    "is_finite",
    "is_positive_price",
    "repair_float32_noise",
    "round_cents",
    "widen_float32",
    "normalize_symbol",
    "format_market_time",
    "format_poll_time",
    "local_to_utc",
    "parse_event_time",
    "seconds_between",
    "ts_literal",
]
