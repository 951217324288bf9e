"""Tick message encoding and decoding."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteline.schemas import TICK_MESSAGE, TICK_MESSAGE_DOUBLE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(c="value") -> Column:
    """A message's bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


#: Messages in which the plain parser would keep an earlier price, or take a symbol that is neither text nor
#: number: an odd symbol, a repeated price, or letters of a key written as escapes. They are written anew first.
#: Each pattern begins with fixed text, since a search for alternatives tries them at every letter of every message.
_ODD_MESSAGE = (r'"symbol"\s*:\s*[tf{\[]', r'(?s)"price".*"price"', r"\\u00[67]")
_NAMED_PRICES = ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")


def _written_anew(text: Column, price_type: str) -> Column:
    """A message with its last symbol and price only, if they are text or a number, and a number or its name."""
    message = F.from_json(text, "symbol variant, price variant, timestamp string, market_timestamp string")
    symbol, price = message["symbol"], message["price"]
    is_plain = lambda value: ~F.schema_of_variant(value).rlike("^(?:BOOLEAN|OBJECT|ARRAY|VOID)")
    is_number = is_plain(price) & ((F.schema_of_variant(price) != "STRING") | price.cast("string").isin(*_NAMED_PRICES))
    fields = F.struct(
        F.when(is_plain(symbol), symbol.cast("string")).alias("symbol"),
        F.when(is_number, F.try_variant_get(price, "$", price_type)).alias("price"),
        message["timestamp"].alias("timestamp"),
        message["market_timestamp"].alias("market_timestamp"),
    )
    return F.to_json(fields)


def parse_message(text, price_precision: str = "float32") -> Column:
    """Parse message text against the tick schema, permissively.

    Anything that is not a complete JSON object gives a null struct or null
    fields; keys are case-sensitive, unknown keys ignored, a repeated key
    takes its last value and text after the object is ignored. A symbol is text or
    a number, a price a number or the name of NaN or an infinity; other values are null. The price is
    read as a 32-bit float (``price_precision="float32"``, the default) or
    as a double (``"float64"``).
    """
    if price_precision not in ("float32", "float64"):
        raise ValueError(f"price_precision must be 'float32' or 'float64', not {price_precision!r}")
    schema = TICK_MESSAGE if price_precision == "float32" else TICK_MESSAGE_DOUBLE
    text = _col(text)
    anew = _written_anew(text, "float" if price_precision == "float32" else "double")
    return F.from_json(F.when(reduce(or_, map(text.rlike, _ODD_MESSAGE)), anew).otherwise(text), schema)


def parse_once(text, name: str = "_m", price_precision: str = "float32") -> Column:
    """A generator that parses the message text once into a struct column ``name``.

    Used as ``df.select(..., parse_once(text))``. Field accesses on the
    generated column stay above the generator, so the optimizer cannot
    copy the JSON parse into every filter and projection that reads a
    field (which it does for a plain ``from_json`` column).
    """
    return F.inline(F.array(F.struct(parse_message(text, price_precision).alias(name))))


def encode_tick(symbol, price, timestamp, market_timestamp) -> Column:
    """A tick as UTF-8 JSON bytes with keys symbol, price, timestamp and
    market_timestamp. Null fields are written as JSON null.

    Spark writes NaN and infinite doubles as quoted strings; the price is
    written as the bare tokens NaN, Infinity and -Infinity instead, as
    common JSON writers do, so readers see a number, not text. (Quotes
    inside a symbol are escaped, so the pattern can only match the price.)
    """
    payload = F.struct(
        _col(symbol).alias("symbol"),
        _col(price).alias("price"),
        _col(timestamp).alias("timestamp"),
        _col(market_timestamp).alias("market_timestamp"),
    )
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    bare = F.regexp_replace(text, r',"price":"(NaN|Infinity|-Infinity)",', ',"price":$1,')
    return bare.cast("binary")
