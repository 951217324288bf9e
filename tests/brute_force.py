"""Plain-Python statements of the tick rules, row by row, to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np

_ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "+INF": math.inf, "-Infinity": -math.inf, "-INF": -math.inf}


def decode(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def parse(value):
    """(symbol, price, timestamp text, market_timestamp) of a message, or four Nones."""
    text = decode(value)
    if text is None:
        return (None, None, None, None)
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
    except ValueError:
        return (None, None, None, None)
    if not isinstance(obj, dict):
        return (None, None, None, None)

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (int, float, str)):
            return v if isinstance(v, str) else json.dumps(v)
        return json.dumps(v, separators=(",", ":"))

    p, symbol = obj.get("price"), obj.get("symbol")
    if isinstance(p, bool) or p is None:
        price = None
    elif isinstance(p, (int, float)):
        with np.errstate(over="ignore"):
            price = float(np.float32(p))
    elif isinstance(p, str) and p in _SPECIAL:
        price = _SPECIAL[p]
    else:
        price = None
    return (None if isinstance(symbol, (bool, dict, list)) else text_of(symbol), price, text_of(obj.get("timestamp")), text_of(obj.get("market_timestamp")))


def event_time(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def positive(price):
    return price is not None and (math.isnan(price) or price > 0)


def clean(records, now):
    """Rows of the clean-tick rule: (partition, offset, symbol, price, timestamp, market_timestamp, now)."""
    out = []
    for r in records:
        symbol, price, ts, mt = parse(r["value"])
        if symbol is not None and positive(price):
            out.append((r["partition"], r["offset"], symbol, price, event_time(ts), mt, now))
    return out


def reason(value):
    if value is None:
        return "null_value"
    text = decode(value)
    try:
        obj, _ = json.JSONDecoder().raw_decode(text.lstrip(" \t\r\n"))
        is_object = isinstance(obj, dict)
    except ValueError:
        is_object = False
    if not is_object:
        return "not_object"
    symbol, price, ts, _ = parse(value)
    if symbol is None:
        return "missing_symbol"
    if not positive(price):
        return "bad_price"
    if event_time(ts) is None:
        return "bad_timestamp"
    return "ok"


def round_cents(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    return round(x, 2)
