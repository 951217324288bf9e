"""Time expressions: event-time parsing, message time formats, zone offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time accepted as a tick's event time: date, then an
# optional 'T' or space time with up to nine fraction digits and an optional
# 'Z' or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value) -> Column:
    """A TIMESTAMP literal from a datetime or ISO text, read as UTC when zoneless."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))


def parse_event_time(c) -> Column:
    """Parse a tick's event-time text; anything not ISO-8601 gives null.

    Zoneless text is UTC (the session runs in UTC); fraction digits beyond
    microseconds are dropped; impossible dates give null instead of failing.
    """
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(text))


def format_poll_time(c) -> Column:
    """Zoneless ISO text 'yyyy-MM-ddTHH:mm:ss.ffffff', fraction left out when zero."""
    full = F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.000000$", "")


def local_to_utc(local_ts, zone) -> Column:
    """The instant of an exchange-local wall-clock time, as a UTC TIMESTAMP.

    ``zone`` is a column (or column name) holding IANA zone names; pass
    ``F.lit("America/New_York")`` for a fixed zone.
    """
    zone = _col(zone)
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), _col(local_ts).cast("timestamp_ntz"))
    return utc_wall.cast("timestamp")


def format_market_time(local_ts, zone) -> Column:
    """'yyyy-MM-dd HH:mm:ss+hh:mm' of an exchange-local time and its UTC offset.

    The offset is the zone's offset at that moment, so daylight-saving
    changes are honoured (New York gives -05:00, then -04:00 after March).
    """
    zone = _col(zone)
    local = _col(local_ts).cast("timestamp_ntz")
    utc_wall = F.convert_timezone(zone, F.lit("UTC"), local)
    minutes = F.timestamp_diff("MINUTE", utc_wall, local)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.format_string(
        "%s%02d:%02d",
        sign,
        F.floor(F.abs(minutes) / 60).cast("int"),
        (F.abs(minutes) % 60).cast("int"),
    )
    return F.concat(F.date_format(local, "yyyy-MM-dd HH:mm:ss"), offset)


def seconds_between(start, end) -> Column:
    """end - start in seconds, with microsecond precision."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(1e6)


def order_key(time, *ordinals: tuple[str, int]) -> Column:
    """One number that sorts like a time and then by whole numbers from 0, each given with its number of digits.

    ``time`` is a timestamp, with or without zone. Aggregates that order by a number keep
    their state in a hash map; those that order by a struct sort their whole input first.
    The ordinals may take 20 digits together.
    """
    # An interval, since zoneless times would otherwise be read in the session's zone.
    seconds = (_col(time) - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(18,6)")
    key = (seconds * F.lit(1_000_000)).cast("decimal(18,0)")
    for column, digits in ordinals:
        key = (key * F.lit(str(10**digits)).cast(f"decimal({digits + 1},0)") + F.col(column)).cast("decimal(38,0)")
    return key
