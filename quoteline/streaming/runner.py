"""Starting and finishing streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` or ``"available_now"``: process what is there, then stop.
    ``"once"``: one micro-batch. Otherwise a processing-time interval such
    as ``"10 seconds"``."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def start(writer: DataStreamWriter, trigger: str | None = None, wait: bool | None = None) -> StreamingQuery:
    """Start the query; for bounded triggers wait for it and raise its error."""
    query = apply_trigger(writer, trigger).start()
    if wait or (wait is None and trigger in (None, "available_now", "once")):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
