"""Ordered, per-key sequence operators that stay safe under skew.

A plain ``Window.partitionBy(symbol).orderBy(time)`` sends every row of a
symbol to one task; with one symbol (or one burst, or one message resent
many times) holding a third of the rows, that task holds a third of the
data. :func:`with_previous` instead range-partitions the rows on the full
sort key (keys, then order columns), which Spark's sampled range bounds
split into partitions of similar size however the keys are skewed, since
the full key is unique per row. Each partition is sorted and written once
to the checkpoint folder; a small table of each partition's last row (one
row per partition) gives the first row of the next partition its
predecessor, and one Arrow-native pass shifts the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.functions.prices import is_finite
from quoteline.session import checkpoint_dir


def _previous_rows_kernel(keys, values, prefix):
    """The per-partition shift, as a closure Spark ships to tasks by value."""

    def shift(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        last = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if last is None:
                carry = batch.column("_carry").slice(0, 1)
                last = {c: pc.struct_field(carry, c) for c in keys + values}
            same = None
            for c in keys:
                col = batch.column(c)
                before = pa.concat_arrays([last[c], col.slice(0, n - 1)])
                eq = pc.fill_null(pc.equal(col, before), False)
                same = eq if same is None else pc.and_(same, eq)
            out_names = [n for n in batch.schema.names if n != "_carry"]
            out_cols = [batch.column(n) for n in out_names]
            for v in values:
                col = batch.column(v)
                before = pa.concat_arrays([last[v], col.slice(0, n - 1)])
                out_cols.append(pc.if_else(same, before, pa.scalar(None, type=col.type)))
                out_names.append(f"{prefix}{v}")
            last = {c: batch.column(c).slice(n - 1, 1) for c in keys + values}
            yield pa.RecordBatch.from_arrays(out_cols, names=out_names)

    return shift


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    partitions: int | None = None,
) -> DataFrame:
    """Add, for every row, the ``values`` of the row just before it in
    ``order`` within its ``keys`` (null for a key's first row), as
    ``prev_<value>``. ``keys`` must not be null, and (keys, order) should
    identify a row, as it does for topic records.

    Work: one sampled range exchange and sort, one checkpoint write, one
    aggregate of one row per partition, and one narrow Arrow pass.
    """
    keys, order, values = list(keys), list(order), list(values)
    spark = df.sparkSession
    checkpoint_dir(spark)
    # Without an explicit count, adaptive execution sizes the range
    # partitions to the data (merging only neighbouring ranges).
    by_range = df.repartitionByRange(partitions, *keys, *order) if partitions else df.repartitionByRange(*keys, *order)
    ranged = (
        by_range
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id())
        # Pins each partition's rows and their order: the tail table and
        # the shift below read the same partitions.
        .checkpoint(eager=True)
    )
    # The rows are in order, so the last one of a partition is found by its number, without another sort.
    last = ranged.groupBy("_pid").agg(F.max("_at").alias("_at"))
    tails = ranged.join(F.broadcast(last), ["_pid", "_at"]).select("_pid", F.struct(*dict.fromkeys(keys + values)).alias("_tail"))
    ranged = ranged.drop("_at")
    # One row per partition: the last row of the partition before it.
    carries = tails.select("_pid", F.lag("_tail").over(Window.orderBy("_pid")).alias("_carry"))
    fields = list(ranged.schema.fields) + [
        T.StructField(f"{prefix}{v}", ranged.schema[v].dataType, True) for v in values
    ]
    carried = ranged.join(F.broadcast(carries), "_pid").select(*ranged.columns, "_carry")
    return carried.mapInArrow(_previous_rows_kernel(keys, values, prefix), T.StructType(fields)).drop("_pid")


def _finite_positive(c: str) -> Column:
    return F.col(c).isNotNull() & is_finite(c) & (F.col(c) > 0)


def tick_sequence(ticks: DataFrame) -> DataFrame:
    """Valid ticks with an event time, each with the previous tick's price of the
    same symbol in (timestamp, partition, offset) order.

    The range partitioner samples its input before the exchange reads it,
    so the parsed ticks are written once to the checkpoint folder first:
    the JSON parse runs once, not twice.
    """
    checkpoint_dir(ticks.sparkSession)
    timed = ticks.where(F.col("timestamp").isNotNull()).checkpoint(eager=True)
    return with_previous(timed, keys=["symbol"], order=["timestamp", "partition", "offset"], values=["price"])


def price_change_events(ticks: DataFrame) -> DataFrame:
    """Each symbol's first tick and every tick whose price differs from the
    previous tick's (NaN equals NaN)."""
    seq = tick_sequence(ticks)
    changed = F.col("prev_price").isNull() | (F.col("price") != F.col("prev_price"))
    return seq.where(changed).select("partition", "offset", "symbol", "timestamp", "price", "prev_price")


def tick_returns(ticks: DataFrame) -> DataFrame:
    """Tick-to-tick log returns; null for a first tick or a non-finite or
    non-positive price on either side."""
    seq = tick_sequence(ticks)
    ok = _finite_positive("price") & _finite_positive("prev_price")
    ret = F.when(ok, F.log(F.col("price") / F.col("prev_price")))
    return seq.select("partition", "offset", "symbol", "timestamp", "price", ret.alias("log_return"))


def price_spikes(ticks: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Ticks whose price moves more than ``threshold`` from the previous tick."""
    seq = tick_sequence(ticks)
    jump = F.try_divide(F.col("price"), F.col("prev_price")) - F.lit(1.0)
    ok = _finite_positive("price") & _finite_positive("prev_price")
    return seq.where(ok & (F.abs(jump) > F.lit(threshold))).select(
        "partition", "offset", "symbol", "timestamp", "price", "prev_price", jump.alias("jump")
    )


def trading_gaps(ticks: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Stretches longer than ``minutes`` between consecutive distinct event
    times of a symbol."""
    checkpoint_dir(ticks.sparkSession)
    # Written once: the range sampler and the exchange both read it.
    times = ticks.where(F.col("timestamp").isNotNull()).select("symbol", "timestamp").distinct().checkpoint(eager=True)
    seq = with_previous(times, ["symbol"], ["timestamp"], ["timestamp"])
    gap = (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp")).cast("double") / F.lit(60e6)
    return seq.where(F.col("prev_timestamp").isNotNull() & (gap > F.lit(minutes))).select(
        "symbol", F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"), gap.alias("minutes")
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of missing offsets inside each partition's retained range."""
    offs = records.select("topic", "partition", "offset")
    seq = with_previous(offs, ["topic", "partition"], ["offset"], ["offset"])
    has_gap = F.col("prev_offset").isNotNull() & (F.col("offset") - F.col("prev_offset") > 1)
    return seq.where(has_gap).select(
        "topic",
        "partition",
        (F.col("prev_offset") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("size"),
    )
