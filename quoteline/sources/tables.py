"""The landed tick table: namespace and table creation, reads and appends.

A table is named by a :class:`TableRef`: either a catalog table (``name``)
or a path-addressed dataset (``path``), with a writer format and options.
JDBC tables use ``fmt="jdbc"`` and the ``url``/``dbtable`` options.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.schemas import LANDED_TICK


@dataclass(frozen=True)
class TableRef:
    """Where a table lives: a catalog name or a path, plus its format and options."""

    name: str | None = None
    path: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def describe(self) -> str:
        return self.name or self.path or str(dict(self.options))


def _ddl_columns(schema: T.StructType, required=(), defaults: Mapping[str, str] | None = None) -> str:
    parts = []
    defaults = defaults or {}
    for f in schema.fields:
        piece = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if f.name in required:
            piece += " NOT NULL"
        if f.name in defaults:
            piece += f" DEFAULT {defaults[f.name]}"
        parts.append(piece)
    return ", ".join(parts)


def ensure_namespace(spark: SparkSession, database: str) -> None:
    """Create the database if it is absent; an existing one is left alone."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_exists(spark: SparkSession, ref: TableRef) -> bool:
    if ref.name:
        return spark.catalog.tableExists(ref.name)
    if ref.path:
        jvm = spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(ref.path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)
    return True


def ensure_table(
    spark: SparkSession,
    ref: TableRef,
    schema: T.StructType = LANDED_TICK,
    required=("symbol", "price", "timestamp"),
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Create the table if it is absent and leave existing rows alone.

    A catalog table is created with ``CREATE TABLE IF NOT EXISTS`` (its
    database first); a path table is created as an empty dataset with the
    schema. ``processing_time`` defaults to the write's time in the DDL.
    """
    if defaults is None:
        defaults = {"processing_time": "current_timestamp()"} if "processing_time" in schema.names else {}
    if ref.name:
        if "." in ref.name:
            ensure_namespace(spark, ref.name.rsplit(".", 1)[0])
        location = f" LOCATION '{ref.path}'" if ref.path else ""
        # The table-level NOT NULL is declared for readers of the catalog;
        # Parquet tables do not enforce it, so writes go through
        # require_columns first.
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {ref.name} ({_ddl_columns(schema, required, defaults)}) "
            f"USING {ref.fmt}{location}"
        )
        return
    if ref.fmt == "jdbc" or not ref.path:
        return
    if not table_exists(spark, ref):
        spark.createDataFrame([], schema).write.format(ref.fmt).options(**ref.options).save(ref.path)


def read_table(spark: SparkSession, ref: TableRef, schema: T.StructType = LANDED_TICK) -> DataFrame:
    """Read the table, with its schema fixed for path tables."""
    if ref.name:
        return spark.table(ref.name)
    reader = spark.read.format(ref.fmt).options(**ref.options)
    if ref.fmt != "jdbc":
        reader = reader.schema(schema)
        return reader.load(ref.path)
    return reader.load()


def append(df: DataFrame, ref: TableRef, schema: T.StructType = LANDED_TICK) -> None:
    """Append every row; never truncate, overwrite, merge or deduplicate.

    Repeated appends accumulate like ``UNION ALL``. Columns are put in the
    table's order and types; a failing write raises.
    """
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    writer = out.write.format(ref.fmt).options(**ref.options).mode("append")
    if ref.name:
        writer.insertInto(ref.name)
    elif ref.path:
        writer.save(ref.path)
    else:
        writer.save()


def fill_processing_time(df: DataFrame, now=None) -> DataFrame:
    """Apply the column default of processing_time.

    When the rows lack the column it is added with the write's time (``now``,
    or the query's start time); when a writer supplies it, explicit nulls
    and given values are kept.
    """
    from quoteline.functions.times import ts_literal

    if "processing_time" in df.columns:
        return df
    stamp = F.current_timestamp() if now is None else ts_literal(now)
    return df.withColumn("processing_time", stamp)
