"""Write-once output folders: numbered snapshots and per-batch outputs.

Plain Parquet has no MERGE and no transactions. Two small patterns give
repeatable results without ever deleting data:

* Every write goes to a fresh attempt folder ``<unit>/attempt=<id>`` and is
  complete once Spark's commit has left its ``_SUCCESS`` marker there.
* A unit (a snapshot version, a stream batch) that already has a complete
  attempt is not written again; readers read exactly one complete attempt
  per unit. A crashed attempt is simply ignored.

A keyed table that is small by construction (one row per symbol, per
symbol and hour, ...) is kept as numbered snapshots ``v=<n>``: merge n is
written from snapshot n-1, so replaying a merge (after a failure or a
stream restart) finds snapshot n complete and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [
        s.getPath().getName()
        for s in fs.listStatus(hpath)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    ]


def complete_attempt(spark: SparkSession, unit_path: str) -> str | None:
    """The path of a complete attempt of a unit, or None."""
    for name in sorted(_children(spark, unit_path, "attempt=")):
        path = f"{unit_path}/{name}"
        marker, fs = _fs(spark, f"{path}/_SUCCESS")
        if fs.exists(marker):
            return path
    return None


def write_once(df: DataFrame, unit_path: str) -> str:
    """Write ``df`` as a new attempt of the unit unless one is complete already.

    Returns the complete attempt's path. Nothing is overwritten or removed.
    """
    spark = df.sparkSession
    done = complete_attempt(spark, unit_path)
    if done is not None:
        return done
    path = f"{unit_path}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_units(spark: SparkSession, root: str, prefix: str) -> list[tuple[str, str]]:
    """(unit name, complete attempt path) of every complete unit under ``root``."""
    out = []
    for name in sorted(_children(spark, root, prefix)):
        done = complete_attempt(spark, f"{root.rstrip('/')}/{name}")
        if done is not None:
            out.append((name, done))
    return out


def read_units(spark: SparkSession, root: str, schema: T.StructType, prefix: str = "batch_id=") -> DataFrame:
    """All complete units under ``root``, one attempt each, as one DataFrame."""
    paths = [p for _, p in complete_units(spark, root, prefix)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_version(spark: SparkSession, root: str, at_most: int | None = None) -> int:
    """The highest complete snapshot number under ``root`` (no higher than
    ``at_most`` when given), 0 if none."""
    # One listing, then only the newest versions are looked into.
    versions = sorted((int(name[2:]) for name in _children(spark, root, "v=")), reverse=True)
    known = (v for v in versions if at_most is None or v <= at_most)
    return next((v for v in known if complete_attempt(spark, snapshot_path(root, v))), 0)


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:012d}"


def read_snapshot(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Read snapshot ``version`` (default: the latest); empty before the first."""
    v = latest_version(spark, root) if version is None else version
    if v == 0:
        return spark.createDataFrame([], schema)
    path = complete_attempt(spark, snapshot_path(root, v))
    return spark.read.schema(schema).parquet(path)


def write_snapshot(df: DataFrame, root: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` unless that snapshot is complete already."""
    write_once(df, snapshot_path(root, version))
