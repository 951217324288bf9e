"""Tables whose parts are replaced in one step.

The table's data files are never changed. Each version is a small list of the files that
make it up, and becomes current once that list is complete. So a failed change leaves the
table as it was, and readers under way keep the files that they started with. A version
costs what it changes, not what the table holds. One writer at a time may change a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteline.sources import snapshots

_LISTING = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("size", T.LongType()), T.StructField("part", T.StringType())]
)


class DataFile(NamedTuple):
    path: str
    size: int
    #: What the file's rows belong to, such as a day, in tables that are changed by part.
    part: str | None


def list_files(spark: SparkSession, folder: str) -> list[DataFile]:
    """The data files under ``folder``; files in a folder ``part=...`` belong to that part."""
    # Tasks list the folders, as there may be very many. The files' content is not read.
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("path", "length")
    files = []
    for name, size in found.collect():
        part = re.search(r"/part=([^/]*)/[^/]*$", name)
        files.append(DataFile(name, size, part and unquote(part[1])))
    return files


def current_version(spark: SparkSession, root: str, at_most: int | None = None) -> int:
    return snapshots.latest_version(spark, f"{root}/versions", at_most)


def version_files(spark: SparkSession, root: str, version: int | None = None) -> list[DataFile]:
    """The files of ``version``, by default the current one; as many rows as the table has files."""
    return [DataFile(*row) for row in snapshots.read_snapshot(spark, f"{root}/versions", _LISTING, version).collect()]


def read_files(spark: SparkSession, files: list[DataFile], schema: T.StructType) -> DataFrame:
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f.path for f in files])


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """The table at ``root`` as of ``version``, by default the current one."""
    return read_files(spark, version_files(spark, root, version), schema)


def commit_version(spark: SparkSession, root: str, files: list[DataFile], version: int | None = None) -> None:
    """Make ``files`` the next version (or ``version``, unless that is complete already)."""
    number = current_version(spark, root) + 1 if version is None else version
    snapshots.write_snapshot(spark.createDataFrame(files, _LISTING).coalesce(1), f"{root}/versions", number)


def write_files(df: DataFrame, root: str, by: Column | None = None) -> list[DataFile]:
    """Write ``df`` to new files beside the table's, not yet part of it; in one part for each value of ``by``."""
    folder = f"{root}/data/{uuid.uuid4().hex}"
    if by is not None:
        df.withColumn("part", by.cast("string")).repartition("part").write.partitionBy("part").parquet(folder)
    else:
        df.write.parquet(folder)
    return list_files(df.sparkSession, folder)


def adopt_files(spark: SparkSession, root: str, folder: str) -> None:
    """Start a table at ``root`` with the files that lie under ``folder``, which stay there."""
    if current_version(spark, root):
        raise ValueError(f"there is a table at {root} already")
    commit_version(spark, root, list_files(spark, folder), 1)


def _holding(files: list[DataFile], paths: DataFrame) -> tuple[list[DataFile], list[DataFile]]:
    """``files`` split into those named in ``paths`` (one row for each file at most) and the others."""
    name = lambda path: re.sub(r"^file:/+", "/", unquote(path))
    named = {name(row[0]) for row in paths.distinct().collect()}
    return [f for f in files if name(f.path) in named], [f for f in files if name(f.path) not in named]


def replace_rows(spark: SparkSession, root: str, schema: T.StructType, old: Column, new: DataFrame) -> None:
    """Put ``new`` in the place of the rows for which ``old`` is true, in one step.

    Only files that hold such rows are written anew. The condition reaches the scan that looks for them.
    """
    files = version_files(spark, root)
    touched, others = _holding(files, read_files(spark, files, schema).where(old).select("_metadata.file_path")) if files else ([], [])
    rest = read_files(spark, touched, schema).where(~F.coalesce(old, F.lit(False)))
    written = write_files(rest.unionAll(new.select(schema.names)), root)
    commit_version(spark, root, others + written)


def update_rows(
    spark: SparkSession, root: str, schema: T.StructType, changes: DataFrame, keys: Sequence[str], column: str, value: Column
) -> None:
    """Set ``column`` to ``value`` in the rows that equal a row of ``changes`` in all ``keys``, in one step.

    Null equals null. ``changes`` holds each key once, and ``value`` may use its further columns. Only files
    with such rows are written anew; without any, there is no new version.
    """
    files = version_files(spark, root)
    if not files:
        return
    changes = changes.withColumnsRenamed({k: f"_{k}" for k in keys}).withColumn("_found", F.lit(True))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    rows = read_files(spark, files, schema).select("*", F.col("_metadata.file_path").alias("_file"))
    touched, others = _holding(files, rows.join(changes, same, "left_semi").select("_file"))
    if touched:
        joined = read_files(spark, touched, schema).join(changes, same, "left")
        updated = joined.withColumn(column, F.when(F.col("_found"), value).otherwise(F.col(column)))
        commit_version(spark, root, others + write_files(updated.select(schema.names), root))


def compact(spark: SparkSession, root: str, schema: T.StructType, target_bytes: int = 64 << 20) -> int:
    """Merge files smaller than ``target_bytes`` until there is at most one for each started ``target_bytes``.

    Large files are left alone. Rows and their values stay as they are. Returns how many files
    were merged; 0 if the table is compact already, and then no version is added.
    """
    files, merged = version_files(spark, root), 0
    while len(files) > max(1, -(-sum(f.size for f in files) // target_bytes)):
        small = [f for f in files if f.size < target_bytes]
        count = max(1, sum(f.size for f in small) // target_bytes)
        # Merged files may be smaller than their parts together, hence the loop. The rows are dealt anew, so that
        # many tasks open the small files; merely joined partitions would leave that to as few as write.
        written = write_files(read_files(spark, small, schema).repartition(count), root)
        files, merged = [f for f in files if f.size >= target_bytes] + written, merged + len(small)
    if merged:
        commit_version(spark, root, files)
    return merged


def merge_parts(spark: SparkSession, root: str, schema: T.StructType, by: Column, changes: DataFrame, merge, version: int) -> None:
    """Write ``version`` as ``merge(rows so far, changes)`` in the parts (values of ``by``) that ``changes`` touches.

    Parts that they do not touch keep their files. A version that is complete already is not written again.
    """
    if snapshots.complete_attempt(spark, snapshots.snapshot_path(f"{root}/versions", version)):
        return
    touched = {row[0] for row in changes.select(by.cast("string")).distinct().collect()}
    files = version_files(spark, root, current_version(spark, root, at_most=version - 1))
    before = read_files(spark, [f for f in files if f.part in touched], schema)
    written = write_files(merge(before, changes), root, by) if touched else []
    commit_version(spark, root, [f for f in files if f.part not in touched] + written, version)
