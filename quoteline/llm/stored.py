"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quoteline.session import new_work_dir

#: With this setting, Spark removes the shuffle files of a query from the disks as soon as it has ended.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a compressed Parquet table in a new folder, and read from there.

    Nobody reads the shuffles behind it again, so they do not stay beside the table.
    """
    conf, path = df.sparkSession.conf, new_work_dir(df.sparkSession, label)
    before = conf.get(REMOVE_SHUFFLES, "false")
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)
