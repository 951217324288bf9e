"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Read zoneless times as UTC, as every job of the package assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    This is ``spark.checkpoint.dir`` when the session names one, else the
    warehouse folder of a session that runs on one machine. A cluster needs
    the setting, since other folders may be each machine's own.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local[") or not root and spark.sparkContext.master == "local":
        root = spark.conf.get("spark.sql.warehouse.dir")
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder name under the shared root for one run."""
    return f"{shared_root(spark)}/quoteline/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the session can checkpoint, and return its checkpoint folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_root(spark)}/quoteline/checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir()
