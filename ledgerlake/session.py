"""Spark session defaults and the shared output location.

Jobs that write (loads, layouts, grants, exports, stream state) put their
output under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). Each run gets a fresh sub-folder so reruns never
overwrite earlier outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings every job relies on: timestamps are zone-less and compared
# in UTC, adaptive execution re-plans joins and coalesces small shuffles,
# skewed join partitions are split at run time, and a checkpoint is removed once no result needs it any more.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``, or from the context's checkpoint
    folder when one was set programmatically. Without either it is a folder in the
    session's warehouse, which every executor can reach as well.
    """
    ctx = spark.sparkContext
    root = ctx.getConf().get("spark.checkpoint.dir", None) or ctx.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/ledgerlake/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used where a result feeds several consumers or a long plan: a lost
    executor then costs recomputing from the copy, not from the sources. The copy
    belongs to the result: it goes when nothing in the session refers to it any more.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
