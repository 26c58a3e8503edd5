"""Session helpers.

Jobs never build their own session: they take the caller's ``SparkSession``.
``local_session`` exists for tests and command-line runs on one machine; on a
cluster the platform's session is used as it is.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: instants are interpreted in UTC, adaptive
# execution re-plans joins and partition counts at run time, and Arrow carries
# batches to and from the grouped pandas functions.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "larkspur") -> SparkSession:
    """A local session with the settings the jobs expect (tests, one-machine runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="larkspur-wh-"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming a local one only when none is set.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as
    it is. A machine-local folder is only chosen when nothing is configured,
    which happens in tests and single-machine runs.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    folder = tempfile.mkdtemp(prefix="larkspur-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the session's checkpoint folder for intermediate tables.

    The folder is created by the Spark writer that fills it, so it lies on
    whatever file system the checkpoint folder names, shared by all executors.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the checkpoint folder and return it as read from there.

    It is computed once however often it is used, and a lost executor costs no
    more than the step at hand.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def apply_settings(spark: SparkSession) -> None:
    """Apply the time zone and adaptive-execution settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key == "spark.ui.enabled":
            continue
        try:
            spark.conf.set(key, value)
        except Exception:
            pass
