"""Session settings the jobs rely on.

All jobs interpret timestamps in UTC, divide with ``try_divide`` under ANSI mode,
and let adaptive query execution coalesce small shuffles and split skewed ones.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A window buffers one symbol's rows at a time. Daily history is bounded by the
    # calendar (about 250 rows a year), so keep up to 65,536 rows in memory per buffer
    # before spilling, instead of spilling every symbol with more than 16 years of bars
    # in each of the feature pipeline's window layers.
    "spark.sql.windowExec.buffer.in.memory.threshold": "65536",
}

# Settings that Spark accepts only while a session is being built.
BUILD_CONF = {
    # Jobs build wide plans from thousands of column expressions; recording the Python
    # call site of each one costs more than the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job assumes (UTC session, AQE)."""
    for key, value in JOB_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "kandela", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs.

    Sets a checkpoint folder only when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (JOB_CONF | BUILD_CONF).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return prepare(spark)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that doesn't exist yet, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


class CheckpointFolderMissing(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at shared storage and is used as is; a cluster
    session without it is an error, since a machine-local folder would not survive the
    loss of an executor. Only a local-mode session (tests) without the setting gets a
    fresh local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise CheckpointFolderMissing("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    folder = tempfile.mkdtemp(prefix="kandela-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(folder)
    return folder
