"""Exactly-once appends from ``foreachBatch``.

Structured Streaming replays a micro-batch with the same id after a failure. Each batch
is written under ``<root>/batch=<id>/attempt=<uuid>``; a batch whose folder already holds
a committed attempt (a ``_SUCCESS`` marker) is skipped on replay, and readers take only
committed attempts, so they see each batch once whatever a crash leaves behind.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    """Folders of committed attempts that match a path pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "attempt=*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or []]


def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: str | None = None) -> bool:
    """Append one micro-batch's rows under ``root`` once; returns False when skipped."""
    folder = os.path.join(root, f"batch={batch_id}")
    if _committed(df.sparkSession, folder):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(folder, f"attempt={uuid.uuid4().hex}"))
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches under ``root`` (empty when nothing was written yet)."""
    attempts = _committed(spark, os.path.join(root, "batch=*"))
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*attempts).select(*schema.names)
