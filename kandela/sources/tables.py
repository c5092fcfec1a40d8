"""Reading the stored Parquet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kandela.schemas import TABLES


class MissingColumnError(ValueError):
    """A stored table lacks a column that the job needs."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail early, naming the absent columns, before any work is planned on them."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The file's own schema is checked first, so that an absent column raises
    ``MissingColumnError`` instead of silently reading as NULL.
    """
    schema = schema or TABLES[name]
    path = table_path(data_dir, name)
    stored = spark.read.parquet(path)
    require_columns(stored, schema.fieldNames(), name)
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
