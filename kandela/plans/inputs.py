"""Cleaned inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kandela.session import prepare
from kandela.sources.bars import DEFAULT_INDEX_SYMBOL, clean_daily_bars, clean_index_bars
from kandela.sources.tables import read_table


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "daily_bars")


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean adjusted daily bars, one per (symbol, date), hash-partitioned by symbol."""
    return clean_daily_bars(raw_bars(spark, data_dir))


def clean_index(spark: SparkSession, data_dir: str, symbol: str = DEFAULT_INDEX_SYMBOL) -> DataFrame:
    return clean_index_bars(read_table(prepare(spark), data_dir, "index_bars"), symbol)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)
