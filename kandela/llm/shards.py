"""Assign rows to numbered shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a table of
hash ranges. When a shard is appended, the rows that move are exactly those that go to
it, one in n + 1 of all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

#: Rows that one task numbers, on average.
SLICE_ROWS = 50_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, from 0 to ``shards`` - 1."""
    state = keys.astype(np.uint64)
    shard, jump = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards), dtype="int32")

    return assign(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Place every row of ``docs``, by its ``doc_id``.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of ``text`` plus 8), ``text_crc32``,
    ``shard``, ``slot`` (its place in the shard, gapless from 0, in an order unrelated to
    ids) and ``grown_shard``, where it would be with one more shard. A null text counts
    as empty. Rows with equal ids share a shard and get slots of their own; rows without
    an id all go to one shard.

    Slots are numbered in slices of a shard, so that no task holds a whole shard.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    slices = max(1, round(docs.count() / shards / slice_rows))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.xxhash64(F.col("doc_id"), F.lit("slot")).alias("turn"),
    )
    # Turns spread evenly over all longs, so their upper bits cut a shard into equal slices.
    placed = placed.withColumn("slice", F.floor((F.col("turn") / 2.0**64 + 0.5) * slices)).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "slice").agg(F.count("*").alias("rows"))
    starts = counts.select("shard", "slice", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    in_slice = Window.partitionBy("shard", "slice").orderBy("turn", "doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(in_slice))
        .join(checked_broadcast(starts)[0], ["shard", "slice"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard")
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write ``docs`` as Parquet with one subfolder per shard, ``shard=0`` onwards."""
    docs.withColumn("shard", shard_of(F.col("doc_id"), shards)).repartition("shard", F.pmod(F.xxhash64("doc_id"), F.lit(8))).write.partitionBy("shard").parquet(folder)
