"""Prepare a text corpus for training, from stored documents to token records.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is written before
the next stage reads it. All but the last return documents with the columns they came
with. A table without rows passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.decontamination import find_benchmark_passages
from kandela.llm.jobs import stored, tokenizer_file
from kandela.llm.mixing import mixed_documents
from kandela.llm.quality_model import ACCEPT_FROM, fit_quality, quality_score
from kandela.llm.simhash import near_duplicates
from kandela.llm.token_records import read_token_records, write_token_records
from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

#: Keys that are sent to every task to find their documents there; with more of them the
#: documents are joined by shuffling.
SENT_KEYS = 500_000


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = fit_quality(docs, stored(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPT_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or one
    without an id if none has any. Rows that repeat an id and text are reduced to one."""
    groups = near_duplicates(docs.select(_row_key().alias("doc_id"), "text"), shingle=3, radius=2)
    groups = groups.select(F.col("doc_id").alias("key"), F.col("component_id").alias("group")).checkpoint()
    others = groups.where("key <> group").distinct()
    members = others.union(others.select("group", "group").distinct()).checkpoint()
    named = docs.select("doc_id", _row_key().alias("key")).join(checked_broadcast(members, SENT_KEYS)[0], "key").distinct().checkpoint()
    first = named.groupBy("group").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")).checkpoint()
    later = named.join(checked_broadcast(first, SENT_KEYS)[0], "group").where("key <> first").select("key")
    kept = _without(docs, later)
    repeated = groups.groupBy("key").count().where("count > 1").select("key").checkpoint()
    if repeated.isEmpty():
        return kept
    doubles = _keyed(kept).join(repeated, F.col("row_key") == F.col("key"), "left_semi")
    return _without(kept, repeated).unionByName(doubles.dropDuplicates(["row_key"]).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = find_benchmark_passages(docs.select(_row_key().alias("doc_id"), "text"), stored(spark, data_dir, "benchmark"))
    return _without(docs, found.where(F.size("hits") > 0).select(F.col("doc_id").alias("key")).checkpoint())


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of all documents, read back: where each one's ids are and how many."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    write_token_records(docs, folder, tokenizer_file())
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), F.lit(folder).alias("folder"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents; returns what the last one does."""
    work = f"{checkpoint_dir(spark).rstrip('/')}/pipeline-{uuid.uuid4().hex}"
    docs = stored(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs


def _row_key() -> Column:
    """Hash of a row's id and text. An id alone, or none, doesn't say that two rows hold
    the same document."""
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as one struct each, beside their key. The struct's field names can't clash with
    the columns that it is joined with."""
    return docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose key isn't in ``keys``."""
    gone = checked_broadcast(keys.select("key").distinct(), SENT_KEYS)[0]
    return _keyed(docs).join(gone, F.col("row_key") == F.col("key"), "left_anti").select("row.*")
