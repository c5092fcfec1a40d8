"""Jobs over the stored text tables, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.llm.decontamination import find_benchmark_passages
from kandela.llm.lexical_search import search
from kandela.llm.line_dedup import repeated_lines
from kandela.llm.mixing import mix_sources
from kandela.llm.pii import KINDS, find_personal_data
from kandela.llm.quality_model import ACCEPT_FROM, fit_quality, is_held_out, quality_score
from kandela.llm.quality_rules import judge_documents
from kandela.llm.shards import assign_shards
from kandela.llm.simhash import near_duplicates
from kandela.llm.token_records import read_token_records, write_token_records
from kandela.llm.whitening import fit_whitening, fixed_point, whitened_rows
from kandela.session import checkpoint_dir, prepare
from kandela.sources.tables import table_path

SHARDS = 24


def stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of three-word shingles and near-duplicate group of every document."""
    groups = near_duplicates(stored(spark, data_dir, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of half again the corpus' size takes from every document."""
    mix = mix_sources(stored(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and
    checksum of each document's ids."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/token-records-{uuid.uuid4().hex}"
    write_token_records(stored(spark, data_dir, "documents"), folder, tokenizer_file())
    return read_token_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    found = find_benchmark_passages(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"))
    covered = F.expr("aggregate(hits, 0L, (total, bound) -> bound - total)")  # ends minus starts
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document; a fifth of the documents is held out."""
    docs = stored(spark, data_dir, "documents")
    model = fit_quality(docs, stored(spark, data_dir, "labels"))
    return docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once one more is added."""
    placed = assign_shards(stored(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts, distance from the language's average and verdict of every document."""
    return judge_documents(stored(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data and revealing terms in every document, with counts."""
    found = find_personal_data(stored(spark, data_dir, "documents"))
    written = F.transform("spans", lambda span: F.concat_ws(":", span.kind, span.start, span.end))
    entities = F.filter("spans", lambda span: span.kind != "term")
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, span -> span.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.concat_ws(",", F.slice(written, F.lit(1), F.size(entities))).cast("binary"), 256).alias("base_sha256"),
        F.concat_ws(",", written).alias("spans"),
    )


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats earlier lines of any document, with a row for each link."""
    found = repeated_lines(stored(spark, data_dir, "documents"))
    return found.select("doc_id", "line_no", "exact", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 32 strongest principal components, one row
    each, with the embedding's exact squared distance from the mean."""
    rows = stored(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    rows = rows.where("vector is not null")
    fitted = fit_whitening(rows, components=32)
    if fitted is None or not len(fitted.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    n = F.lit(fitted.count).cast("long")
    sums = F.array(*[F.lit(int(total)).cast("long") for total in fitted.sums])
    # Null where the sum of squares exceeds a long.
    squares = F.zip_with("vector", sums, lambda entry, total: F.try_multiply(n * entry - total, n * entry - total))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    explained = F.array(*[F.lit(float(share)) for share in fitted.variances / fitted.total])
    coordinates = whitened_rows(rows.withColumn("deviation", deviation), fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return coordinates.select(
        "vec_id", (F.col("place") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"),
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(stored(spark, data_dir, "documents"), stored(spark, data_dir, "benchmark"), most=10)
