"""Held-out accuracy of the quality model, and shards by consistent hashing."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from kandela.llm.boosted_trees import fit
from kandela.llm.jobs import quality_scores
from kandela.llm.quality_model import fit_quality, quality_score
from kandela.llm.shards import assign_shards, jump_hash


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(6000, 4))
    target = ((rows[:, 0] > 0) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit(rows[:4000], target[:4000])
    assert ((model.score(rows[4000:]) > 0.5) == target[4000:]).mean() > 0.95


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held_out = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null")
    right = held_out.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.count("*")).first()
    assert right[0] >= 0.95 and right[1] > 40


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, None, 1.0), (2, "", 1.0), (3, "some words", 1.0), (None, "x", 1.0)], "doc_id long, text string, score double")
    for labels in ([], [(3, 1)], [(3, None), (None, 1)]):
        model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [row[0] for row in docs.select(quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 4 and all(0 <= score <= 1 for score in scores)


def test_jump_hash_moves_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    for n in (1, 2, 24, 99):
        before, after = jump_hash(keys, n), jump_hash(keys, n + 1)
        assert ((before == after) | (after == n)).all()
        assert np.bincount(after, minlength=n + 1).min() > 0.7 * len(keys) / (n + 1)


def test_shards_have_gapless_slots(spark):
    rows = [(i, "é" * (i % 7)) for i in range(900)] + [(5, "again"), (1000, None), (None, "a")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, shard int")
    got = assign_shards(docs, 6, slice_rows=20).collect()
    assert len(got) == len(rows)
    slots = Counter((row.shard, row.slot) for row in got)
    sizes = Counter(row.shard for row in got)
    assert set(slots) == {(shard, slot) for shard, n in sizes.items() for slot in range(n)}
    assert {row.text_crc32 for row in got if row.doc_id == 1000} == {zlib.crc32(b"")}
    assert assign_shards(docs.limit(0), 6).count() == 0
