"""The corpus pipeline stage by stage on a small folder."""

from __future__ import annotations

import os

import corpus_pipeline


def test_each_stage_keeps_columns_and_takes_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder).checkpoint()
        assert out.columns == docs.columns, name
        docs = out
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == counts[-1]


def test_repeated_rows_are_reduced_to_one(spark, data_root):
    rows = [(1, "a b c d e", "s")] * 3 + [(2, "a b c d e", "s"), (3, "quite another text than this", "s"), (4, None, None)]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, source string, gone int, key int, row_key int")
    assert sorted(row.doc_id for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3, 4]
    folder = os.path.join(data_root, "sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_different_texts_without_an_id_or_sharing_one_are_kept(spark, tmp_path):
    passage = "seven grey herons crossed the frozen lake before anyone in town was awake"
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(None, "bread is baked early in the old mill"), (None, "trains to the coast leave every hour"), (5, "a violin needs new strings each year"), (5, "snow fell on the northern hills again")]
    rows = [*clean, (1, "the museum opens its doors at nine"), (None, "the museum opens its doors at nine"), (None, passage), (5, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).checkpoint()
    assert sorted(map(tuple, once.collect()), key=str) == sorted([*clean, (1, rows[4][1]), (5, passage)], key=str)
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted(rows[:6], key=str)
