"""Targets against step-by-step resharing, and how near the mix comes to them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kandela.llm.mixing import mix_sources, mixed_documents


def shared_out(sizes, shares=(3, 1, 2), growth=1.5, limit=2.0):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: shares[i % 3] for i, name in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), growth * sum(sizes.values())
    while left > 1e-9 and open_:
        rate = left / sum(weight[name] for name in open_)
        left = 0.0
        for name in list(open_):
            target[name] += rate * weight[name]
            if target[name] >= limit * sizes[name]:
                left += target[name] - limit * sizes[name]
                target[name] = limit * sizes[name]
                open_.discard(name)
    return target


def test_targets_and_words_taken(spark):
    rng = random.Random(6)
    sources = ["a", "b", "é", "z", "hot", None, "tiny"]
    rows = [(i, rng.choice(sources + ["hot"] * 6), "w " * rng.randrange(1, 30), 1) for i in range(1500)] + [(2000, "a", None, 1), (2001, "void", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    mix = mix_sources(docs, slice_rows=50).collect()
    assert len(mix) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for row in mix:
        assert 0 <= row["copies"] <= 2
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
        taken[row.source] = taken.get(row.source, 0) + row["size"] * row["copies"]
        targets[row.source] = row.target
    want = shared_out(sizes)
    for source, target in want.items():
        assert abs(targets[source] - target) < 1e-6
        assert abs(taken[source] - target) <= 15
    assert sorted(map(tuple, mix)) != [] and sorted(map(str, mix)) == sorted(map(str, mix_sources(docs.repartition(7), slice_rows=50).collect()))

    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {row.doc_id: row["copies"] for row in mix if row["copies"]}
    assert {row.doc_id: row["count"] for row in mixed.groupBy("doc_id").count().collect()} == copies


def test_better_documents_are_likelier(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("a b").alias("text"), (F.col("id") % 2 * 9 + 1).alias("q"))
    mix = mix_sources(docs, quality=F.col("q")).groupBy(F.col("doc_id") % 2).agg(F.sum("copies").alias("n")).collect()
    extra = {row[0]: row.n - 2000 for row in mix}
    assert extra[1] > 2 * extra[0] > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs).count() == 0 and mixed_documents(docs).count() == 0


def test_columns_named_like_the_plan_and_rows_without_ids(spark):
    rows = [(None, "s", f"some words {i}", i, i, "x", "y") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, epochs int, last_key int, mix_source string, row string")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    # Targets are one and a half times the size; single rows are drawn, not all or none.
    assert abs(mixed.count() - 1350) <= 1
