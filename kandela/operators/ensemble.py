"""Blending member probabilities and tuning ensemble weights per symbol.

Candidate weight vectors are a small fixed table (uniform, one-hot per member, then
seeded flat Dirichlet draws), identical for every symbol. Tuning fans each validation
row out to the candidates with ``posexplode`` (a constant factor, at most a few hundred),
notes once between which thresholds its blend lies, and counts rows per symbol, candidate
and interval with map-side partial sums. Cumulative counts then give the correct calls at
every threshold.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandela.functions.numeric import EPS

MAX_MEMBERS = 6
TUNE_DRAWS = 120
DASHBOARD_DRAWS = 200
SEED = 42
# 32 thresholds from 0.35, in steps of (0.35+0.01)-0.35 computed in doubles; the last
# one is just above 0.66 and the sixteenth is 0.5000000000000001.
THRESHOLD_START = 0.35
THRESHOLD_STEP = (0.35 + 0.01) - 0.35
THRESHOLDS = [THRESHOLD_START + i * THRESHOLD_STEP for i in range(32)]


def weight_candidates(m: int, draws: int = TUNE_DRAWS, seed: int = SEED) -> list[list[float]]:
    """Uniform weights, the m one-hot vectors, then ``draws`` flat Dirichlet draws."""
    rng = np.random.default_rng(seed)
    out = [[1.0 / m] * m]
    for i in range(m):
        one = [0.0] * m
        one[i] = 1.0
        out.append(one)
    for _ in range(draws):
        out.append([float(v) for v in rng.dirichlet(np.ones(m))])
    return out


def candidate_table(spark: SparkSession, members: list[int], draws: int = TUNE_DRAWS) -> DataFrame:
    """``(n_members, candidate_id, weights)`` for every member count in ``members``."""
    rows = []
    for m in members:
        for cid, w in enumerate(weight_candidates(m, draws)):
            rows.append((m, cid, w))
    return spark.createDataFrame(rows, "n_members int, candidate_id int, weights array<double>")


def _candidates(n_members: Column, draws: int) -> Column:
    """The candidate list for a number of members. All lists are one constant, which Spark
    reads from text once instead of building it from thousands of expressions."""
    lists = json.dumps([weight_candidates(m, draws) for m in range(1, MAX_MEMBERS + 1)])
    return F.get(F.from_json(F.lit(lists), "array<array<array<double>>>"), n_members - 1)


def blend(probs: Column, weights: Column) -> Column:
    """Sum of ``weights[i]*probs[i]``, added in member order."""
    return F.aggregate(F.zip_with(probs, weights, lambda p, w: p * w), F.lit(0.0), lambda acc, x: acc + x)


def _fan_out(scores: DataFrame, draws: int) -> DataFrame:
    """The blend of every validation row and candidate."""
    val = scores.filter((F.col("split") == "val") & F.col("target").isNotNull())
    fanned = val.select("symbol", "target", "probs", F.posexplode(_candidates(F.size("probs"), draws)).alias("candidate_id", "weights"))
    return fanned.select("symbol", F.size("probs").alias("n_members"), "candidate_id", "target", blend(F.col("probs"), F.col("weights")).alias("blend"))


def _thresholds_below(value: Column) -> Column:
    """How many of ``THRESHOLDS`` a value exceeds. Division finds the place up to one step,
    and comparisons with the neighbouring thresholds make it exact."""
    near = F.greatest(F.lit(0), F.least(F.lit(len(THRESHOLDS)), F.ceil((value - THRESHOLD_START) / THRESHOLD_STEP).cast("int")))

    def exceeds(place: Column) -> Column:
        return value > F.lit(THRESHOLD_START) + place * F.lit(THRESHOLD_STEP)

    return near - ((near > 0) & ~exceeds(near - 1)).cast("int") + ((near < len(THRESHOLDS)) & exceeds(near)).cast("int")


def tune_ensemble(scores: DataFrame, draws: int = TUNE_DRAWS) -> DataFrame:
    """Per symbol, the candidate weights and threshold with the most correct validation calls.

    Ties go to the threshold nearer 0.5, then fewer non-zero weights, then the larger top
    weight, then the earlier candidate and threshold. A symbol with one member gets
    ``[1.0]`` and 0.5. Input: ``symbol, split, target, probs``; output one row per symbol
    with ``weights, threshold, val_accuracy, candidate_id``.
    """
    candidate = ["symbol", "n_members", "candidate_id"]
    placed = _fan_out(scores, draws).withColumn("below", _thresholds_below(F.col("blend")))
    counts = placed.groupBy(*candidate, "below").agg(F.count("*").alias("n"), F.sum("target").alias("ups"))
    # From a threshold on that a blend doesn't exceed, its call is down instead of up.
    turned = F.collect_list(F.struct("below", (F.col("n") - 2 * F.col("ups")).alias("gain")))
    per_candidate = counts.groupBy(*candidate).agg(F.sum("n").alias("n"), F.sum("ups").alias("ups"), turned.alias("turned"))
    hits = F.transform(
        F.sequence(F.lit(0), F.lit(len(THRESHOLDS) - 1)),
        lambda t: F.aggregate(F.filter("turned", lambda x: x.below <= t), F.col("ups"), lambda total, x: total + x.gain),
    )
    long = per_candidate.withColumn("weights", F.get(_candidates(F.col("n_members"), draws), F.col("candidate_id")))
    long = long.select("symbol", "candidate_id", "weights", "n", F.posexplode(hits).alias("t", "hits"))
    long = long.withColumn("thr", F.lit(THRESHOLD_START) + F.col("t") * F.lit(THRESHOLD_STEP))
    nnz = F.size(F.filter("weights", lambda w: w != 0))
    key = F.struct(
        F.col("hits"),
        -F.abs(F.col("thr") - F.lit(0.5)),
        -nnz,
        F.array_max("weights"),
        -F.col("candidate_id"),
        -F.col("t"),
    )
    best = long.groupBy("symbol").agg(
        F.max_by(F.struct("weights", "thr", "hits", "n", "candidate_id"), key).alias("b")
    )
    single = F.size(F.col("b.weights")) == 1
    return best.select(
        "symbol",
        F.col("b.weights").alias("weights"),
        F.when(single, F.lit(0.5)).otherwise(F.col("b.thr")).alias("threshold"),
        (F.lit(100.0) * F.col("b.hits") / F.col("b.n")).alias("val_accuracy"),
        F.col("b.candidate_id").alias("candidate_id"),
    )


def tune_weights(scores: DataFrame, draws: int = DASHBOARD_DRAWS) -> DataFrame:
    """The weight search at a fixed 0.5 threshold; the first best candidate wins."""
    correct = (F.col("blend") > 0.5).cast("int") == F.col("target")
    counts = _fan_out(scores, draws).groupBy("symbol", "n_members", "candidate_id").agg(
        F.count("*").alias("n"), F.count_if(correct).alias("hits")
    )
    key = F.struct(F.col("hits"), -F.col("candidate_id"))
    best = counts.groupBy("symbol", "n_members").agg(F.max_by(F.struct("hits", "n", "candidate_id"), key).alias("b"))
    return best.select(
        "symbol",
        F.get(_candidates(F.col("n_members"), draws), F.col("b.candidate_id")).alias("weights"),
        F.lit(0.5).alias("threshold"),
        (F.lit(100.0) * F.col("b.hits") / F.col("b.n")).alias("val_accuracy"),
        F.col("b.candidate_id").alias("candidate_id"),
    )


def predict_direction(p: Column, thr: Column) -> Column:
    """'UP' when p is above the threshold, else 'DOWN'; NULL for a NULL p."""
    return F.when(p.isNull(), F.lit(None)).when(p > thr, F.lit("UP")).otherwise(F.lit("DOWN"))


def margin_confidence(p: Column, thr: Column) -> Column:
    """Distance from the threshold scaled to 0-100 on the predicted side."""
    return F.when(p > thr, F.lit(100.0) * (p - thr) / (F.lit(1.0) - thr + EPS)).otherwise(
        F.lit(100.0) * (thr - p) / (thr + EPS)
    )


def max_prob_confidence(p: Column) -> Column:
    """100 times the larger of p and 1-p (50 to 100)."""
    return F.lit(100.0) * F.greatest(p, F.lit(1.0) - p)


def confidence_band(conf: Column) -> Column:
    """'low' below 55, 'medium' from 55 to below 65, 'high' from 65."""
    return (
        F.when(conf.isNull(), F.lit(None))
        .when(conf < 55, F.lit("low"))
        .when(conf < 65, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def split_accuracy(blended: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Accuracy in percent per symbol and split (train, val, test) of ``blend > threshold``."""
    rows = blended.filter(F.col("split").isin("train", "val", "test") & F.col("target").isNotNull())
    correct = F.when((F.col("blend") > threshold).cast("int") == F.col("target"), 1).otherwise(0)
    return rows.groupBy("symbol", "split").agg(
        F.count("*").alias("n_rows"), (F.lit(100.0) * F.sum(correct) / F.count("*")).alias("accuracy")
    )
