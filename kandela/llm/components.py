"""Connected components of an undirected graph, for any number of nodes and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.session import checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``. Returns ``node`` and ``component``
    for every node that has a link and isn't itself the smallest of its component; an
    empty table gives an empty result. Null ends and links of a node to itself are left
    out.

    Every round links each node's larger neighbours, then its smaller ones, to its
    smallest neighbour, until all components are stars. The number of rounds grows with
    the logarithm of a component's diameter. Rounds are checkpointed, so a lost executor
    doesn't repeat earlier ones.
    """
    checkpoint_dir(links.sparkSession)
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(node, component) as decimal(38, 0)))")).first()
        if state == before or not state[0]:
            return stars
        before = state
        stars = _link_smaller(_link_larger(stars)).checkpoint()


def _link_larger(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    ends = stars.select(F.col("node").alias("at"), F.col("component").alias("near")).union(stars.select("component", "node"))
    least = ends.groupBy("at").agg(F.least("at", F.min("near")).alias("least"))
    return _with_least(ends.where("near > at"), least).select(F.col("near").alias("node"), F.col("least").alias("component")).distinct()


def _link_smaller(stars: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those neighbours."""
    ends = stars.select(F.col("node").alias("at"), F.col("component").alias("near"))
    least = ends.groupBy("at").agg(F.min("near").alias("least"))
    moved = _with_least(ends, least).where("near <> least").select(F.col("near").alias("node"), F.col("least").alias("component"))
    return moved.union(least).distinct()


def _with_least(ends: DataFrame, least: DataFrame) -> DataFrame:
    """Join on the flipped node number. The aggregate is already laid out by the plain
    number; joining on another expression has Spark deal both sides out anew, and only
    then can it split the partition of a node with very many neighbours."""
    keyed = least.select(F.expr("~at").alias("key"), "least")
    return ends.withColumn("key", F.expr("~at")).join(keyed, "key")
