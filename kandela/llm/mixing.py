"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a target number of words. Whole passes over the source (epochs) come
first; what is left of the target is filled with a sample. For the sample every document
draws an exponential key divided by its quality weight (Efraimidis and Spirakis), and
documents are taken in key order until their running size reaches the budget, so better
documents are likelier to be taken once more.

A source may hold most of the corpus, so its key order is never sorted in one task. The
logarithm of the keys is cut into slices of equal width: whatever the weights are, a
slice of width 1/n holds at most a share of 0.37/n of a source. Running sums over the
slices then give each slice its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SHARES = (3, 1, 2)
#: Documents that one task sorts at most, on average.
SLICE_ROWS = 20_000


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.1 to 1 that falls with the share of symbols in a text."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}[]_=~^\\!", ""))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(4 * F.try_divide(symbols, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, shares: Sequence[float] = SHARES, growth: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take their weights from ``shares`` in turn
    and split ``growth`` times the total size by them. No target exceeds ``limit`` times
    its source; the excess goes to the other sources by weight, until none is above.
    With one row per source, the table is small and is ordered in one task.
    """
    place = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    # In order of how soon a source is full, those before the first that isn't are capped.
    full_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(place) - 1) % len(shares)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in shares]), (turn + 1).cast("int"))).withColumn(
        "cap", limit * F.col("source_size")
    )
    total = growth * F.sum("source_size").over(everything)
    left = total - F.coalesce(F.sum("cap").over(full_first), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_first), F.lit(0.0))
    rates = weighted.withColumn("rate", left / weight_left)
    fullness = F.col("cap") / F.col("weight")
    level = F.min_by("rate", F.when(fullness >= F.col("rate"), fullness)).over(everything)
    return rates.withColumn("level", level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _key(quality: Column | None) -> Column:
    # Nulls leave the hash as it is, so a row is hashed by its id alone, or else by its text.
    drawn_by = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    chance = (F.shiftrightunsigned(drawn_by, 11) + 0.5) / 2.0**53
    weight = prose_weight(F.col("text")) if quality is None else quality.cast("double")
    return -F.log(chance) / F.greatest(F.coalesce(weight, F.lit(1e-6)), F.lit(1e-6))


def _plan(sized: DataFrame, shares: Sequence[float], growth: float, limit: float, slice_rows: int) -> DataFrame:
    """One row per source: ``mix_source``, ``source_size``, ``target``, ``epochs`` (whole
    passes) and ``last_key``, up to which documents are taken once more."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")).checkpoint()
    targets = source_targets(sources.select("source", "source_size"), shares, growth, limit).withColumnRenamed("source", "mix_source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = targets.join(sources.drop("source_size"), F.col("mix_source").eqNullSafe(F.col("source"))).select(
        "mix_source", "source_size", "target", epochs.alias("epochs"), (F.col("target") - epochs * F.col("source_size")).alias("budget"),
        F.ceil(0.37 * F.col("source_rows") / slice_rows).alias("slices"),
    ).checkpoint()

    planned = sized.join(checked_broadcast(plan)[0], F.col("source").eqNullSafe(F.col("mix_source"))).where("budget > 0")
    planned = planned.select("source", "doc_id", "size", "key", "budget", F.floor(F.log("key") * F.col("slices")).alias("slice"))
    by_slice = planned.groupBy(F.col("source").alias("in_source"), F.col("slice").alias("in_slice")).agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("in_source").orderBy("in_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_slice.select("in_source", "in_slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))

    same_slice = F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice"))
    in_order = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("slice_start") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    sampled = planned.join(starts, same_slice).withColumn("sampled", before + F.col("size") / 2 <= F.col("budget"))
    last = sampled.where("sampled").groupBy(F.col("source").alias("in_source")).agg(F.max("key").alias("last_key"))
    return plan.join(last, F.col("mix_source").eqNullSafe(F.col("in_source")), "left").select(
        "mix_source", "source_size", "target", "epochs", F.coalesce("last_key", F.lit(-1.0)).alias("last_key")
    ).checkpoint()


def mix_sources(
    docs: DataFrame, quality: Column | None = None, shares: Sequence[float] = SHARES, growth: float = 1.5, limit: float = 2.0, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored unless
    ``quality``, a positive weight, uses them. Returns ``doc_id``, ``source``, ``size``
    (words), ``source_size``, ``target`` and ``copies`` for every row. A null or empty
    text has size 0, and a text of any length is counted whole. A null source is a source of
    its own. Draws depend only on ``doc_id`` (without one, on the text) and the weight, so
    reruns agree. The words taken from a source differ from its target by at most half a
    document; rows that repeat an id and text draw the same key and are taken together.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", _size().alias("size"), _key(quality).alias("key")).checkpoint()
    plan = checked_broadcast(_plan(sized, shares, growth, limit, slice_rows))[0]
    return sized.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("long")).alias("copies")
    )


def mixed_documents(docs: DataFrame, quality: Column | None = None, shares: Sequence[float] = SHARES, growth: float = 1.5, limit: float = 2.0) -> DataFrame:
    """The mix itself: every row of ``docs``, with all its columns, as often as
    ``mix_sources`` says. Texts stay where they lie; only the plan is sent to them."""
    checkpoint_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", _size().alias("size"), _key(quality).alias("key")).checkpoint()
    plan = checked_broadcast(_plan(sized, shares, growth, limit, SLICE_ROWS).select("mix_source", "epochs", "last_key"))[0]
    copies = F.col("epochs") + (F.col("key") <= F.col("last_key")).cast("long")
    # Rows travel as one struct, whose field names can't clash with those of the plan.
    keyed = docs.select(F.struct("*").alias("row"), _key(quality).alias("key")).join(plan, F.col("row.source").eqNullSafe(F.col("mix_source")))
    return keyed.select("row", F.explode(F.array_repeat(F.lit(True), copies.cast("int")))).select("row.*")
