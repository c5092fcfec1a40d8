"""Remove lines that repeat earlier lines of a corpus, word for word or nearly.

Two lines are similar if the Jaccard similarity of their word sets reaches a threshold.
All such pairs are found exactly, without comparing every line with every other:

- Lines with equal word sets are reduced to their first before anything is joined.
- Words are ordered by how rare they are. Two similar lines must share one of their
  first, rarest words, and long lines several; how many words count as first follows
  from the threshold.
- The lines' lengths and the places of the shared word bound the overlap they can still
  reach, and so does a 64-bit parity of each set: every word flips one bit, so sets that
  differ in few words differ in few bits. Pairs out of reach are dropped in the join.
- The remaining pairs are compared word by word.

Rarity only decides the order, so a table of 65,536 counts, each shared by the words that
hash to it, is enough for any corpus. Words are split and hashed in Arrow batches, which
takes a fraction of the time that array functions need; the joins are Spark's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

SIMILAR_FROM = 0.8
BUCKETS = 1 << 16
#: Two lines must share one more of their first words for each so many words they have.
WORDS_PER_MATCH = 48
#: Bytes of text whose words are hashed at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1_000_000

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.r_[np.uint64(1), np.cumprod(np.full(n, base, np.uint64))] for base in (_BASE, inverse))


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of each line's different words, ordered by both. Lines are numbered
    through all texts. A word's hash is a polynomial in its bytes, taken from running
    sums over the whole buffer."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    power, inverse = _powers(1 << max(20, len(data).bit_length()))
    space = np.r_[True, _IS_SPACE[data]]
    starts, ends = np.flatnonzero(space[:-1] & ~space[1:]), np.flatnonzero(~space[:-1] & space[1:])
    sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * power[: len(data)])]
    hashes = (sums[ends] - sums[starts]) * inverse[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.r_[True, (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])][: len(line)]
    return line[new], hashes[new]


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of lines that have words: document ids, line numbers, numbers of different
    words, and the hashes of all those words one line after the other."""
    for batch in batches:
        every_id, every_text = batch.column("doc_id").to_numpy(), [text or b"" for text in batch.column("text").to_pylist()]
        chunk = np.cumsum([len(text) for text in every_text]) // CHUNK_BYTES
        cuts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1], True]) if len(chunk) else []
        for low, high in zip(cuts, cuts[1:]):
            texts = every_text[low:high]
            line, hashes = _hash_words(texts)
            n_lines = np.array([text.count(b"\n") + 1 for text in texts])
            sizes = np.bincount(line, minlength=n_lines.sum())
            numbers = np.arange(len(sizes)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            filled = sizes > 0
            if filled.any():
                yield np.repeat(every_id[low:high], n_lines)[filled], numbers[filled], sizes[filled], hashes


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))


def _rarity(docs: DataFrame) -> np.ndarray:
    """For each bucket of words, the number of lines with one of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for *_, hashes in _lines_of(batches):
            totals += np.bincount((hashes % BUCKETS).astype(np.int64), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "lines"])

    counts = _texts(docs).mapInArrow(count, "bucket long, lines long").groupBy("bucket").agg(F.sum("lines").alias("lines")).toArrow()
    rarity = np.zeros(BUCKETS, np.uint64)
    rarity[counts["bucket"].to_numpy()] = counts["lines"].to_numpy()
    return rarity


def _described_lines(docs: DataFrame, rarity: np.ndarray, similar_from: float) -> DataFrame:
    """``doc_id``, ``line_no``, ``words`` (a hash of the line's set of words), ``n`` (how
    many), ``parity`` and ``first_words``, the rarest of them, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers, sizes, hashes in _lines_of(batches):
            line = np.repeat(np.arange(len(sizes)), sizes)
            hashes = hashes[np.lexsort((hashes, shared.value[hashes % BUCKETS], line))]
            start = np.r_[0, np.cumsum(sizes)]
            first = sizes - np.ceil(sizes * similar_from - 1e-9).astype(np.int64) + 1 + sizes // WORDS_PER_MATCH
            first = np.minimum(first, sizes)
            chosen = hashes[np.arange(len(hashes)) - np.repeat(start[:-1], sizes) < np.repeat(first, sizes)]
            mixed = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), start[:-1])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(first)], pa.int32()), pa.array(chosen.view(np.int64)))
            columns = [pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()), pa.array(np.add.reduceat(mixed, start[:-1]).view(np.int64))]
            columns += [pa.array(sizes, pa.int32()), pa.array(parity.view(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "words", "n", "parity", "first_words"])

    return _texts(docs).mapInArrow(describe, "doc_id long, line_no int, words long, n int, parity long, first_words array<long>")


def repeated_lines(docs: DataFrame, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Links from lines to the earlier ones that they repeat, in order of ``doc_id`` and line.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``line_no`` (from 0), ``exact`` (the set of words is the same) and ``first``, the place
    of the earlier line. A line whose set of words came before has one link, to the first
    line with that set. The first line of a set has a link to each earlier such line that
    is similar, so all pairs of similar sets are there. Lines without words repeat nothing and null texts have no lines; rows without an
    id are left out. Rows that repeat a ``doc_id`` and text count as one document.
    """
    checkpoint_dir(docs.sparkSession)
    lines = _described_lines(docs, _rarity(docs), similar_from).checkpoint()
    place = F.struct("doc_id", "line_no")
    sets = lines.groupBy("words").agg(F.min(F.struct(place.alias("first"), "n", "parity", "first_words")).alias("of")).select("words", "of.*").checkpoint()
    copies = lines.select(place.alias("place"), "words").join(sets.select("words", "first"), "words").where("place > first").distinct()
    similar = _similar_lines(docs, sets, similar_from)
    found = copies.select("place", "first", F.lit(True).alias("exact")).unionByName(similar.withColumn("exact", F.lit(False)))
    return found.select("place.*", "exact", "first")


def _similar_lines(docs: DataFrame, sets: DataFrame, similar_from: float) -> DataFrame:
    """``place`` and ``first`` of lines with similar, not equal word sets."""
    posted = sets.select("words", "parity", "n", F.posexplode("first_words").alias("at", "word"))
    # Part of the word's hash is enough to meet. One number holds the line's length and
    # the place of the word in it.
    posted = posted.select(F.shiftright("word", 32).cast("int").alias("word"), "words", "parity", F.expr("shiftleft(n, 8) | least(at, 255)").alias("spot"))
    n, at, other_n, other_at = (F.expr(x) for x in ("shiftright(a.spot, 8)", "a.spot & 255", "shiftright(b.spot, 8)", "b.spot & 255"))
    overlap = (n + other_n) * similar_from / (1 + similar_from) - 1e-9
    more = F.floor(F.least(n, other_n) / WORDS_PER_MATCH)
    near = (
        (F.col("a.words") < F.col("b.words"))
        & (F.least(n, other_n) >= similar_from * F.greatest(n, other_n) - 1e-9)
        & (F.least(n - at, other_n - other_at) >= overlap - more)  # all but ``more`` words before this one are in one line only
        & (F.bit_count(F.col("a.parity").bitwiseXOR(F.col("b.parity"))) <= n + other_n - 2 * overlap)
    )
    # Both sides are the same table, so it is shuffled once.
    pairs = posted.alias("a").join(posted.alias("b"), F.col("a.word") == F.col("b.word")).where(near)
    pairs = pairs.groupBy(F.col("a.words").alias("words"), F.col("b.words").alias("other"), more.alias("more")).count()
    pairs = pairs.where("count > more").select("words", "other").checkpoint()

    wanted = pairs.select("words").union(pairs.select("other")).distinct().join(sets.select("words", "first"), "words").checkpoint()
    hashed = _hashed_lines(docs, wanted)
    both = pairs.join(hashed.toDF("words", "place", "a"), "words").join(hashed.toDF("other", "other_place", "b"), "other")
    shared = F.size(F.array_intersect("a", "b"))
    alike = both.where(shared >= similar_from * (F.size("a") + F.size("b") - shared) - 1e-9)
    return alike.select(F.greatest("place", "other_place").alias("place"), F.least("place", "other_place").alias("first"))


def _hashed_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``words``, ``first`` and the single ``hashes`` of the wanted lines."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = dict(zip(batch.column("doc_id").to_pylist(), batch.column("line_nos").to_pylist()))
            for ids, numbers, sizes, hashes in _lines_of(iter([batch])):
                chosen = np.array([number in keep[doc_id] for doc_id, number in zip(ids.tolist(), numbers.tolist())])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes[chosen])], pa.int32()), pa.array(hashes[np.repeat(chosen, sizes)].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([pa.array(ids[chosen], pa.int64()), pa.array(numbers[chosen], pa.int32()), lists], ["of", "line_no", "hashes"])

    by_doc = wanted.groupBy(F.col("first.doc_id").alias("of")).agg(F.collect_set("first.line_no").alias("line_nos"))
    texts = _texts(docs).join(checked_broadcast(by_doc, 500_000)[0], F.col("doc_id") == F.col("of")).select("doc_id", "text", "line_nos")
    hashed = texts.mapInArrow(hash_lines, "of long, line_no int, hashes array<long>").select(F.struct(F.col("of").alias("doc_id"), "line_no").alias("place"), "hashes")
    return wanted.join(hashed.dropDuplicates(["place"]), F.col("first") == F.col("place")).select("words", "first", "hashes").checkpoint()


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` found."""
    gone = repeated.groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_set("line_no").alias("gone_lines"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("gone_lines", i))
    joined = docs.join(gone, F.col("doc_id") == F.col("gone_from"), "left")
    text = F.when(F.col("gone_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn("text", text).select(docs.columns)
