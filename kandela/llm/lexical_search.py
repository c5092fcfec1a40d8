"""Ranked lexical search: the best documents for each of a set of queries.

Every document is scored by its terms' rarity, its length and how often it has each term
(a BM25 score in whole numbers, so that equal documents score equally everywhere).

Most documents share a common word with most queries, so scoring every such pair would
take far more work than the few wanted ones need. For each query, a task groups its
documents by the set of query terms that they have, its presence mask. All documents of a
mask share an upper bound of their score. Masks are scored from the highest bound down,
until the next bound is below the worst of the best documents found so far.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandela.session import checkpoint_dir

#: UTF-8 bytes of query text that are searched for at once. Their terms are sent to every
#: task; more queries take further passes.
BLOCK_BYTES = 4_000_000
#: Occurrences of query terms, counted once per document, that a task groups at once.
GROUPED = 3_000_000
#: Terms that one step of the grouping tells apart.
MASK_BITS = 31
#: Percent of the length correction that every document gets, and that grow with its length.
LEAST_LENGTH, LENGTH_SHARE = 25, 75

# Terms are runs of ASCII letters, digits and all characters outside ASCII.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
_POSTINGS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "query int, doc_id long, score long"


@dataclass
class Query:
    """Numbers of a query's different terms and how often it has each of them."""

    terms: np.ndarray
    repeats: np.ndarray


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(_TERM_BYTES).split()


def search(docs: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring documents (``doc_id``, ``text``) for each query
    (``item_id``, ``text``): ``item_id, rank, doc_id, score``.

    Equal scores rank by ascending ``doc_id``, null first. Only scores above 0 count, so
    queries and documents without terms have no rows. Queries equal in id and text count
    once; different texts with one id are searched apart. Repeated documents are all
    ranked. Texts of any length are read whole.
    """
    spark = docs.sparkSession
    wanted = queries.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    folder = f"{checkpoint_dir(spark).rstrip('/')}/queries-{uuid.uuid4().hex}"
    # Written, since the blocks below must be the same ones whenever they are read.
    wanted.write.parquet(folder)
    found = None
    for block in _blocks(spark.read.parquet(folder)):
        part = _search_block(docs, block, most, queries.schema["item_id"].dataType.simpleString())
        found = part if found is None else found.unionByName(part)
    if found is None:
        empty = queries.select("item_id").where("false")
        return empty.select("item_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (("rank", "int"), ("doc_id", "long"), ("score", "long"))])
    return found


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries in lists of at most ``BLOCK_BYTES`` of text, or of one longer query."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], most: int, id_type: str) -> DataFrame:
    spark = docs.sparkSession
    numbers: dict[bytes, int] = {}
    searches = []
    for _, text in block:
        counted = Counter(terms_of(text))
        terms = np.array([numbers.setdefault(term, len(numbers)) for term in counted], np.int64)
        searches.append(Query(terms, np.array(list(counted.values()), np.int64)))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/postings-{uuid.uuid4().hex}"
    _postings(docs, numbers).write.parquet(folder)
    postings = spark.read.parquet(folder)
    n_docs, n_terms = postings.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    found = _best_of_tasks(postings, searches, weights, n_docs, n_terms or 1, most)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    ids = spark.createDataFrame([(number, item_id) for number, (item_id, _) in enumerate(block)], f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Number of terms of every document, and the query terms in it with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                counted = Counter(terms_of(text.as_py()))
                known = numbers.keys() & counted.keys()
                lengths.append(counted.total())
                terms.append([numbers[term] for term in known])
                counts.append([counted[term] for term in known])
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, _POSTINGS)


def _best_of_tasks(postings: DataFrame, searches: list[Query], weights: np.ndarray, n_docs: int, n_terms: int, most: int) -> DataFrame:
    """The best documents of every task for every query, as ``query, doc_id, score``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty((0, 3), np.int64)] * len(searches)
        for table in _joined(batches):
            part = _Part(table, weights, n_docs, n_terms)
            best = [part.best(query, most, known) for query, known in zip(searches, best)]
        found = np.concatenate(best)
        queries = np.repeat(np.arange(len(best), dtype=np.int32), [len(rows) for rows in best])
        ids = pa.array(found[:, 2], pa.int64(), mask=found[:, 1] == 0)
        yield pa.RecordBatch.from_arrays([pa.array(queries), ids, pa.array(-found[:, 0])], ["query", "doc_id", "score"])

    return postings.where("size(terms) > 0").mapInArrow(find, _FOUND)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Arrow batches put together until they have ``GROUPED`` postings."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch.column("terms").flatten())
        if size >= GROUPED:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


class _Part:
    """Documents that a task holds at once, with an index from query terms to them.

    Found documents are rows of three numbers that sort from the best to the worst: the
    negative score, whether there is an id, and the id.
    """

    def __init__(self, table: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        ids = table.column("doc_id").combine_chunks()
        self.ids = np.column_stack([ids.is_valid().to_numpy(False), ids.fill_null(0).to_numpy(False)]).astype(np.int64)
        lists = table.column("terms").combine_chunks()
        lengths = lists.value_lengths().to_numpy(False)
        terms, counts = lists.flatten().to_numpy(False), table.column("counts").combine_chunks().flatten().to_numpy(False).astype(np.int64)
        n = table.column("n").to_numpy()
        slowing = 8 * (LEAST_LENGTH + LENGTH_SHARE * n * n_docs // n_terms)
        scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + np.repeat(slowing, lengths)))
        order = np.argsort(terms, kind="stable")
        self.places, self.scores = np.repeat(np.arange(len(lengths)), lengths)[order], scores[order]
        self.terms, self.starts = np.unique(terms[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(order))
        self.highest = np.maximum.reduceat(self.scores, self.starts)

    def best(self, query: Query, most: int, known: np.ndarray) -> np.ndarray:
        """The best of these documents and the ``known`` ones."""
        at = np.searchsorted(self.terms, query.terms)
        here = at < len(self.terms)
        here[here] = self.terms[at[here]] == query.terms[here]
        at, repeats = at[here], query.repeats[here]
        masks, bounds = self._masks(at, self.highest[at] * repeats)
        order = np.argsort(-bounds, kind="stable")
        bounds, sizes = bounds[order], np.bincount(masks, minlength=len(bounds))[order]
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        ranks, reached = rank[masks], np.cumsum(sizes)
        done, size = 0, 8 * most
        while done < len(bounds):
            # Equal scores may still win by their id, so only a lower bound ends the search.
            worst = -known[-1, 0] if len(known) == most else 1
            if bounds[done] < worst:
                break
            upto = min(int(np.searchsorted(reached, (reached[done - 1] if done else 0) + size)) + 1, len(bounds))
            upto = min(upto, int(np.searchsorted(-bounds, -worst, side="right")))
            places = np.flatnonzero((ranks >= done) & (ranks < upto))
            scores = self._scored(places, at, repeats)
            found = np.column_stack([-scores, self.ids[places]])[scores > 0]
            known = np.concatenate([known, found])
            known = known[np.lexsort(known.T[::-1])][:most]
            done, size = upto, 2 * size
        return known

    def _masks(self, at: np.ndarray, highest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every document's presence mask, and the highest score that a document
        with each mask can have."""
        masks, bounds = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for first in range(0, len(at), MASK_BITS):
            some = at[first : first + MASK_BITS]
            bits = np.zeros(len(self.ids), np.int64)
            for bit, (start, end) in enumerate(zip(self.starts[some], self.ends[some])):
                bits[self.places[start:end]] |= 1 << bit
            different, masks = np.unique(masks << MASK_BITS | bits, return_inverse=True)
            present = different[:, None] >> np.arange(len(some)) & 1
            bounds = bounds[different >> MASK_BITS] + present @ highest[first : first + MASK_BITS]
        return masks, bounds

    def _scored(self, places: np.ndarray, at: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        """Whole scores of the documents at ascending ``places``."""
        total = np.zeros(len(places), np.int64)
        for start, end, times in zip(self.starts[at], self.ends[at], repeats):
            holding = self.places[start:end]
            found = np.minimum(np.searchsorted(holding, places), len(holding) - 1)
            total += np.where(holding[found] == places, self.scores[start:end][found] * times, 0)
        return total
