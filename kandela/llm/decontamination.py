"""Find passages of benchmark items inside training documents by winnowing.

Both sides are hashed in runs of five words. Of every six consecutive runs, which cover
ten words, only the one with the smallest hash is kept as a fingerprint. Equal ten-word
windows have equal runs, so they keep the same fingerprint: no shared passage of ten
words or more is missed, while most runs never have to be looked up. Each shared
fingerprint is then extended to the ten-word windows around it, which are compared word
by word with the benchmark.

The benchmark is indexed in blocks of bounded size. Every block is sent to the workers
and all documents are matched against it where they lie, so documents aren't shuffled
and a passage that half the corpus shares costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
RUN = 5
KEPT_OF = WINDOW - RUN + 1
#: Bytes of benchmark text in one block; its index takes about twenty times as much.
BLOCK_BYTES = 4_000_000
#: Document words that are matched at once.
CHUNK_WORDS = 200_000

_LETTERS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of digits, a-z and non-ASCII characters."""
    return (text or b"").translate(_LETTERS).split()


def _run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, from the words' own random codes."""
    out = np.zeros(max(len(codes) - length + 1, 0), np.uint64)
    for i in range(length):
        out = out * _BASE + codes[i : i + len(out)]
    return out


def _kept_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed fingerprints: positions and hashes of the runs kept."""
    hashes = _run_hashes(codes, RUN)
    n = len(hashes) - KEPT_OF + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least, at = hashes[:n].copy(), np.arange(n)
    for i in range(1, KEPT_OF):
        later = hashes[i : i + n]
        lower = later <= least
        least[lower] = later[lower]
        at[lower] = np.flatnonzero(lower) + i
    at = np.unique(at)
    return at, hashes[at]


@dataclass(frozen=True)
class Windows:
    """Distinct windows of one length, sorted by hash, with the items that have each."""

    hashes: np.ndarray
    words: np.ndarray  # one row of word numbers for each window
    first: np.ndarray  # where each window's items begin in ``items``; one more at the end
    items: np.ndarray


@dataclass(frozen=True)
class BenchmarkIndex:
    vocabulary: dict[bytes, int]
    codes: np.ndarray  # a random number for each word; word 0 stands for any other
    fingerprints: np.ndarray
    windows: dict[int, Windows]
    item_ids: list[str | None]


def index_items(items: list[tuple[str | None, bytes | None]]) -> BenchmarkIndex:
    """Index (id, text) pairs. An item shorter than the window is one window itself."""
    vocabulary: dict[bytes, int] = {}
    numbered = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)], np.int64) for _, text in items]
    codes = np.random.default_rng(7).integers(0, 2**64, len(vocabulary) + 1, np.uint64)
    rows: dict[int, list[np.ndarray]] = {}
    owners: dict[int, list[np.ndarray]] = {}
    kept = [np.zeros(0, np.uint64)]
    for item, words in enumerate(numbered):
        length = min(WINDOW, len(words))
        if length:
            views = np.lib.stride_tricks.sliding_window_view(words, length)
            rows.setdefault(length, []).append(views)
            owners.setdefault(length, []).append(np.full(len(views), item))
            kept.append(_kept_runs(codes[words])[1])
    windows = {}
    for length in rows:
        every, owner = np.concatenate(rows[length]), np.concatenate(owners[length])
        hashes = _run_hashes(codes[every].ravel(), length)[::length]
        pairs = np.unique(np.rec.fromarrays([hashes, owner, np.arange(len(owner))], names="hash,item,row"))
        pairs = pairs[np.r_[True, (pairs["hash"][1:] != pairs["hash"][:-1]) | (pairs["item"][1:] != pairs["item"][:-1])]]
        distinct, first = np.unique(pairs["hash"], return_index=True)
        windows[length] = Windows(distinct, every[pairs["row"][first]], np.r_[first, len(pairs)], pairs["item"])
    return BenchmarkIndex(vocabulary, codes, np.unique(np.concatenate(kept)), windows, [item_id for item_id, _ in items])


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Where ``values`` stand in ``ordered``; -1 for those absent."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _occurrences(index: BenchmarkIndex, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window length: where benchmark windows begin in ``words``, and which."""
    codes = index.codes[words]
    for length, windows in index.windows.items():
        if length == WINDOW:
            at, hashes = _kept_runs(codes)
            shared = at[_is_in(hashes, index.fingerprints) >= 0]
            starts = np.unique((shared[:, None] - np.arange(KEPT_OF)).ravel())
            starts = starts[(starts >= 0) & (starts <= len(words) - WINDOW)]
        else:  # too short to be sure of a fingerprint: look every position up
            starts = np.arange(max(len(words) - length + 1, 0))
        if not len(starts):
            continue
        if length == WINDOW:
            found = _is_in(_run_hashes(codes[starts[:, None] + np.arange(length)].ravel(), length)[::length], windows.hashes)
        else:
            found = _is_in(_run_hashes(codes, length), windows.hashes)
        starts, found = starts[found >= 0], found[found >= 0]
        same = (words[starts[:, None] + np.arange(length)] == windows.words[found]).all(1)
        yield length, starts[same], found[same]


def match(index: BenchmarkIndex, texts: list[list[bytes]]) -> list[tuple[list[int], list[str]]]:
    """For each document's words: the positions hit, as [start, end) pairs one after the
    other, and the ids of the items found."""
    # Documents lie one after the other, parted by a word that no item has.
    lengths = np.array([len(words) + 1 for words in texts], np.int64)
    first = np.r_[0, np.cumsum(lengths)]
    number = index.vocabulary.get
    flat = np.zeros(first[-1], np.int64)
    for start, words in zip(first, texts):
        flat[start : start + len(words)] = [number(word, 0) for word in words]
    edge = np.zeros(len(flat) + 1, np.int64)
    owned = [np.zeros((0, 2), np.int64)]
    for length, starts, found in _occurrences(index, flat):
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + length, -1)
        windows = index.windows[length]
        doc = np.searchsorted(first, starts, side="right") - 1
        pairs = np.unique(np.stack([doc, found], 1), axis=0)
        count = windows.first[pairs[:, 1] + 1] - windows.first[pairs[:, 1]]
        place = np.repeat(windows.first[pairs[:, 1]] - np.r_[0, np.cumsum(count)[:-1]][: len(count)], count) + np.arange(count.sum())
        owned.append(np.stack([np.repeat(pairs[:, 0], count), windows.items[place]], 1))
    out: list[tuple[list[int], list[str]]] = [([], []) for _ in texts]
    change = np.diff(np.r_[0, edge.cumsum() > 0].astype(np.int8))
    bounds = np.flatnonzero(change)  # begins and ends take turns
    for doc, position in zip(np.searchsorted(first, bounds[::2], side="right") - 1, range(0, len(bounds), 2)):
        out[doc][0].extend((bounds[position : position + 2] - first[doc]).tolist())
    for doc, item in np.unique(np.concatenate(owned), axis=0).tolist():
        if index.item_ids[item] is not None:
            out[doc][1].append(index.item_ids[item])
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``hits`` and ``items`` for every row of ``docs``.

    ``hits`` lists the word positions covered by benchmark windows as start and end
    (exclusive) pairs in one array; ``items`` the ids of the items those windows come
    from, as distinct strings in order. Null and empty texts have no words and no hits. Null and
    empty items match nothing; an item without an id is matched but not listed. Repeated
    documents each get a row, repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + int(size) // block_bytes
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    found = found.withColumn("n_words", F.lit(0).cast("long"))
    for block in range(blocks):
        rows = items.where(F.col("block") == block).collect()  # about block_bytes of text
        found = _match_block(found, index_items([(row.item_id, row.text) for row in rows]), last=block == blocks - 1)
    return found.select("doc_id", "n_words", "hits", F.array_sort("items").alias("items"))


def _match_block(docs: DataFrame, index: BenchmarkIndex, last: bool) -> DataFrame:
    """Add what one block of the benchmark finds to each document's hits and items. The
    texts are handed on for the next block, if there is one."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, chunk, held, n_words = [], [], 0, []
            for text in batch.column("text").to_pylist():
                chunk.append(words_of(text))
                n_words.append(len(chunk[-1]))
                held += len(chunk[-1])
                if held >= CHUNK_WORDS:
                    results += match(shared.value, chunk)
                    chunk, held = [], 0
            results += match(shared.value, chunk)
            hits = [_joined(old, new) for old, (new, _) in zip(batch.column("hits").to_pylist(), results)]
            items = [sorted({*old, *new}) for old, (_, new) in zip(batch.column("items").to_pylist(), results)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.nulls(len(batch), pa.binary()) if last else batch.column("text"),
                    pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string())), pa.array(n_words, pa.int64()),
                ],
                ["doc_id", "text", "hits", "items", "n_words"],
            )

    return docs.mapInArrow(scan, f"doc_id {kind}, text binary, hits array<int>, items array<string>, n_words long")


def _joined(old: list[int], new: list[int]) -> list[int]:
    """Union of two lists of [start, end) pairs."""
    if not old or not new:
        return old or new
    out: list[int] = []
    for start, end in sorted([*zip(old[::2], old[1::2]), *zip(new[::2], new[1::2])]):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out
