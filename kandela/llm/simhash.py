"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; texts that share most of their word shingles get fingerprints
that differ in few bits. Fingerprints within the radius are found with BK-trees, whose
nodes keep their children by Hamming distance: a search compares a node and follows only
the edges whose distance is within the radius of that comparison.

One tree over a whole corpus would have to be sent to every machine. Instead the
fingerprint is cut into blocks, and every choice of ``radius`` blocks to leave out gives
one shard key made of the others. Two fingerprints within the radius differ in at most
that many blocks, so some choice puts them into the same shard. At the default radius of
two bits and eight blocks, members of a shard share 48 bits, so no shard can hold more
than 65,536 different fingerprints, however many copies a corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from kandela.llm.components import connected_components
from kandela.session import checkpoint_dir

HASH_SEED = 42
BITS = 64
#: (query, node) pairs that a tree search holds at once.
FRONTIER = 4_000_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text, as an unsigned number.

    A-Z are lower-cased and words end at ASCII white space. Each bit is set when more
    than half of the shingles' hashes have it; repeated shingles count each time. A text
    shorter than a shingle is one shingle; one without words, or null, gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = len(words) - shingle + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the same 64 bits) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, blocks: int = 8) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns
    ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of the
    group, for every row, repeated rows included. A row without an id is grouped like
    any other but never names a group; a group of such rows only has a null
    ``component_id``.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    links = _links_in_shards(distinct.where("first_doc is not null"), radius, blocks)
    stars = connected_components(links)
    groups = distinct.join(stars, distinct.first_doc == stars.node, "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links_in_shards(distinct: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` between documents that connect what is within the radius."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [(1 << BITS) - 1 - sum(left_out) for left_out in combinations(parts, radius)]
    keys = [
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> 63 else mask)).alias("rest"))
        for i, mask in enumerate(masks)
    ]
    shards = (
        distinct.withColumn("shard", F.explode(F.array(*keys)))
        .groupBy("shard")
        .agg(F.collect_list(F.struct("fingerprint", "first_doc")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = np.diff(members.offsets.to_numpy())
            flat = members.flatten()
            prints = flat.field("fingerprint").to_numpy().view(np.uint64)
            docs = flat.field("first_doc").to_numpy()
            root = linked_to(prints, np.repeat(np.arange(len(sizes)), sizes), radius)
            moved = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(docs[moved]), pa.array(docs[root[moved]])], ["a", "b"])

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    return shards.mapInArrow(link, schema)


def linked_to(prints: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the position of one member of its linked group in its tree.

    ``tree`` numbers the BK-tree that each fingerprint belongs to, in ascending order;
    fingerprints of one tree are distinct.
    """
    label = np.arange(len(prints))
    for a, b in _search(prints, tree, radius):
        while True:
            low = np.minimum(label[a], label[b])
            changed = (label[a] != low) | (label[b] != low)
            if not changed.any():
                break
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            label = label[label]
    while (label != label[label]).any():
        label = label[label]
    return label


def _build(prints: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grow all trees level by level. Returns the nodes below roots and their slots
    (parent and edge distance as one number), sorted by slot."""
    waiting = np.flatnonzero(roots != np.arange(len(prints)))
    at = roots[waiting]
    nodes, slots = [], []
    while len(waiting):
        slot = at * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[at])
        taken, first, of = np.unique(slot, return_index=True, return_inverse=True)
        nodes.append(waiting[first])
        slots.append(taken)
        rest = np.ones(len(waiting), bool)
        rest[first] = False
        at, waiting = waiting[first][of][rest], waiting[rest]
    if not nodes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    slots = np.concatenate(slots)
    order = np.argsort(slots)
    return np.concatenate(nodes)[order], slots[order]


def _search(prints: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Look every fingerprint up in its own tree; yields positions of linked pairs."""
    if not len(prints):
        return
    starts = np.flatnonzero(np.r_[True, tree[1:] != tree[:-1]])
    sizes = np.diff(np.r_[starts, len(tree)])
    roots = np.repeat(starts, sizes)
    nodes, slots = _build(prints, roots)
    # A query can meet every node of its tree, so slices of queries are cut by that sum.
    slices = np.cumsum(np.repeat(sizes, sizes)) // FRONTIER
    cuts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1], True])
    for low, high in zip(cuts, cuts[1:]):
        query = np.arange(low, high)
        node = roots[low:high]
        while len(query):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            hit = (distance <= radius) & (query > node)
            if hit.any():
                yield query[hit], node[hit]
            first = np.searchsorted(slots, node * (BITS + 1) + np.maximum(distance - radius, 0))
            last = np.searchsorted(slots, node * (BITS + 1) + np.minimum(distance + radius, BITS), side="right")
            count = last - first
            query = np.repeat(query, count)
            node = nodes[np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())]
