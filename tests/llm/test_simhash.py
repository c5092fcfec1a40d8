"""Fingerprints against a bit-by-bit definition, and groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kandela.llm import simhash
from kandela.llm.components import connected_components
from kandela.llm.simhash import fingerprint, linked_to, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["Ab", "c", "É", " ", "\n", "\x1f", " ", " d "]) for _ in range(rng.randrange(40)))
        assert fingerprint(text.encode()) == plain_fingerprint(text)
    assert fingerprint(None) == fingerprint(b" \n") == 0


@pytest.mark.parametrize("frontier", [1, 4_000_000])
def test_tree_search_finds_every_link(monkeypatch, frontier):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    rng = np.random.default_rng(0)
    for _ in range(20):
        parts = [rng.permutation(np.unique(rng.integers(0, 1 << 12, size))) for size in rng.integers(1, 60, 4)]
        prints, tree = np.concatenate(parts).astype(np.uint64), np.repeat(np.arange(4), [len(part) for part in parts])
        near = (np.bitwise_count(prints[:, None] ^ prints) <= 2) & (tree[:, None] == tree)
        want = np.arange(len(prints))
        for _ in range(len(prints)):
            want = np.array([want[row].min() for row in near])
        assert (linked_to(prints, tree, 2) == want).all()


def test_groups_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice("alpha beta gamma delta omega".split()) + str(rng.randrange(50)) for _ in range(60)) for _ in range(8)]
    rows = [(i, rng.choice(base)) for i in range(40)]
    for i in range(40, 90):  # near copies
        words = rng.choice(base).split()
        words[rng.randrange(60)] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(90, None), (91, ""), (92, "one"), (93, "One ")]
    docs = spark.createDataFrame([(*row, "x") for row in [*rows, rows[3]]], "doc_id long, text string, fingerprint string")
    want = plain_groups({i: plain_fingerprint(text) for i, text in rows})
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {row.doc_id: row.component_id for row in got} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_and_hubs_are_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000), (None, 3)]
    random.Random(1).shuffle(links)
    got = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1300)}
