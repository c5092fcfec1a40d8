"""Benchmark passages found by winnowing equal those of a brute-force search."""

from __future__ import annotations

import random
import re

from kandela.llm.decontamination import find_benchmark_passages, index_items, match, words_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        item_words = split(item)
        n = min(10, len(item_words))
        windows = {tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def made_up_rows(seed):
    """Short invented texts over few words, so that windows repeat within and across them."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "B", "ç1", "dd", "É", "x9"])
    text = lambda n: rng.choice([" ", "\n", "--"]).join(word() for _ in range(n))
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 25]) + 3 * (seed % 2))) for i in range(6)] + [(6, None), (7, "")]
    docs = [text(rng.randrange(40)) for _ in range(20)]
    docs += [f"{text(5)} {items[3][1]} {text(4)} {items[5][1]}" for _ in range(5)]
    return docs, items


def test_matches_brute_force_on_random_texts():
    for seed in range(60):
        docs, items = made_up_rows(seed)
        index = index_items([(str(i), None if t is None else t.encode()) for i, t in items])
        got = match(index, [words_of(d.encode()) for d in docs])
        for doc, (hits, found) in zip(docs, got):
            covered = sum(end - start for start, end in zip(hits[::2], hits[1::2]))
            assert (len(split(doc)), covered, sorted(found)) == brute(doc, items)


def test_blocks_nulls_and_clashing_columns(spark):
    docs, items = made_up_rows(3)
    docs += [None, "", docs[-1]]
    table = spark.createDataFrame([(i, d, "x", 1) for i, d in enumerate(docs)], "doc_id long, text string, hits string, items int")
    benchmark = spark.createDataFrame([*items, items[5]], "item_id long, text string")
    for block_bytes in (1_000_000, 30):
        rows = find_benchmark_passages(table, benchmark, block_bytes).collect()
        assert len(rows) == len(docs)
        for row in rows:
            covered = sum(end - start for start, end in zip(row.hits[::2], row.hits[1::2]))
            assert (row.n_words, covered, row["items"]) == brute(docs[row.doc_id], items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).collect() == [(1, 2, [], [])]
    assert find_benchmark_passages(docs.limit(0), none).count() == 0
