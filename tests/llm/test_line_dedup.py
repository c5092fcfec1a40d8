"""Repeated lines equal those found by comparing every pair of lines."""

from __future__ import annotations

import random

from kandela.llm.line_dedup import drop_repeated_lines, repeated_lines


def brute(docs):
    seen, out = {}, {}
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate((text or "").split("\n")):
            words = set(line.split())
            if not words:
                continue
            if words in seen.values():
                links = {(next(place for place, earlier in seen.items() if earlier == words), True)}
            else:
                links = {(place, False) for place, earlier in seen.items() if len(words & earlier) >= 0.8 * len(words | earlier)}
                seen[doc_id, line_no] = words
            if links:
                out[doc_id, line_no] = links
    return out


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    common = ["the", "of", "and", "in", "to"]
    bases = [[rng.choice(common + [f"w{rng.randrange(400)}"]) for _ in range(rng.choice([1, 2, 4, 6, 12, 24, 260]))] for _ in range(25)]
    docs = [(900, None), (901, ""), (902, "a b c d e\r\na b\tc  d e")]
    for doc_id in range(90):
        lines = []
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(bases))
            for _ in range(rng.choice([0, 0, 1, 2, 4, 25])):
                words[rng.randrange(len(words))] = rng.choice(common + [f"w{rng.randrange(900)}"])
            lines.append(" ".join(words))
        docs.append((doc_id, "\n".join(lines)))
    want = brute(docs)
    table = spark.createDataFrame([(*doc, "x", 1) for doc in docs + docs[5:6]], "doc_id long, text string, words string, line_no int")
    found = repeated_lines(table).checkpoint()
    links = sorted((r.doc_id, r.line_no, tuple(r.first), r.exact) for r in found.collect())
    assert links == sorted((*place, *link) for place, each in want.items() for link in each)
    assert len(want) > 50 and len(links) > len(want)

    kept = {row.doc_id: row.text for row in drop_repeated_lines(table, found).collect()}
    for doc_id, text in docs:
        lines = None if text is None else [line for i, line in enumerate(text.split("\n")) if (doc_id, i) not in want]
        assert kept[doc_id] == (None if lines is None else "\n".join(lines))


def test_short_lines_are_compared_too(spark):
    docs = spark.createDataFrame([(1, "Read more\n\nHome"), (2, "Home\n\nabout us here now\nRead more"), (3, "about us here now then")], "doc_id long, text string")
    found = {(row.doc_id, row.line_no, row.exact, *row.first) for row in repeated_lines(docs).collect()}
    assert found == {(2, 0, True, 1, 2), (2, 3, True, 1, 0), (3, 0, False, 2, 2)}


def test_a_line_is_linked_to_every_similar_one(spark):
    """The third line resembles both others, which don't resemble each other."""
    docs = spark.createDataFrame([(1, "a b c d e f g h x"), (2, "a b c d e f g y z"), (3, "a b c d e f g x y")], "doc_id long, text string")
    found = sorted((row.doc_id, row.first.doc_id, row.exact) for row in repeated_lines(docs).collect())
    assert found == [(3, 1, False), (3, 2, False)]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
