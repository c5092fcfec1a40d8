"""Counts of the quality rules equal those of a plain loop over words and lines."""

from __future__ import annotations

import random
import re

import pytest

from kandela.llm.quality_rules import judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 8)}
    seen, doubles = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            doubles += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubles, len(repeated), failed


def test_counts_match_a_plain_loop(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a b c d e f g h " * 30]
    for _ in range(150):
        words = [rng.choice(["a", "Bé", "c*", "|", "\x1cd", "ñ😀"]) for _ in range(rng.randrange(60))]
        if rng.random() < 0.5 and len(words) > 12:
            words += words[2 : 2 + rng.randrange(7, 12)]
        texts.append("".join(w + rng.choice([" ", "\n", "\t ", "\n\n"]) for w in words))
    rows = [(i, text, rng.choice(["en", None]), "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[7]], "doc_id long, text string, lang string, kept string")
    got = judge_documents(docs).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == counts(texts[row.doc_id])
        assert not (row.kept and row.base_failed)


def test_text_far_from_its_language_is_dropped(spark):
    """Made-up prose against the same words set in capitals and symbols."""
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "river", "of", "stones", "and", "bright", "to", "morning", "in"]) for _ in range(90))
    rows = [(i, prose(), "en") for i in range(40)] + [(99, prose().upper().replace(" ", "!!|$ "), "en")]
    kept = {row.doc_id: row.kept for row in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_words_of_another_language_or_no_sentences_are_dropped(spark):
    """Made-up English prose, with German prose and a list of nouns labelled as English."""
    rng = random.Random(3)
    nouns = ["river", "stones", "morning", "bread", "window", "garden", "paper", "winter"]
    mixed = lambda common, n=120: " ".join(rng.choice(common if rng.random() < 0.4 else nouns) for _ in range(n))
    english = ["the", "of", "and", "to", "in", "a", "is", "that"]
    rows = [(i, mixed(english), "en") for i in range(60)] + [(100 + i, mixed(["der", "die", "und", "von", "zu", "den"]), "de") for i in range(60)]
    rows += [(900, mixed(["der", "die", "und", "von", "zu", "den"]), "en"), (901, mixed(nouns), "en"), (902, mixed(nouns, 700), "en")]
    kept = {row.doc_id: row.kept for row in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(kept[i] for i in (900, 901, 902))
    assert sum(kept.values()) >= 118


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_and_null_tables(spark, rows):
    got = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert [row.kept for row in got] == [False] * len(rows)
