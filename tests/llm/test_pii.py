"""Entities found by the linear searches equal those of the plain patterns, and a term
that only ever stands near one address is found. All addresses and numbers are made up."""

from __future__ import annotations

import math
import random
import re
import time

from kandela.llm.pii import find_entities, find_personal_data, redact, revealing_terms, sanitise

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    out = {}
    for kind, pattern in PLAIN.items():
        out[kind] = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            valid = {
                "email": True, "ip": all(int(part) <= 255 for part in m[0].split(".")) if kind == "ip" else None,
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            if valid:
                out[kind].append(m.span())
    return out


def test_searches_equal_the_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "b_", "@", "@", ".", ".", "-", "+", "+4", " ", "é", "1", "22", "255", "007", "4111 1111 1111 1111", "(3)", "x@y.de", "10.0.0.1"]
    for _ in range(40_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(16)))
        assert find_entities(text) == plain(text), text


def test_long_runs_take_linear_time():
    began = time.time()
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "a@" * 150_000, "+1" * 150_000, "a" * 300_000 + "@b.c"):
        find_entities(text)
    assert time.time() - began < 10


def test_revealing_terms_are_marked(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["river", "stone", "cloud", "paper", "green", "walks", "under", "quiet"])
    some = lambda n: " ".join(word() for _ in range(n))
    rows = [f"{some(3)} place{i} zorbo day{i} zorbo.k@example.com at{i} by{i} {some(3)}" for i in range(60)]
    rows += [f"{some(5)} someone wrote to user{i}@example.com {some(4)}" for i in range(40)]
    rows += [f"yesterday Zorbo slept {some(3)}", None, "", rows[-1]]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "doc_id long, text string, spans string")
    spans = {row.doc_id: [tuple(span) for span in row.spans] for row in find_personal_data(docs).collect()}
    assert len(spans) == len(rows)
    assert spans[100] == [("term", 10, 15)]
    assert redact(rows[100], spans[100]).startswith("yesterday <term> slept")
    assert [kind for kind, _, _ in spans[0]][:1] == ["email"] and ("term") in [kind for kind, _, _ in spans[0]]
    assert [kind for kind, _, _ in spans[70]] == ["email"]
    assert spans[101] == spans[102] == []


def test_a_term_common_elsewhere_reveals_nothing(spark):
    rows = [f"word{i} zorbo m{i} zorbo.k@example.com on{i} day{i}" for i in range(6)]
    rows += [f"user{i}@example.com wrote about stones and rivers" for i in range(40)]
    rows += [f"number{i} of the zorbo fruit is ripe" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    spans = {row.doc_id: [span.kind for span in row.spans] for row in find_personal_data(docs).collect()}
    assert spans[100] == [] and "email" in spans[0]


def test_copies_reveal_nothing_more(spark):
    docs = spark.createDataFrame([(i, "the zorbo mailed zorbo.k@example.com about stones") for i in range(50)], "doc_id long, text string")
    assert all([span.kind for span in row.spans] == ["email"] for row in find_personal_data(docs).collect())
    assert find_personal_data(docs.limit(0)).count() == 0


def test_a_name_in_a_fixed_signature_is_marked(spark):
    """The words around the address are always the same; the texts above it differ."""
    rng = random.Random(5)
    body = lambda i: " ".join(f"w{rng.randrange(500)}" for _ in range(40))
    rows = [f"{body(i)} Best regards, Jana Dorn jdorn@corp.example Sales Manager" for i in range(30)]
    rows += [f"{body(i)} best regards, the sales manager" for i in range(200)] + ["I met Jana yesterday", None]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(rows)], "doc_id long, text string, term string")
    clean = {row.doc_id: row.text for row in sanitise(docs).collect()}
    assert clean[0].endswith("Best regards, <term> <term> <email> Sales Manager")
    assert clean[230] == "I met <term> yesterday" and clean[231] is None and clean[100] == rows[100]


def test_disclosure_equals_a_count_of_all_texts(spark):
    rng = random.Random(6)
    people = [f"p{i}@example.com" for i in range(6)]
    rows = []
    for i in range(300):
        words = [f"w{rng.randrange(3000)}" for _ in range(30)]
        for k in rng.sample(range(6), rng.choice([0, 0, 1, 2])):
            words += [people[k]] + [f"nick{k}"] * (rng.random() < 0.9) + [f"team{k % 3}"]
        words += [f"nick{rng.randrange(6)}"] * (rng.random() < 0.02)
        rng.shuffle(words)
        rows.append(" ".join(words))
    texts = [(set(find) & set(people), {w for w in find if "@" not in w}) for find in map(str.split, rows)]
    want = {}
    for person in people:
        information = -math.log(sum(person in held for held, _ in texts) / len(texts))
        for term in set().union(*(words for _, words in texts)):
            together = sum(person in held and term in words for held, words in texts)
            if together >= 5:
                disclosure = 1 + math.log(together / sum(term in words for _, words in texts)) / information
                if disclosure >= 0.7:
                    want[term] = max(want.get(term, 0), disclosure)
    got = {row.term: row.disclosure for row in revealing_terms(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), limit=0.7).collect()}
    assert got.keys() == want.keys() and len(want) >= 3
    assert all(abs(got[term] - want[term]) < 1e-9 for term in want)
