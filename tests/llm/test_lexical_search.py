import math
import random
import re
from collections import Counter

import pytest

from kandela.llm import lexical_search
from kandela.llm.lexical_search import search, terms_of

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({code: code + 32 for code in range(65, 91)})


def every_score(docs, queries, most=10):
    """Score every document for every query, without any grouping."""
    counted = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counted = [(doc_id, terms, terms.total()) for doc_id, terms in counted if terms]
    n_docs, n_terms = len(counted), sum(n for _, _, n in counted)
    holding = Counter(term for _, terms, _ in counted for term in terms)
    found = []
    for item_id, text in queries:
        scores = []
        for doc_id, terms, n in counted:
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if terms[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * (25 + 75 * n * n_docs // n_terms)))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id or 0))
        for rank, (score, has_id, doc_id) in enumerate(sorted(scores)[:most], 1):
            found.append((item_id, rank, doc_id if has_id else None, -score))
    return sorted(found, key=str)


def found_by(spark, docs, queries, most=10, partitions=3):
    documents = spark.createDataFrame([(*row, "x", 1) for row in docs], "doc_id long, text string, item_id string, score int")
    items = spark.createDataFrame(queries, "item_id long, text string")
    return sorted(map(tuple, search(documents.repartition(partitions), items, most).collect()), key=str)


def made_up(seed, n_docs, vocabulary, longest=60):
    source = random.Random(seed)
    weights = [1 / (place + 1) for place in range(vocabulary)]

    def text(length):
        return " ".join(f"W{place}" for place in source.choices(range(vocabulary), weights, k=length))

    return [(i, text(source.randint(0, longest))) for i in range(n_docs)], [(i, text(source.randint(1, 90))) for i in range(12)]


@pytest.mark.parametrize("vocabulary", [8, 400])
def test_equals_scoring_every_document(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(lexical_search, "GROUPED", 100)
    docs, queries = made_up(vocabulary, 500, vocabulary)
    docs += [(1000 + i, docs[3][1]) for i in range(30)]  # ties
    assert found_by(spark, docs, queries) == every_score(docs, queries)


def test_queries_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    docs, queries = made_up(1, 100, 50)
    assert found_by(spark, docs, queries, most=3) == every_score(docs, queries, most=3)


def test_odd_rows(spark):
    long_text = "needle " + "hay " * 300_000
    docs = [(1, None), (2, ""), (3, " .,;\n"), (None, "Needle in HAY"), (4, long_text), (5, "needle in hay"), (5, "needle in hay"), (6, "Ünï 9x")]
    queries = [(1, "needle"), (1, "needle"), (2, None), (3, "?!"), (4, "ünï"), (5, "Ünï 9X"), (6, "absent")]
    assert found_by(spark, docs, queries) == every_score(docs, queries[1:])


def test_empty_tables(spark):
    assert found_by(spark, [], [(1, "word")]) == []
    assert found_by(spark, [(1, "word")], []) == []


def test_terms():
    assert terms_of("Don't stop_at É9!".encode()) == ["don".encode(), b"t", b"stop", b"at", "É9".encode()]
