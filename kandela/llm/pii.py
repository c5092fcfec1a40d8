"""Find personal data in texts, and the terms that give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers.
A term can still reveal one of them, as a customer's nickname reveals their address. How
strongly is measured over the whole corpus: if knowing the term gives most of the
information needed to name the entity, its disclosure is near 1:

    disclosure = 1 - log p(entity | term) / log p(entity)

Both probabilities are shares of texts. One text stands for all its near copies, so a
document that was copied a thousand times reveals no more than a single one. A term may
stand anywhere in a text, except within an entity. Terms at or above the limit are marked
wherever they occur, and ``sanitise`` replaces them by their kind like the entities.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kandela.llm.simhash import near_duplicates
from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Different texts that must hold both a term and an entity to say anything about them.
LEAST_TEXTS = 5
DISCLOSURE_LIMIT = 0.9
#: Terms that are looked for at once; with more, the texts are read once for each block.
BLOCK_TERMS = 200_000
#: Keys that are sent to every task at most; with more, tables are joined by shuffling.
SENT_KEYS = 500_000

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"\w+")

Span = tuple[int, int]


def find_emails(text: str) -> Iterator[Span]:
    """Start from each @ with a domain, so that long runs of letters cost nothing."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        # Only what can belong to the name before the @ is looked at, in growing steps.
        at, step = domain.start(), 64
        while True:
            before = text[max(done, at - step) : at]
            name = len(before) - len(before.rstrip(_LOCAL_PART))
            if name < len(before) or at - step <= done:
                break
            step *= 4
        if name:
            yield at - name, domain.end()
            done = domain.end()


def find_addresses(text: str) -> Iterator[Span]:
    """Runs of dotted numbers, taken four at a time; each part is at most 255."""
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        start = run.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                yield start, end
            start = end + 1


def find_cards(text: str) -> Iterator[Span]:
    for found in _DIGITS.finditer(text):
        digits = [int(c) for c in found[0] if c not in " -"] if found.end() - found.start() < 40 else []
        if 13 <= len(digits) <= 19:
            doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            if (sum(doubled) + sum(digits[-1::-2])) % 10 == 0:
                yield found.span()


def find_phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            yield found.span()


_FINDERS = dict(zip(KINDS, (find_emails, find_addresses, find_cards, find_phones)))


def find_entities(text: str) -> dict[str, list[Span]]:
    """Spans of each kind in code points, end exclusive; those of one kind don't overlap."""
    return {kind: list(find(text)) for kind, find in _FINDERS.items()}


def _words(text: str) -> set[str]:
    return {word.lower() for word in _TERM.findall(text) if not word.isdigit()}


def _without_entities(text: str) -> str:
    """The text with its entities blanked, so that all other words keep their places."""
    out, done = [], 0
    for start, end in sorted(span for spans in find_entities(text).values() for span in spans):
        if end > done:
            out += [text[done : max(start, done)], " " * (end - max(start, done))]
            done = end
    return "".join([*out, text[done:]])


def _entities_in(texts: DataFrame) -> DataFrame:
    """``copy`` and ``entity`` (a hash) for every entity of every text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies, entities = [], []
            for copy, text in zip(batch.column("copy").to_pylist(), batch.column("text").to_pylist()):
                found = {xxh64_intdigest(text[start:end].lower()) >> 1 for spans in find_entities(text).values() for start, end in spans}
                copies += [copy] * len(found)
                entities += found
            yield pa.RecordBatch.from_arrays([pa.array(copies, pa.int64()), pa.array(entities, pa.int64())], ["copy", "entity"])

    return texts.mapInArrow(find, "copy long, entity long")


def _terms_in(texts: DataFrame) -> DataFrame:
    """``copy`` and ``term`` for every word outside entities."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for copy, text in zip(batch.column("copy").to_pylist(), batch.column("text").to_pylist()):
                found = list(_words(_without_entities(text)))
                yield pa.RecordBatch.from_arrays([pa.array([copy] * len(found), pa.int64()), pa.array(found, pa.string())], ["copy", "term"])

    return texts.mapInArrow(find, "copy long, term string")


def _count_texts(texts: DataFrame, wanted: Broadcast) -> DataFrame:
    """``term`` and the ``weight`` of all texts that hold it, one row for each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for text, weight in zip(batch.column("text").to_pylist(), batch.column("weight").to_pylist()):
                if not wanted.value.isdisjoint(_words(text)):
                    for term in wanted.value & _words(_without_entities(text)):
                        totals[term] += weight
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.float64())], ["term", "weight"])

    return texts.select("text", "weight").mapInArrow(count, "term string, weight double")


def revealing_terms(docs: DataFrame, limit: float = DISCLOSURE_LIMIT, least: int = LEAST_TEXTS) -> DataFrame:
    """``term`` and ``disclosure``, its highest for any entity, of all terms that reach the limit.

    Entities in fewer than ``least`` different texts are left out before any words are
    read. What remains is joined by text: a text with many such entities and many words
    gives a row for each pair of them, but words too common to reveal any entity are gone
    by then.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("copy"), "text")
    groups = near_duplicates(texts.withColumnRenamed("copy", "doc_id")).groupBy(F.col("doc_id").alias("of"), "component_id").count().checkpoint()
    total = max(groups.where("of = component_id").count(), 1)
    # Only one text of each group is read; its exact copies share its weight.
    share = F.when(F.col("of") == F.col("component_id"), 1 / F.col("count")).otherwise(0.0)
    copied = checked_broadcast(groups.where("count > 1 or of <> component_id").select("of", share.alias("share")), SENT_KEYS)[0]
    texts = texts.join(copied, F.col("copy") == F.col("of"), "left").select("copy", "text", F.coalesce("share", F.lit(1.0)).alias("weight")).where("weight > 0")

    mentions = _entities_in(texts.select("copy", "text")).distinct().checkpoint()
    information = F.greatest(-F.log(F.col("texts") / total), F.lit(1e-9))
    entities = mentions.groupBy("entity").agg(F.count("*").alias("texts")).where(F.col("texts") >= least)
    # A term in more texts than this can't reach the limit, even if it is in all of the entity's.
    reach = F.col("texts") * F.exp((1 - limit) * F.col("information")) + 1e-6
    entities = entities.withColumn("information", information).select("entity", "information", reach.alias("reach")).checkpoint()
    known = mentions.join(checked_broadcast(entities, SENT_KEYS)[0], "entity").checkpoint()

    nearby = texts.select("copy", "text").join(checked_broadcast(known.select("copy").distinct(), SENT_KEYS)[0], "copy", "left_semi")
    words = _terms_in(nearby).distinct().checkpoint()
    counts = words.groupBy("term").agg(F.count("*").alias("of_term")).where(F.col("of_term") >= least)
    counts = counts.where(F.col("of_term") <= (entities.agg(F.max("reach")).first()[0] or 0))
    pairs = words.join(counts, "term").join(known, "copy").where("of_term <= reach")
    pairs = pairs.groupBy("entity", "term").agg(F.count("*").alias("together"), F.first("information").alias("information"), F.first("of_term").alias("of_term"))
    suspects = pairs.where((F.col("together") >= least) & (_disclosure("of_term") >= limit)).checkpoint()

    # So far only texts with entities were counted; other texts can lower a term's disclosure.
    everywhere = reduce(DataFrame.unionByName, [_count_texts(texts, block) for block in _sent_blocks(suspects)])
    everywhere = everywhere.groupBy("term").agg(F.round(F.sum("weight")).alias("everywhere"))
    final = suspects.join(everywhere, "term").withColumn("disclosure", _disclosure("everywhere")).where(F.col("disclosure") >= limit)
    return final.groupBy("term").agg(F.max("disclosure").alias("disclosure")).checkpoint()


def _disclosure(of_term: str) -> Column:
    """Share of an entity's information that a term gives."""
    return 1 + F.log(F.col("together") / F.col(of_term)) / F.col("information")


def _sent_blocks(terms: DataFrame) -> list[Broadcast]:
    """The different terms in sets of about ``BLOCK_TERMS``, at least one, sent to all tasks."""
    distinct = terms.select("term").distinct().checkpoint()
    blocks = 1 + distinct.count() // BLOCK_TERMS
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    return [terms.sparkSession.sparkContext.broadcast(frozenset(row.term for row in distinct.where(block == i).collect())) for i in range(blocks)]


_SPAN = "array<struct<kind: string, start: int, end: int>>"


def personal_spans(text: Column, terms: DataFrame) -> Column:
    """Spans (kind, start, end) of a text's entities and of the given ``term`` rows.

    They are ordered by kind (``email``, ``ip``, ``card``, ``phone``, then ``term``) and
    start, in code points with exclusive ends. Null and empty texts have none.
    """

    @F.pandas_udf(_SPAN)
    def entities(texts: pd.Series) -> pd.Series:
        return pd.Series([[(kind, *span) for kind, spans in find_entities(text or "").items() for span in spans] for text in texts], dtype=object)

    def occurrences(block: Broadcast) -> Column:
        @F.pandas_udf(_SPAN)
        def find(texts: pd.Series) -> pd.Series:
            found = []
            for text in texts:
                some = block.value and text and not block.value.isdisjoint(_words(text))
                found.append([("term", *m.span()) for m in _TERM.finditer(_without_entities(text)) if m[0].lower() in block.value] if some else [])
            return pd.Series(found, dtype=object)

        return find(text)

    return F.concat(entities(text), F.array_sort(F.concat(*map(occurrences, _sent_blocks(terms)))))


def find_personal_data(docs: DataFrame, limit: float = DISCLOSURE_LIMIT, least: int = LEAST_TEXTS) -> DataFrame:
    """``doc_id`` and ``spans`` (see ``personal_spans``) for every row of ``docs``.

    Repeated rows get the same spans, very long texts are searched whole, and columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select("doc_id", personal_spans(F.col("text"), revealing_terms(docs, limit, least)).alias("spans"))


def sanitise(docs: DataFrame, limit: float = DISCLOSURE_LIMIT, least: int = LEAST_TEXTS) -> DataFrame:
    """``docs`` with personal data and revealing terms in ``text`` replaced by their kind.
    Null texts stay null; all other columns stay as they are."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if text is None else redact(text, [tuple(span.values()) for span in each]) for text, each in zip(texts, spans)], dtype=object)

    text = replace(F.col("text"), personal_spans(F.col("text"), revealing_terms(docs, limit, least)))
    return docs.withColumn("text", text)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each span by its kind in angle brackets; of overlapping ones, the first."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
            done = end
    return "".join([*out, text[done:]])
