"""Find the licence of every file, from its own text or from the directories above it.

Passages of files are compared with licence texts by the cosine of their TF-IDF vectors.
A passage is a line, a paragraph, a run of paragraphs (such as the header of a source
file) or the whole text, so line breaks and comment marks don't matter. The licence texts
are cut in the same way. Document frequencies of all words come from the whole corpus, so
words that every text has count for little.

A passage can only reach the threshold if it has one of the heaviest words of a licence
text: the other words together are too light. Those anchor words sort out most files
before anything is compared.

A file without a licence takes that of the nearest directory above it that holds a
licence file. All of it is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandela.llm.license_texts import TEMPLATES
from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

SIMILAR_FROM = 0.75
#: Names of files whose licence holds for their directory and those below it.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|copyright)\b[^/]*$"
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
#: A line without letters and digits ends a paragraph, even if it has comment marks.
_BLANK_LINE = r"\n[^A-Za-z0-9\n]*\n"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _cut_templates(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Counter]]:
    """Word counts of each licence text and of each of its paragraphs."""
    return [
        (license_id, Counter(re.findall(_WORD, part.lower())))
        for license_id, text in templates
        for part in dict.fromkeys([text.strip(), *re.split(_BLANK_LINE, text.strip())])
    ]


def _passages(files: DataFrame, anchors: Column) -> DataFrame:
    """``path``, ``words`` and ``passage`` (a hash of the words) of all passages with an anchor word."""
    texts = files.where(F.arrays_overlap(_words(F.col("text")), anchors)).select("path", F.xxhash64("text").alias("copy"), "text")
    texts = texts.dropDuplicates(["path", "copy"]).checkpoint()

    def cut(pattern: str) -> DataFrame:
        parts = texts.select("path", "copy", F.posexplode(F.split("text", pattern, -1)).alias("at", "part"))
        return parts.withColumn("words", _words(F.col("part"))).where(F.arrays_overlap("words", anchors))

    paragraphs = cut(_BLANK_LINE)
    in_order = Window.partitionBy("path", "copy").orderBy("at")
    # Neighbouring paragraphs have the same distance between position and row number.
    runs = paragraphs.withColumn("run", F.col("at") - F.row_number().over(in_order)).groupBy("path", "copy", "run")
    # Of passages that are the same words, only the smallest kind is kept.
    runs = runs.agg(F.count("*").alias("n"), F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "words"))), lambda part: part.words)).alias("words")).where("n > 1")
    kinds = [
        cut("\n"),
        paragraphs.where(F.contains("part", F.lit("\n"))),
        runs,
        texts.where(F.col("text").rlike(_BLANK_LINE)).select("path", _words(F.col("text")).alias("words")),
    ]
    found = reduce(DataFrame.unionByName, [kind.select("path", "words") for kind in kinds])
    return found.withColumn("passage", F.unhex(F.md5(F.concat_ws(" ", "words"))))


def _word_counts(passages: DataFrame) -> DataFrame:
    """``passage``, ``term`` and ``count``. Many files can share a passage, such as a
    notice; its words are counted, and later compared, once."""
    different = passages.groupBy("passage").agg(F.first("words").alias("words"))
    return different.select("passage", F.explode("words").alias("term")).groupBy("passage", "term").count()


def match_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of each file that has a passage like a
    licence text. The longest such passage decides, then the most similar text."""
    known = _cut_templates(templates)
    vocabulary = sorted({word for _, words in known for word in words})
    documents = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("known")).groupBy("known").agg(F.count("*").alias("files")).checkpoint()
    total = files.count()
    counts = {row.known: row.files for row in documents.where(F.col("known").isin(vocabulary)).collect()}  # words of the licence texts
    weight = {word: math.log((total + 1) / (counts.get(word, 0) + 1)) + 0.01 for word in vocabulary}

    anchors, rows = set(), []
    for number, (license_id, words) in enumerate(known):
        vector = {word: n * weight[word] for word, n in words.items()}
        length = math.sqrt(sum(x * x for x in vector.values()))
        rest = 1.0
        for word in sorted(vector, key=vector.get, reverse=True):
            if rest < similar_from**2:
                break
            anchors.add(word)
            rest -= (vector[word] / length) ** 2
        rows += [(number, license_id, word, x / length) for word, x in vector.items()]
    template_terms = F.broadcast(files.sparkSession.createDataFrame(rows, "template int, license string, term string, share double"))

    passages = _passages(files, F.lit(sorted(anchors)))
    terms = _word_counts(passages).join(documents, F.col("term") == F.col("known")).withColumn("x", F.col("count") * (F.log((total + 1) / (F.col("files") + 1)) + 0.01)).checkpoint()
    lengths = terms.groupBy("passage").agg(F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"), F.sum("count").alias("n_words"))
    products = terms.join(template_terms, "term").groupBy("passage", "template", "license").agg(F.sum(F.col("x") * F.col("share")).alias("product"))
    similar = products.join(lengths, "passage").withColumn("similarity", F.round(F.col("product") / F.col("length"), 9)).where(F.col("similarity") >= similar_from)
    rank = F.struct("n_words", "similarity", -F.col("template"))
    like = similar.groupBy("passage").agg(F.max(F.struct(rank.alias("rank"), "license", "similarity")).alias("like")).checkpoint()
    found = passages.select("path", "passage").join(checked_broadcast(like)[0], "passage")
    return found.groupBy("path").agg(F.max("like").alias("best")).select("path", "best.license", "best.similarity")


def scan_licenses(files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Licence of every row of ``files``.

    ``files`` has ``doc_id``, ``path`` (with / between directories) and ``text``; other
    columns are ignored. Returns ``doc_id``, ``path``, ``license``, ``similarity`` and
    ``origin``: ``own`` for a licence text or notice in the file, ``directory`` for one inherited, null
    for neither. A null or empty text has no licence of its own, and very long
    ones are compared whole; a null path neither has nor inherits one.
    Rows that share a path count as one file and each get its licence.
    """
    checkpoint_dir(files.sparkSession)
    own = match_licenses(files.where("path is not null"), templates, similar_from).checkpoint()
    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    licensed = own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)).select(directory.alias("above"), "license", "similarity")
    licensed = licensed.groupBy("above").agg(F.max_by(F.struct("license", "similarity"), F.struct("similarity", "license")).alias("inherited"))

    placed = files.select("doc_id", "path", directory.alias("directory"))
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, F.lit(1), n)))
    climbs = placed.select("directory").where("directory is not null").distinct().select("directory", F.posexplode(F.array_distinct(ancestors)).alias("depth", "above"))
    nearest = climbs.join(licensed, "above").groupBy("directory").agg(F.max_by("inherited", "depth").alias("inherited"))

    found = placed.join(checked_broadcast(nearest)[0], "directory", "left").join(own.select(F.col("path").alias("own_path"), F.struct("license", "similarity").alias("own")), F.col("path") == F.col("own_path"), "left")
    taken = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "directory")
    return found.select("doc_id", "path", taken["license"].alias("license"), taken["similarity"].alias("similarity"), origin.alias("origin"))
