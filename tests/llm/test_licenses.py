"""Licences of made-up files, and inheritance from the nearest directory."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from kandela.llm.license_texts import TEMPLATES
from kandela.llm.licenses import _passages, _word_counts, match_licenses, scan_licenses
from kandela.session import checkpoint_dir


def scan(spark, rows):
    files = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)], "doc_id long, path string, text string, license string")
    found = scan_licenses(files).collect()
    assert len(found) == len(rows)
    return {row.doc_id: (row.license, row.origin) for row in found}


def test_own_and_inherited_licenses(spark):
    filler = [(f"other/{i}.txt", "under the version of this work the general public is") for i in range(30)]
    got = scan(
        spark,
        [
            ("a/LICENSE", "Some words\nReleased under the MIT License."),
            ("a/b/c/one.txt", "plain text"),
            ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("a/b/two.txt", "text\n# this work is Licensed under CC BY-NC 4.0\ntext"),
            ("a/three.txt", "License and version are words, too"),
            ("ab/four.txt", "text"),
            ("a/LICENSE-notes/five.txt", None),
            (None, "Released under the MIT License."),
            ("a/b/c/one.txt", "plain text"),
            *filler,
        ],
    )
    assert got[0] == ("MIT", "own") and got[2] == ("Apache-2.0", "own")
    assert got[1] == got[8] == ("Apache-2.0", "directory")
    assert got[4] == got[6] == ("MIT", "directory")
    assert got[5] == got[7] == (None, None)
    assert all(got[i] == (None, None) for i in range(9, len(got)))


def test_license_at_the_root_and_empty_table(spark):
    got = scan(spark, [("LICENSE", "Released under the MIT License"), ("x/y.txt", "text"), ("z.txt", ""), ("q", "w")])
    assert got[1] == got[2] == ("MIT", "directory")
    assert scan_licenses(spark.createDataFrame([], "doc_id long, path string, text string")).count() == 0


def test_usual_headers_and_license_files(spark):
    texts = dict(reversed(TEMPLATES[:16]))  # the first, longest text of each licence
    wrapped = lambda text, mark: "\n".join(mark + line for line in re.sub(r"(.{50,70}) ", r"\1\n", text.strip()).split("\n"))
    code = "\n\nclass River:\n    def flow(self):\n        return 'stone'\n\n" * 20
    rows = [
        ("a/one.py", wrapped(texts["Apache-2.0"], "# ") + code, "Apache-2.0"),
        ("b/one.c", "/*\n" + wrapped(texts["GPL-3.0"], " * ") + "\n */" + code, "GPL-3.0"),
        ("c/one.c", "/*\n" + wrapped(texts["LGPL-3.0"], " * ") + "\n */" + code, "LGPL-3.0"),
        ("d/LICENSE", "The MIT License\n\nCopyright (c) 2020 The authors\n\n" + wrapped(texts["MIT"], ""), "MIT"),
        ("e/LICENSE", wrapped(texts["BSD-2-Clause"], ""), "BSD-2-Clause"),
        ("f/LICENSE", wrapped(texts["BSD-3-Clause"], ""), "BSD-3-Clause"),
        ("g/one.py", "# " + " ".join(texts["Apache-2.0"].split()) + code, "Apache-2.0"),
        ("h/one.txt", texts["MIT"].strip().split("\n\n")[0], "MIT"),
    ]
    rows += [(f"x/{i}.py", f"# reads the source of river {i} and any copy of it" + code, None) for i in range(40)]
    got = scan(spark, [row[:2] for row in rows])
    assert [got[i][0] for i in range(len(rows))] == [want for *_, want in rows]


def test_similarity_equals_a_plain_cosine(spark):
    """One-line files, so that each is a single passage."""
    rng = random.Random(3)
    templates = (("A", "red green blue stone river"), ("B", "red red cloud paper moon sun"))
    words = "red green blue stone river cloud paper moon sun the of and".split()
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 9))) for _ in range(150)]
    find = {word: sum(word in text.split() for text in texts) for word in words}

    def vector(text):
        return {word: n * (math.log((len(texts) + 1) / (find[word] + 1)) + 0.01) for word, n in Counter(text.split()).items()}

    def cosine(a, b):
        return sum(a[word] * b.get(word, 0) for word in a) / math.hypot(*a.values()) / math.hypot(*b.values())

    want = {}
    for i, text in enumerate(texts):
        similarity, license_id = max((round(cosine(vector(text), vector(template)), 6), name) for name, template in templates)
        if similarity >= 0.75:
            want[str(i)] = (license_id, similarity)
    files = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "path string, text string")
    assert {row.path: (row.license, round(row.similarity, 6)) for row in match_licenses(files, templates).collect()} == want
    assert len(want) > 5


def test_a_notice_that_many_files_share_is_compared_once(spark):
    """Made-up files that hold nothing but one notice."""
    rows = [(f"{i}/one.txt", "Released under the MIT License") for i in range(60)]
    files = spark.createDataFrame(rows, "path string, text string")
    checkpoint_dir(spark)
    counts = _word_counts(_passages(files, F.array(F.lit("mit")))).collect()
    assert sorted((row.term, row["count"]) for row in counts) == [(word, 1) for word in ("license", "mit", "released", "the", "under")]
    found = match_licenses(files).collect()
    assert len(found) == 60 and {row.license for row in found} == {"MIT"}
