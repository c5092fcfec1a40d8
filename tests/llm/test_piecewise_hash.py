import random

from pyspark.sql import functions as F

from kandela.llm.piecewise_hash import SLICE, fingerprint_column, likeness, likeness_column, piecewise_fingerprint


def words(seed, n):
    source = random.Random(seed)
    return ["".join(source.choices("abcdefghijklmnopqrstuvwxyzäé", k=source.randint(2, 9))) for _ in range(n)]


def joined(some):
    return " ".join(some).encode()


def common_subsequence(one, other):
    """Length of the longest common subsequence by a plain dynamic programme."""
    row = [0] * (len(other) + 1)
    for a in one:
        below = [0]
        for place, b in enumerate(other):
            below.append(row[place] + 1 if a == b else max(row[place + 1], below[-1]))
        row = below
    return row[-1]


def test_edit_distance_equals_a_plain_dynamic_programme():
    source = random.Random(4)
    for _ in range(200):
        one, other = ("".join(source.choices("ABC", k=source.randint(0, 30))) for _ in range(2))
        pieces = [f"{x}A" for x in one], [f"{x}A" for x in other]
        total = len(one) + len(other)
        expected = 1.0 if one == other else 2 * common_subsequence(*pieces) / total
        assert likeness(f"5:{''.join(pieces[0])}:", f"5:{''.join(pieces[1])}:") == expected


def test_edits_keep_texts_alike_and_other_texts_are_not():
    text = words(1, 800)
    whole = piecewise_fingerprint(joined(text))
    changed = [*text[:300], "inserted", *text[300:500], *text[503:]]
    assert likeness(whole, piecewise_fingerprint(joined(changed))) > 0.9
    assert 0.35 < likeness(whole, piecewise_fingerprint(joined(text[:400] + words(2, 400)))) < 0.7
    assert likeness(whole, piecewise_fingerprint(joined(words(3, 800)))) < 0.1


def test_texts_of_twice_the_length_are_comparable():
    text = words(1, 800)
    assert likeness(piecewise_fingerprint(joined(text)), piecewise_fingerprint(joined(text[:400]))) > 0.4
    assert likeness(piecewise_fingerprint(joined(text)), piecewise_fingerprint(joined(text[:20]))) == 0


def test_short_empty_and_null_texts():
    assert piecewise_fingerprint(None) == piecewise_fingerprint(b"") == "2::"
    assert likeness("2::", "2::") == 1 and likeness("2::", piecewise_fingerprint(b"x")) == 0
    assert likeness(None, "2::") == 0


def test_very_long_texts_are_hashed_whole():
    text = joined(words(7, 3 * SLICE // 6))
    assert len(text) > 2 * SLICE
    whole = piecewise_fingerprint(text)
    assert likeness(whole, piecewise_fingerprint(b"x" * 5 + text)) > 0.9
    assert whole != piecewise_fingerprint(text + b"y")
    assert likeness(piecewise_fingerprint(b"a" * (2 * SLICE)), piecewise_fingerprint(b"a" * (2 * SLICE))) == 1


def test_columns(spark):
    rows = spark.createDataFrame([(1, "one text"), (2, None), (3, "one text")], "doc_id long, text string")
    found = rows.withColumn("mark", fingerprint_column(F.col("text"))).orderBy("doc_id")
    assert [r.mark for r in found.collect()] == [piecewise_fingerprint(t) for t in (b"one text", None, b"one text")]
    alike = found.select(likeness_column(F.col("mark"), F.lit(piecewise_fingerprint(b"one text"))).alias("x"))
    assert [r.x for r in alike.collect()] == [1, 0, 1]
    assert rows.where("false").select(fingerprint_column(F.col("text"))).count() == 0
