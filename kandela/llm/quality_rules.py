"""Rule-based document quality: repetition limits and distance from the language.

Two histograms describe a text: how its characters divide into classes, and how often it
uses the commonest words of the languages known here. Each is compared with the average
document of the same ``lang`` by the Jensen-Shannon distance, which is 0 for equal and 1
for disjoint distributions. Histograms of very short texts say little, so each test has
a least length below which it isn't applied.

How far ordinary texts lie from the average in their words depends on the language and
falls with their length. The limit for words is therefore measured: it lies above the
median distance of texts of the same language and about the same length by a multiple of
their spread. The spread is taken below the median, where texts in another language or
without sentences don't reach.

All of it is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandela.operators.joins import checked_broadcast
from kandela.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

#: Character classes besides white space, symbols and the rest (mostly small letters).
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!@/\\_=+~^{}[]`")

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "der", "die", "und", "von", "zu", "den", "das", "mit",
    "le", "les", "et", "des", "un", "est", "que", "la", "de", "el", "y", "los", "en", "se", "una", "por",
)

#: Largest distance from the language's average characters that is still accepted.
CHARACTER_LIMIT = 0.3
#: Accepted distance of the words above the median, in steps from the lower quartile to the
#: median. For a normal distribution it is four standard deviations; distances have a longer
#: upper tail, and with three some ordinary texts are lost.
WORD_SPREADS = 6
#: Different distances from which texts of one length have a limit of their own; with fewer
#: the limit comes from all texts of the language.
LEAST_DISTANCES = 30
#: Least length, in characters and in words, for each test.
LEAST_CHARACTERS, LEAST_WORDS = 200, 60


def document_statistics(docs: DataFrame) -> DataFrame:
    """Counts for each row: ``n_chars``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``; and the histograms ``characters`` and
    ``common`` as shares."""
    # Each step's columns are used more than once by later steps, so Spark computes them
    # once for a row instead of repeating them inside later expressions.
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
            "lines": F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)),
            "rest0": F.translate("text", SPACE, ""),
        }
    )
    for i, characters in enumerate((SYMBOLS, *CLASSES), 1):
        rows = rows.withColumn(f"rest{i}", F.translate(f"rest{i - 1}", characters, ""))
    rows = rows.withColumns(
        {
            "hits": F.filter(F.transform("words", F.lower), lambda word: word.isin(*COMMON_WORDS)),
            "hashes": F.expr(
                f"""if(size(words) < {REPEAT_WINDOW}, cast(array() as array<bigint>),
                    transform(sequence(1, greatest(1, size(words) - {REPEAT_WINDOW - 1})), i -> xxhash64(slice(words, i, {REPEAT_WINDOW}))))"""
            ),
        }
    )
    # Few texts repeat a window; only those are sorted by window to find the places.
    rows = rows.withColumn(
        "ordered", F.expr("if(size(array_distinct(hashes)) < size(hashes), array_sort(transform(hashes, (h, i) -> struct(h, i))), null)")
    )
    places = F.expr("array_sort(transform(filter(ordered, (x, k) -> get(ordered, k - 1).h <=> x.h or get(ordered, k + 1).h <=> x.h), x -> x.i))")
    covered = F.expr(
        f"""aggregate(places, struct(0L as total, 0 as reached),
            (s, p) -> struct(s.total + p + {REPEAT_WINDOW} - greatest(p, s.reached) as total, p + {REPEAT_WINDOW} as reached), s -> s.total)"""
    )
    lengths = [F.length("text"), *[F.length(f"rest{i}") for i in range(len(CLASSES) + 2)], F.lit(0)]
    classes = [longer - shorter for longer, shorter in zip(lengths, lengths[1:])]
    common = [F.size("hits") - F.size(F.array_remove("hits", word)) for word in COMMON_WORDS]
    return rows.withColumn("places", places).select(
        "doc_id", "lang", lengths[0].cast("long").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        lengths[1].cast("long").alias("word_chars"), classes[1].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        _shares(classes, lengths[0]).alias("characters"), _shares([*common, F.size("words") - F.size("hits")], F.size("words")).alias("common"),
    )


def _shares(counts: list[Column], total: Column) -> Column:
    return F.array(*[F.coalesce(F.try_divide(count.cast("double"), total), F.lit(0.0)).cast("float") for count in counts])


def jensen_shannon(p: str, q: str) -> Column:
    """Distance of two histograms of equal length, from 0 to 1."""
    half = "if({0} > 0, {0} * log2(2 * {0} / (a + b)), 0D)"
    return F.expr(f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (a, b) -> {half.format('a')} + {half.format('b')}), 0D, (s, x) -> s + x) / 2))")


def _word_limits(measured: DataFrame) -> DataFrame:
    """``of``, ``of_length`` and ``word_limit`` for each language and length class. Equal
    distances count once, so that copies don't narrow the spread."""
    distances = measured.where(F.col("n_words") >= LEAST_WORDS).select("lang", "length_class", "word_distance").distinct()
    low, middle = (F.percentile_approx("word_distance", share) for share in (0.25, 0.5))
    limit = (middle + WORD_SPREADS * (middle - low)).alias("word_limit")
    whole = distances.groupBy(F.col("lang").alias("whole")).agg(limit.alias("whole_limit"))
    each = distances.groupBy(F.col("lang").alias("of"), F.col("length_class").alias("of_length")).agg(limit, F.count("*").alias("n"))
    own = F.when(F.col("n") >= LEAST_DISTANCES, F.col("word_limit")).otherwise(F.col("whole_limit"))
    return each.join(whole, F.col("of").eqNullSafe(F.col("whole"))).select("of", "of_length", own.alias("word_limit"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored. Besides the
    counts of ``document_statistics``, returns ``base_failed`` (fewer than 20 words, or
    more than 30% of them in repeated windows), the two distances, and ``kept``. A null
    text counts as empty and fails. Rows without a language are compared with each
    other's average. Repeated rows get equal results.
    """
    checkpoint_dir(docs.sparkSession)
    counted = document_statistics(docs).checkpoint()
    average = lambda name, n: F.array(*[F.avg(F.col(name)[i]) for i in range(n)]).alias(f"usual_{name}")
    usual = counted.where("n_words > 0").groupBy(F.col("lang").alias("of")).agg(average("characters", len(CLASSES) + 3), average("common", len(COMMON_WORDS) + 1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    far = ((F.col("n_chars") >= LEAST_CHARACTERS) & (F.col("character_distance") > CHARACTER_LIMIT)) | (
        (F.col("n_words") >= LEAST_WORDS) & (F.col("word_distance") > F.col("word_limit"))
    )
    measured = (
        counted.join(checked_broadcast(usual)[0], F.col("lang").eqNullSafe(F.col("of")), "left")
        .withColumns({"character_distance": jensen_shannon("characters", "usual_characters"), "word_distance": jensen_shannon("common", "usual_common")})
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_words", F.lit(1)))))
        .drop("characters", "common", "of", "usual_characters", "usual_common")
        .checkpoint()
    )
    limits = checked_broadcast(_word_limits(measured).checkpoint())[0]
    return (
        measured.join(limits, F.col("lang").eqNullSafe(F.col("of")) & (F.col("length_class") == F.col("of_length")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance"
        )
    )
