"""Quality rules: repetition and length limits, and distance from a language's usual text.

A document is compared with its language in two histograms: shares of character
classes, and shares of the language's common words. The references are mean
shares over all documents of the language that are long enough. The measure is
the Jensen-Shannon distance (0: equal, 1: nothing in common). Short texts have
unstable histograms, so each comparison has a least length.

Everything is built from DataFrame functions and works within a row; only the
references, a row for each language, are aggregated and broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.shared import as_rows, checkpointed, stored

#: Frequent function words by language code.
COMMON_WORDS = {
    "de": ["auf", "das", "der", "des", "die", "ein", "in", "ist", "mit", "nicht", "sich", "und", "von", "zu"],
    "en": ["a", "and", "are", "for", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with"],
    "es": ["con", "de", "del", "el", "en", "la", "las", "los", "no", "por", "que", "se", "un", "y"],
    "fr": ["dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pour", "que", "un", "une"],
}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Least characters and greatest distance for the comparison of character classes.
CHARACTER_LIMITS = (200, 0.3)
#: Least words and greatest distance for the comparison of common words.
WORD_LIMITS = (150, 0.25)


def _count(text: str, characters: str) -> Column:
    """Characters of a class, given as a regular expression's set without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _shares(counts: Sequence[str], total: str) -> Column:
    """Shares of the total, with one more for what the counts leave over."""
    rest = F.col(total) - reduce(lambda a, b: a + b, map(F.col, counts))
    return F.array(*[n / F.greatest(total, F.lit(1)) for n in (*map(F.col, counts), rest)])


def _distance(p: str, q: str) -> Column:
    """Jensen-Shannon distance of two arrays of shares, with logarithms to base 2."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _measured(rows: DataFrame, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """``row`` with its text's words and both histograms.

    Each measure is a column of its own, so that Spark computes it once. Rare
    characters are counted in what is left without small letters and spaces.
    Common words are counted in a text with doubled spaces, where neighbours
    don't share a space.
    """
    plain = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\x0b\x0c\r", F.col("text"))
    listed = F.create_map(*[x for code, ws in common.items() for x in (F.lit(code), F.array(*[F.lit(f" {w} ") for w in ws]))])
    found = F.transform(
        F.element_at(listed, F.col("row.lang")),
        lambda w: (F.octet_length("spaced") - F.octet_length(F.replace("spaced", w, F.lit("")))) / F.octet_length(w),
    )
    return (
        rows.withColumn("text", F.coalesce("row.text", F.lit("")))
        .withColumn("plain", plain)
        .withColumn("words", F.array_remove(F.split("plain", " "), ""))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_chars", F.length("text"))
        .withColumn("spaces", F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))))
        .withColumn("rare", F.regexp_replace("plain", r"[\p{Ll} ]+", ""))
        .withColumn("capitals", _count("rare", r"\p{Lu}"))
        .withColumn("small", F.col("n_chars") - F.col("spaces") - F.length("rare"))
        .withColumn("digits", _count("rare", "0-9"))
        .withColumn("marks", _count("rare", ".,;:!?'\"()-"))
        .withColumn("characters", _shares(["spaces", "capitals", "small", "digits", "marks"], "n_chars"))
        .withColumn("spaced", F.concat(F.lit(" "), F.replace("plain", F.lit(" "), F.lit("  ")), F.lit(" ")))
        .withColumn("found", found)
        .withColumn("found", F.concat("found", F.array(F.col("n_words") - F.aggregate("found", F.lit(0.0), lambda a, b: a + b))))
        .withColumn("common", F.transform("found", lambda n: n / F.greatest("n_words", F.lit(1))))
    )


def _with_repeats(measured: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words within a three-word window that occurs twice or more.

    A window is one number: its place in the low bits, as many as the text needs,
    and its hash in the others. Sorted, equal windows are neighbours. In long texts
    few bits are left for the hash, so those found are compared again by whole hashes.
    """
    shift = lambda way, x: F.call_function(f"shift{way}", x, F.col("place_bits"))
    hashed = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.coalesce(shift("left", F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))) + i, F.lit(0).cast("long")),
    )
    word = lambda i: F.get("words", i.cast("int"))
    whole = lambda i: F.struct(F.xxhash64(word(i), word(i + 1), word(i + 2)).alias("hash"), i.alias("place"))
    equal = lambda x, i: (x.hash == F.get("starts", i + 1).hash) | (x.hash == F.get("starts", i - 1).hash)
    near = lambda x, y: shift("right", x.bitwiseXOR(y)) == 0
    same = F.filter("windows", lambda x, i: near(x, F.get("windows", i + 1)) | near(x, F.get("windows", i - 1)))
    places = F.transform("starts", lambda x: x.bitwiseAND(shift("left", F.lit(1).cast("long")) - 1))
    new = F.transform("starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - x, F.lit(3))))
    return (
        measured.withColumn("place_bits", F.length(F.bin("n_words")))
        .withColumn("windows", hashed)
        .withColumn("windows", F.sort_array("windows"))
        .withColumn("starts", same)
        .withColumn("starts", F.transform(places, whole))
        .withColumn("starts", F.sort_array("starts"))
        .withColumn("starts", F.filter("starts", equal))
        .withColumn("starts", F.sort_array(F.transform("starts", lambda x: x.place)))
        .withColumn("n_repeat_words", F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b))
    )


_MEASURES = ("n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common")


def _fully_measured(rows: DataFrame, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """``row`` with all that the rules need to know of its text."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return (
        _with_repeats(_measured(rows, common))
        .withColumn("word_chars", (F.col("n_chars") - F.col("spaces")).cast("long"))
        .withColumn("n_symbols", _count("rare", "#*$%&|<>").cast("long"))
        .withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .select("row", *_MEASURES)
    )


def _references(measured: DataFrame, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """Mean histograms of each language's documents that are long enough: at most one row a language."""
    bins = max(map(len, common.values())) + 1
    mean = lambda name, size: F.filter(F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(size)]), lambda x: x.isNotNull())
    known = measured.where(F.col("row.lang").isin(list(common)) & (F.col("n_words") >= WORD_LIMITS[0]))
    return known.groupBy(F.col("row.lang").alias("usual_lang")).agg(
        mean("characters", 6).alias("usual_characters"), mean("common", bins).alias("usual_common")
    )


def _judged(measured: DataFrame, references: DataFrame) -> DataFrame:
    far = lambda limits, size, distance: F.coalesce((F.col(size) >= limits[0]) & (F.col(distance) > limits[1]), F.lit(False))
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (
        measured.join(F.broadcast(references), F.col("row.lang") == F.col("usual_lang"), "left")
        .withColumn("character_distance", _distance("characters", "usual_characters"))
        .withColumn("common_distance", _distance("common", "usual_common"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeated)
        .withColumn("unusual", far(CHARACTER_LIMITS, "n_chars", "character_distance") | far(WORD_LIMITS, "n_words", "common_distance"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("unusual"))
    )


_RESULTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "common_distance")


def quality_report(docs: DataFrame, common: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """The rules' measures and verdict for every row of ``docs`` (``doc_id, text, lang``).

    ``kept`` is false for documents under 50 words, for those with over half of
    their words in repeated three-word windows, and for those far from their
    language. A null text counts as empty. Without a known language only the
    first two rules apply. Repeated rows are judged alike; an empty table gives none.

    The measures, a few numbers a document, are kept so that texts are read once.
    """
    rows = as_rows(docs.select("doc_id", "text", "lang"))
    measured = checkpointed(_fully_measured(rows, common).withColumn("row", F.struct("row.doc_id", "row.lang")))
    return _judged(measured, _references(measured, common)).select("row.doc_id", *_RESULTS)


def good_documents(docs: DataFrame, common: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    They are written once with their measures, so that texts are read once here too.
    """
    measured = stored(_fully_measured(as_rows(docs), common), "quality")
    return _judged(measured, _references(measured, common)).where("kept").select("row.*")
