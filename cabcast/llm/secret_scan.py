"""Finds leaked credentials: wide patterns, then a random forest that removes false findings.

The patterns take every long run of letters, digits and a few signs, and any
value from eight characters on that is assigned to a telling word. The forest
judges a finding by its length, the changes between character classes, the
share that dictionary words cover, its document's path and the words beside it.
It is trained from labelled findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Words beside a finding that speak for or against a credential.
TELLING_WORDS = ("api", "auth", "bearer", "commit", "credential", "digest", "hash", "id", "key", "passwd", "password", "pwd", "revision", "secret", "sha", "token")
#: Parts of a path where credentials are mostly examples.
EXAMPLE_PATHS = ("doc", "example", "fixture", "mock", "sample", "test")
#: Frequent letter groups that ordinary long words are made of.
DICTIONARY = (
    "and", "ation", "ber", "che", "com", "con", "der", "des", "die", "eau", "eit", "ein", "ent", "esch", "for", "ing", "ion", "keit", "les",
    "lich", "ment", "mente", "nder", "ough", "oun", "pre", "que", "ther", "tion", "ung", "ver", "with",
)
#: Labelled findings that a forest is trained from at most.
MAX_LABELLED = 20_000
_AROUND = 48
_CONTEXT = re.compile(r"[A-Za-z]+|[=:]")
_ASSIGNMENT = re.compile(r"[=:]+>?[ \t]{0,8}")
_LEAST_VALUE = 8
#: Assignments within a value of this length are part of it; looking at each would take too long.
_LONG_VALUE = 512
#: A quoted value, or one up to white space, a quote or the next assignment.
_VALUE = re.compile(
    rf"""(["'`])((?:\\.|(?!\1)[^\\\n]){{{_LEAST_VALUE},}}+)\1|["'`]?((?:(?![;&,][\w .-]{{0,30}}[=:])[^\s"'`]){{{_LEAST_VALUE},}}+)"""
)


def _assigned_values(text: str) -> Iterator[tuple[int, int, str]]:
    """``start, end, before`` of the values that are assigned to a telling word."""
    long_until = 0
    for sign in _ASSIGNMENT.finditer(text):
        if sign.start() < long_until:
            continue
        name = "".join(_CONTEXT.findall(text, max(0, sign.start() - _AROUND), sign.start())[-1:]).lower()
        if name in TELLING_WORDS and (m := _VALUE.match(text, sign.end())):
            start, end = m.span(2 if m[2] else 3)
            if not m[2]:  # signs that end a clause rather than the value
                end = max(start + _LEAST_VALUE, start + len(m[3].rstrip(".,;)")))
            if end - start >= _LONG_VALUE:
                long_until = end
            yield start, end, f"{name} {'=' if '=' in sign[0] else ':'}"


def findings(docs: DataFrame) -> DataFrame:
    """``doc_id, path, start, finding, before, after`` for all that may be a credential.

    ``path`` is the document's ``source``; ``before`` and ``after`` are the two
    nearest words or assignment signs in lower case. Null texts have no findings.
    An assigned value and a long run within it are findings of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["start", "finding", "before", "after"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(CANDIDATE)
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                text = text or ""
                spans = {m.span(): " ".join(_CONTEXT.findall(text, max(0, m.start() - _AROUND), m.start())[-2:]).lower() for m in pattern.finditer(text)}
                spans |= {(start, end): before for start, end, before in _assigned_values(text)}
                for (start, end), before in spans.items():
                    after = _CONTEXT.findall(text, end, end + _AROUND)[:2]
                    rows.append(row)
                    found.append((start, text[start:end], before, " ".join(after).lower()))
            columns = zip(*found, strict=True) if found else [()] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 3), strict=True)]
            ids = [batch.column(n).take(pa.array(rows, pa.int64())) for n in ("doc_id", "path")]
            yield pa.RecordBatch.from_arrays([*ids, *arrays], ["doc_id", "path", *names])

    texts = docs.select("doc_id", F.col("source").cast("string").alias("path"), "text")
    return texts.mapInArrow(run, f"doc_id {kind}, path string, start long, finding string, before string, after string")


def _features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Numbers that describe a finding and its surroundings."""
    text, size = F.col("finding"), F.length("finding")
    kinds = reduce(lambda c, kind: F.regexp_replace(c, *kind), [("[^A-Za-z0-9]", "-"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "0")], text)
    changes = F.length(F.regexp_replace(kinds, r"(.)\1*", "$1")) - 1
    covered = size - F.length(F.regexp_replace(F.lower(text), "|".join(sorted(dictionary, key=len, reverse=True)), ""))
    share = lambda pattern: (size - F.length(F.regexp_replace(text, pattern, ""))) / size
    beside = {
        f"{side}_{word}": F.array_contains(F.split(F.coalesce(side, F.lit("")), " "), word).cast("double")
        for side in ("before", "after")
        for word in (*TELLING_WORDS, "=", ":")
    }
    example = reduce(lambda a, b: a | b, [F.contains(F.lower(F.coalesce("path", F.lit(""))), F.lit(p)) for p in EXAMPLE_PATHS])
    return {
        "size": size.cast("double"),
        "changes": changes / size,
        "covered": covered / size,
        "digits": share("[0-9]"),
        "hexadecimal": share("[0-9a-f]"),
        "capitals": share("[A-Z]"),
        "different": F.size(F.array_distinct(F.split(text, ""))) / size,
        "example_path": example.cast("double"),
    } | beside


def train_forest(labelled: DataFrame, dictionary: Sequence[str] = DICTIONARY, max_labelled: int = MAX_LABELLED) -> PipelineModel:
    """A forest fitted to labelled findings: the columns of :func:`findings` and ``secret``, 0 or 1.

    Of more than ``max_labelled`` rows, those with the smallest hashes are used.
    Without rows of either label, findings get the score of the other one; without any rows, 0.
    """
    features = _features(dictionary)
    sample = labelled.where("finding is not null and secret is not null").orderBy(F.xxhash64("finding", "before", "after"), "finding").limit(max_labelled)
    rows = sample.select(F.col("secret").cast("double").alias("label"), *[c.alias(n) for n, c in features.items()])
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0, 1):  # a forest needs both labels: one row each, of which one has no weight
        only = [(float(label), 1.0 if label == (share or 0) else 0.0) for label in (0, 1)]
        rows = labelled.sparkSession.createDataFrame(only, "label double, weight double").select("*", *[F.lit(0.0).alias(n) for n in features])
    else:  # both classes weigh the same
        rows = rows.withColumn("weight", F.when(F.col("label") == 1, 1 - share).otherwise(share) + 1e-6)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", weightCol="weight", seed=5)
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def find_secrets(docs: DataFrame, forest: PipelineModel, dictionary: Sequence[str] = DICTIONARY, least: float = 0.5) -> DataFrame:
    """``doc_id, start, length, score`` of the findings that the forest takes for credentials.

    ``start`` counts code points; the credential itself isn't repeated in the
    result. Repeated rows give repeated findings.
    """
    described = findings(docs).select("doc_id", "start", F.length("finding").alias("length"), *[c.alias(n) for n, c in _features(dictionary).items()])
    scored = forest.transform(described).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= least).select("doc_id", "start", "length", "score")
