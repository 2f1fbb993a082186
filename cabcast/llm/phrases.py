"""Common phrases of a corpus: words that stand together more often than apart.

The texts are dealt into shards, and each shard gets an FM-index over word
numbers. All phrases of a length are intervals of its sorted rows. The word
before each row (the Burrows-Wheeler transform) extends every interval to the
left in one step, and the intervals nested in a phrase's own are its extensions
to the right. Extension stops at the greatest length that candidates have.

A shard reports its words and word pairs, and with each pair the words that
follow it. Counts are summed over all shards, so nothing depends on how texts
are dealt. What follows a pair is looked at only where the pair is frequent in
the whole corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.shared import checkpointed, text_bytes

#: Words of the longest phrases.
LONGEST = 3
LEAST_COUNT = 10
#: A phrase is dropped if a longer one around it has at least this share of its count, in percent.
ABSORBED_PERCENT = 50
TOP = 2000
UNKNOWN_LANGUAGE = "und"
#: Text that a shard holds, unless a single piece of text between two marks is longer.
SHARD_BYTES = 16 << 20
_ROWS_AT_ONCE = 1 << 16
_SPACE, _BREAK = ord(" "), ord("\n")
#: Marks that end a phrase become line breaks, tabs become spaces.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")


def _numbered(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The text as word numbers from 1, with 0 between pieces and at both ends, and the words by number."""
    signs = np.frombuffer(text, np.uint8)
    in_word = (signs != _SPACE) & (signs != _BREAK)
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(signs[in_word])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(signs == _BREAK), starts)
    breaks = np.cumsum(np.diff(piece, prepend=-1) > 0)
    numbers = np.zeros(len(starts) + int(breaks[-1] if len(breaks) else 0) + 1, np.int32)
    numbers[np.arange(len(starts)) + breaks] = words.indices.to_numpy() + 1
    return numbers, pa.concat_arrays([pa.array([b""], pa.binary()), words.dictionary])


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Rows that differ from the row before in any column."""
    return np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))


def intervals(numbers: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All phrases of 1, 2, ... ``depth`` words: a row of word numbers each, sorted, and their counts.

    The rows of a length are the places where its phrases start. Sorted by the
    word before them, without changing the order of equal ones, they are the
    rows of the next length; an interval stays together where that word is the
    same. Rows whose phrase would cross a break are left out.
    """
    rows = np.flatnonzero(numbers)
    rows = rows[np.argsort(numbers[rows], kind="stable")]
    starts = _changes(numbers[rows])
    phrases = numbers[rows[starts]][:, None]
    for size in range(1, depth + 1):
        counts = np.diff(starts, append=len(rows))
        yield phrases, counts
        if size < depth:
            interval = np.repeat(np.arange(len(starts)), counts)
            before = numbers[rows - 1]
            step = np.flatnonzero(before)
            step = step[np.argsort(before[step], kind="stable")]
            before, interval, rows = before[step], interval[step], rows[step] - 1
            starts = _changes(before, interval)
            phrases = np.column_stack([before[starts], phrases[interval[starts]]])


def _joined(phrases: np.ndarray, words: pa.Array) -> pa.Array:
    """Phrases as text, their words joined by spaces."""
    return pc.binary_join_element_wise(*[words.take(pa.array(column)) for column in phrases.T], b" ")


def _shard_rows(language: str, text: bytes) -> Iterator[pa.RecordBatch]:
    """The shard's words, and its word pairs with what follows them; the empty phrase counts all words."""
    numbers, words = _numbered(text)
    singles, pairs, triples = intervals(numbers, LONGEST)
    total = np.array([[0]], np.int32), np.array([np.count_nonzero(numbers)])
    nothing = np.zeros((0, 1), np.int32), np.zeros(0, np.int64)
    for (phrases, counts), (following, next_counts) in ((total, nothing), (singles, nothing), (pairs, triples)):
        # Both are sorted, so what follows a pair is in one place.
        key = lambda rows: rows[:, 0].astype(np.int64) << 32 | rows[:, -1]
        ends = np.searchsorted(key(following[:, :-1]), key(phrases), side="right") if len(following) else np.zeros(len(phrases), np.int64)
        ends = np.concatenate(([0], ends))
        for at in range(0, len(phrases), _ROWS_AT_ONCE):
            part = ends[at : at + _ROWS_AT_ONCE + 1]
            offsets = pa.array(part - part[0], pa.int32())
            inner = slice(part[0], part[-1])
            nexts = pa.ListArray.from_arrays(offsets, words.take(pa.array(following[inner, -1])))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([language] * (len(part) - 1), pa.string()),
                    _joined(phrases[at : at + _ROWS_AT_ONCE], words).cast(pa.string()),
                    pa.array(counts[at : at + _ROWS_AT_ONCE], pa.int64()),
                    pc.binary_join(nexts, b" ").cast(pa.string()),
                    pa.ListArray.from_arrays(offsets, pa.array(next_counts[inner], pa.int32())),
                ],
                ["lang", "phrase", "count", "nexts", "next_counts"],
            )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined up to the size of a shard; longer texts are cut between pieces."""
    held = defaultdict(bytearray)
    for batch in batches:
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            buffer = held[language]
            buffer += text.as_py().lower().translate(_PLAIN) + b"\n"  # on bytes, lower changes A-Z only
            while len(buffer) > SHARD_BYTES:
                cut = buffer.rfind(b"\n", 0, SHARD_BYTES) + 1 or buffer.find(b"\n") + 1
                yield language, bytes(buffer[:cut])
                del buffer[:cut]
    yield from ((language, bytes(buffer)) for language, buffer in held.items() if buffer)


def shard_phrases(docs: DataFrame) -> DataFrame:
    """``lang, phrase, count, nexts, next_counts`` for the words and word pairs of each shard.

    ``nexts`` lists the words that follow a pair, joined by spaces, and
    ``next_counts`` how often. The empty phrase has the number of all words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, text in _shards(batches):
            yield from _shard_rows(language, text)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_bytes().alias("text"))
    return texts.mapInArrow(run, "lang string, phrase string, count long, nexts string, next_counts array<int>")


def _frequent(shards: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, count`` of all phrases with at least ``least`` occurrences in the corpus."""
    total = F.sum("count").over(Window.partitionBy("lang", "phrase"))
    following = F.when(F.size("next_counts") > 0, F.arrays_zip(F.split("nexts", " ").alias("next"), F.col("next_counts").alias("n")))
    itself = F.array(F.struct(F.lit("").alias("next"), F.col("count").cast("int").alias("n")))
    return (
        shards.withColumn("total", total)
        .where(F.col("total") >= least)
        .select("lang", "phrase", F.inline(F.concat(itself, F.coalesce(following, F.slice(itself, 1, 0)))))
        .groupBy("lang", "phrase", "next")
        .agg(F.sum("n").alias("count"))
        .where(F.col("count") >= least)
        .select("lang", F.trim(F.concat_ws(" ", "phrase", "next")).alias("phrase"), "count")
        .withColumn("size", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))
    )


def _part(first: Column | int, size: Column | int) -> Column:
    """``size`` of the phrase's words, from the ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _weakest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases with ``score, l, r``: their count against those of both parts, where the cut scores lowest."""
    sides = [counts.select(F.col("lang").alias(f"{s}_lang"), F.col("phrase").alias(f"{s}_part"), F.col("count").alias(s)) for s in "lr"]
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("size")))
    for side, part in zip(sides, ("first", "rest"), strict=True):
        s = side.columns[-1]
        cuts = cuts.join(side, (F.col("lang") == F.col(f"{s}_lang")) & (F.col(part) == F.col(f"{s}_part")))
    # As decimals, products of counts stay exact beyond 64 bits.
    exact = lambda name: f"cast({name} as decimal(15, 0))"
    score = F.expr(f"cast(1000000 as decimal(7, 0)) * {exact('count')} * {exact('count')} div ({exact('l')} * {exact('r')})")
    return cuts.groupBy("lang", "phrase", "count").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "count", "cut.*")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's phrases whose words most belong together.

    Phrases have two or three words, occur ``a`` times, at least ``least``, and
    don't reach over punctuation or lines. ``score`` is a million times ``a`` squared
    over the counts ``l`` and ``r`` of the phrase's two parts, at the cut where that
    is lowest. A phrase that occurs mostly within a longer one is left out. ``n``
    counts the language's words. The ``top`` phrases by score, count and text
    are returned.

    Null texts count as empty, a null language as ``und``; repeated rows count
    again. An empty table gives no phrases.
    """
    counts = checkpointed(_frequent(shard_phrases(docs), least))
    phrases = counts.where(F.col("size") > 1)
    longest = phrases.where(F.col("size") == LONGEST)
    around = longest.select("lang", F.explode(F.array(_part(1, 2), _part(2, 2))).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    free = phrases.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("count"), F.lit(True))).drop("longer")
    scored = _weakest_cuts(free, counts)
    best = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    # A language may have most phrases: its parts are ranked first, then the best of each.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    words = counts.where(F.col("size") == 0).select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "l", "r", "n", "score")
