"""Finds benchmark passages in training texts: rare word pairs as seeds, then local alignment.

Each edit of a copy breaks up few of the item's word pairs, so a copy that
reaches the least score keeps most of them. The item's rarest pairs, just more
than edits can break, are its seeds: every such copy contains some of them.
Where a document holds enough of an item's seeds close together, Smith-Waterman
alignment scores the passage against the item, which also finds copies with
words changed, added or left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabcast.llm.shared import as_rows, stored

SEED_WORDS = 2
#: Shorter items can't tell a copy from chance.
LEAST_WORDS = 5
#: Least score by item word: four of five words agree, the others differ.
MIN_SCORE = 0.6
#: Share of an item's words that must be found as seeds before a passage is aligned.
SEED_SHARE = 0.2
#: Items whose seeds are broadcast at once; more are searched block after block.
BLOCK_ITEMS = 20_000
_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class _Seeds:
    """Word numbers of a block of items, and their word sequences by hash, each with item and place."""

    numbers: dict[str, int]
    items: list[np.ndarray]
    size: int
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    edits: np.ndarray  # by item: most edits of a copy that reaches the least score
    least: np.ndarray  # by item: seeds that such a copy holds at least

    def numbered(self, text: str | None) -> np.ndarray:
        return np.array([self.numbers.get(w, 0) for w in _words(text)], np.uint64)

    def found(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a numbered text and positions in ``hashes`` of all sequences that are seeds."""
        hashes = _sequences(text, self.size)
        at = np.flatnonzero(hashes)
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        times = last - first
        which = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), which


def _sequences(numbers: np.ndarray, size: int) -> np.ndarray:
    """Hash of each sequence of words that all occur in the items, else zero."""
    if len(numbers) < size:
        return np.empty(0, np.uint64)
    parts = [numbers[i : len(numbers) - size + 1 + i] for i in range(size)]
    known = np.logical_and.reduce([p > 0 for p in parts])
    mixed = reduce(lambda a, b: (a ^ a >> np.uint64(29)) * _BASE + b, parts)
    return np.where(known, mixed | np.uint64(1), np.uint64(0))


def _block(texts: Sequence[str | None], size: int, min_score: float = MIN_SCORE) -> _Seeds:
    numbers: dict[str, int] = {}
    items = [np.array([numbers.setdefault(w, len(numbers) + 1) for w in _words(t)], np.uint64) for t in texts]
    hashes = [_sequences(x if len(x) >= LEAST_WORDS else x[:0], size) for x in items]
    item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) for h in hashes])
    flat = np.concatenate(hashes)
    order = np.argsort(flat, kind="stable")
    edits = np.array([int((1 - min_score) * len(x) + 1e-9) for x in items])
    return _Seeds(numbers, items, size, flat[order], item[order], place[order], edits, np.ones(len(items), int))


def _only_rare(docs: DataFrame, seeds: _Seeds) -> _Seeds:
    """Leaves each item its rarest word pairs, so many that a copy holds ``least`` of them whatever the edits.

    A copy with the least score keeps all but ``edits`` of the item's pairs.
    """
    distinct, which = np.unique(seeds.hashes, return_inverse=True)
    shared = docs.sparkSession.sparkContext.broadcast((seeds.numbers, seeds.size, distinct))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, size, distinct = shared.value
        total = np.zeros(len(distinct), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                hashes = _sequences(np.array([numbers.get(w, 0) for w in _words(text)], np.uint64), size)
                at = np.searchsorted(distinct, hashes := hashes[hashes > 0])
                at[at == len(distinct)] = 0
                at = at[distinct[at] == hashes] if len(distinct) else at[:0]
                np.add.at(total, at, 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["seed", "times"])

    counts = docs.select("text").mapInArrow(count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times")).toPandas()
    times = np.zeros(len(distinct), np.int64)
    times[counts["seed"].to_numpy(int)] = counts["times"]
    sizes = np.array([len(x) for x in seeds.items])
    least = np.maximum(1, np.minimum((SEED_SHARE * sizes).astype(int), sizes - 1 - seeds.edits))
    order = np.lexsort((times[which], seeds.item))
    starts = np.searchsorted(seeds.item[order], np.arange(len(sizes)))
    rank = np.empty(len(order), int)
    rank[order] = np.arange(len(order)) - starts[seeds.item[order]]
    rare = rank < (seeds.edits + least)[seeds.item]
    return _Seeds(seeds.numbers, seeds.items, seeds.size, seeds.hashes[rare], seeds.item[rare], seeds.place[rare], seeds.edits, least)


def align(items: Sequence[np.ndarray], passages: Sequence[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of pairs of word numbers: 1 for an equal word, -1 for another, a missing or an added one.

    All pairs advance together, an item word at a time.
    """
    width, height = max(map(len, passages), default=0), max(map(len, items), default=0)
    right, down = np.zeros((len(items), width), np.int64), np.full((len(items), height), -1)
    for i, (item, passage) in enumerate(zip(items, passages, strict=True)):
        right[i, : len(passage)] = passage
        down[i, : len(item)] = item
    along = np.arange(width + 1)
    row, best = np.zeros((len(items), width + 1), np.int64), np.zeros(len(items), np.int64)
    for k in range(height):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(right == down[:, k : k + 1], 1, -1))
        row = np.maximum.accumulate(new + along, axis=1) - along
        best = np.maximum(best, row.max(axis=1, initial=0))
    return best


def _candidates(seeds: _Seeds, text: np.ndarray) -> list[tuple[int, int, int]]:
    """``item, start, end`` of the passages around enough seeds; those on nearly the same diagonal share one."""
    at, which = seeds.found(text)
    item, line = seeds.item[which], at - seeds.place[which]
    order = np.lexsort((line, item))
    item, line = item[order], line[order]
    ahead = np.arange(len(item)) + seeds.least[item] - 1
    inside = np.flatnonzero(ahead < len(item))
    ahead = ahead[inside]
    enough = inside[(item[ahead] == item[inside]) & (line[ahead] <= line[inside] + seeds.edits[item[inside]])]
    found: list[tuple[int, int, int]] = []
    last = None
    for i, start in zip(item[enough].tolist(), line[enough].tolist(), strict=True):
        slack = int(seeds.edits[i])
        end = start + len(seeds.items[i]) + slack
        if last is None or last[0] != i or start > last[1] + slack:
            found.append((i, max(0, start - slack), end))
            last = i, start
        else:
            found[-1] = *found[-1][:2], end
    return found


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score`` for each test item that a document contains, exactly or edited.

    ``score`` is the best alignment's, divided by the item's words. Case and
    punctuation don't count. Items with fewer than ``LEAST_WORDS`` words, null
    ones included, are too short to tell a copy from chance and match nothing;
    nor do null texts. Repeated rows of either table give repeated rows.
    """
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, score double"
    rows = benchmark.select("item_id", "text").toLocalIterator()
    found = docs.sparkSession.createDataFrame([], schema)
    while block := list(islice(rows, BLOCK_ITEMS)):
        found = found.unionAll(_search(docs, block, min_score, schema))
    return found


def _search(docs: DataFrame, block: list, min_score: float, schema: str) -> DataFrame:
    seeds = _only_rare(docs, _block([r.text for r in block], SEED_WORDS, min_score))
    shared = docs.sparkSession.sparkContext.broadcast((seeds, [r.item_id for r in block]))
    item_type = to_arrow_type(StructType.fromDDL(schema)["item_id"].dataType)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, names = shared.value
        for batch in batches:
            pairs, passages = [], []
            best: dict[tuple[int, int], float] = {}

            def settle(pairs=pairs, passages=passages, best=best) -> None:
                for pair, score in zip(pairs, align([seeds.items[i] for _, i in pairs], passages), strict=True):
                    best[pair] = max(best.get(pair, 0), score / len(seeds.items[pair[1]]))
                pairs.clear()
                passages.clear()

            for row, text in enumerate(batch.column("text").to_pylist()):
                numbers = seeds.numbered(text)
                for item, start, end in _candidates(seeds, numbers):
                    pairs.append((row, item))
                    passages.append(numbers[start:end])
                    if len(pairs) == 256:
                        settle()
            settle()
            kept = [(row, item, score) for (row, item), score in best.items() if score >= min_score]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array([k[0] for k in kept], pa.int64())),
                    pa.array([names[k[1]] for k in kept], item_type),
                    pa.array([k[2] for k in kept], pa.float64()),
                ],
                ["doc_id", "item_id", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def without_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no test item.

    Each row is judged by its own text, whether its ``doc_id`` is null or shared.
    """
    rows = stored(as_rows(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-texts")
    leaked = benchmark_copies(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark).select(F.col("doc_id").alias("key"))
    return rows.join(leaked, "key", "left_anti").select("row.*")
