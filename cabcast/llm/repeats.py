"""Removes byte strings that occur more than once anywhere in a corpus.

Every 200-byte window is filed under its rarest-looking 32-byte piece, the one
with the smallest hash. Equal windows have equal pieces, so they meet wherever
they are. Neighbouring windows with the same piece form a segment, and work
goes on in three steps:

1. Segments with the same piece are sorted by their hash. Equal neighbours are
   repeats as a whole; segments with a piece of their own are unique.
2. What is left, segments that share a piece but differ, is dealt into pools of
   bounded size. Each pool gets a run-length compressed Burrows-Wheeler index,
   whose matching statistics tell which windows occur twice.
3. A piece with more text than a pool may hold has its windows compared by
   their own hashes, spread over all tasks.

Copies within one Arrow batch are settled before any shuffle, so even a
document that makes up a third of the corpus sends few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabcast.llm.run_index import repeated_starts
from cabcast.llm.shared import stored, text_bytes

LENGTH = 200
_PIECE = 32
#: Most text of one pool, and of one piece's segments within it.
POOL_BYTES = 2_000_000
_BUFFER = 1 << 19
_PLACE = np.uint64((1 << 21) - 1)  # low bits for a place in a buffer

_random = np.random.default_rng(11)
_BYTE_VALUES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = int(_random.integers(0, 2**62)) * 4 + 5
_POWERS, _INVERSES = (np.cumprod(np.full(4 * _BUFFER, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 2**64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), 2 * reach
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :])


def _segments(buffer: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, piece hash and own hash of each segment of the texts in a buffer."""
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[buffer] * _POWERS[: len(buffer)], dtype=np.uint64)])

    def hashes(starts, stops):
        return _mix((prefix[stops] - prefix[starts]) * _INVERSES[starts])

    size = min(_PIECE, length)
    at = np.arange(len(buffer) - size + 1)
    pieces = hashes(at, at + size)
    smallest = _window_minimum(pieces & ~_PLACE | at.astype(np.uint64), length - size + 1) & _PLACE
    starts = np.arange(len(smallest))
    inside = starts + length <= ends[np.searchsorted(ends, starts, side="right")]
    starts, smallest = starts[inside], smallest[inside].astype(np.int64)
    first = np.flatnonzero(np.diff(smallest, prepend=-1))
    windows = np.diff(first, append=len(starts))
    start, piece = starts[first], smallest[first]
    own = hashes(start, start + windows + length - 1)
    return start, windows, pieces[piece], _mix(own + (piece - start).astype(np.uint64) * np.uint64(0x5851F42D4C957F2D) + windows.astype(np.uint64))


def _buffers(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to buffers, long ones in overlapping parts: bytes, ends of the parts, and their rows and offsets."""
    parts, rows, offsets, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), _BUFFER):
            parts.append(text[at : at + _BUFFER + length - 1])
            rows.append(row)
            offsets.append(at)
            size += len(parts[-1])
            if size >= _BUFFER:
                yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(rows), np.array(offsets)
                parts, rows, offsets, size = [], [], [], 0
    if size:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), np.array(rows), np.array(offsets)


def _filed(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Row, start, windows, piece, hash of the segments of some texts, and whether the hash occurred twice among them."""
    found = []
    for buffer, ends, rows, offsets in _buffers(texts, length):
        if len(buffer) >= length:
            start, windows, piece, own = _segments(buffer, ends, length)
            part = np.searchsorted(ends, start, side="right")
            found.append((rows[part], start - np.concatenate([[0], ends])[part] + offsets[part], windows, piece, own))
    if not any(len(f[0]) for f in found):
        return [np.empty(0, np.int64)] * 5 + [np.empty(0, bool)]
    row, start, windows, piece, own = map(np.concatenate, zip(*found, strict=True))
    _, first, which, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    again = count[which] > 1
    settled = again & (first[which] != np.arange(len(own)))  # one of the copies still meets the other batches
    piece[settled] = _mix(own[settled] + np.flatnonzero(settled).astype(np.uint64))
    # Settled neighbours become one row: a text of one character is a few rows, not one for each byte.
    follows = settled[1:] & settled[:-1] & (row[1:] == row[:-1]) & (start[1:] == start[:-1] + windows[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~follows]))
    return [row[head], start[head], np.add.reduceat(windows, head), piece[head].view(np.int64), own[head].view(np.int64), again[head]]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_bytes().alias("text")).withColumn("text_key", F.xxhash64("text"))


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_key == b.text_key)


def _compared(texts: DataFrame, length: int) -> DataFrame:
    """Segments that are repeats as a whole, and those (``open``) that share a piece with different ones."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "start", "windows", "piece", "own", "again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, *columns = _filed(batch.column("text").to_pylist(), length)
            ids = [batch.column(n).take(pa.array(row)) for n in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], names)

    filed = texts.mapInArrow(run, f"doc_id {kind}, text_key long, start long, windows long, piece long, own long, again boolean")
    order = Window.partitionBy("piece").orderBy("own")
    beside = [F.lag("own").over(order), F.lead("own").over(order)]
    either = lambda test: F.coalesce(test(beside[0]), F.lit(False)) | F.coalesce(test(beside[1]), F.lit(False))
    return (
        filed.withColumns({"repeated": F.col("again") | either(lambda x: x == F.col("own")), "open": either(lambda x: x != F.col("own"))})
        .where("repeated or open")
        .select("doc_id", "text_key", "start", "windows", "piece", "repeated", "open")
    )


def _pooled(slices: DataFrame, pools: int, length: int) -> DataFrame:
    """Runs of windows that occur twice within a pool."""

    def run(pool: pa.Table) -> pa.Table:
        flags = repeated_starts(pool.column("slice").to_pylist(), length)
        sizes = np.array([len(f) for f in flags])
        edges = np.diff(np.concatenate([np.concatenate([f, [False]]) for f in flags]).astype(np.int8), prepend=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        begins = np.concatenate([[0], np.cumsum(sizes + 1)])
        row = np.searchsorted(begins, first, side="right") - 1
        start = pool.column("start").to_numpy()[row] + first - begins[row]
        ids = [pool.column(n).take(pa.array(row)) for n in ("doc_id", "text_key")]
        return pa.table([*ids, pa.array(start), pa.array(last - first)], ["doc_id", "text_key", "start", "windows"])

    kind = slices.schema["doc_id"].dataType.simpleString()
    return (
        slices.withColumn("pool", F.pmod("piece", F.lit(pools)))
        .select("pool", "doc_id", "text_key", "start", "slice")
        .groupBy("pool")
        .applyInArrow(run, f"doc_id {kind}, text_key long, start long, windows long")
    )


def _by_window(slices: DataFrame, length: int) -> DataFrame:
    """Windows that occur twice, each compared by its own hash."""
    single = slices.select("doc_id", "text_key", "start", "slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("i"))
    hashed = single.select(
        "doc_id", "text_key", (F.col("start") + F.col("i")).alias("start"),
        F.xxhash64(F.substring("slice", F.col("i").cast("int") + 1, F.lit(length))).alias("own"),
    )
    order = Window.partitionBy("own").orderBy("start")
    twice = F.lag("own").over(order).isNotNull() | F.lead("own").over(order).isNotNull()
    return hashed.withColumn("twice", twice).where("twice").select("doc_id", "text_key", "start", F.lit(1).cast("long").alias("windows"))


def repeated_windows(docs: DataFrame, length: int = LENGTH, pool_bytes: int = POOL_BYTES) -> DataFrame:
    """Runs of window starts, ``doc_id, text_key, start, windows``, whose ``length`` bytes start elsewhere too."""
    texts = _texts(docs)
    compared = stored(_compared(texts, length), "repeats")
    open_ = compared.where("open")
    text = F.col("windows") + length - 1
    pools = 1 + (open_.agg(F.sum(text)).first()[0] or 0) // pool_bytes
    large = open_.groupBy("piece").agg(F.sum(text).alias("bytes")).where(F.col("bytes") > pool_bytes).select("piece", F.lit(True).alias("large"))
    wanted = open_.join(large, "piece", "left")
    slices = stored(
        texts.join(wanted, _same_text(texts, wanted)).select(
            wanted.doc_id, wanted.text_key, "start", "windows", "piece", "large",
            F.substring("text", F.col("start").cast("int") + 1, text.cast("int")).alias("slice"),
        ),
        "slices",
    )
    whole = compared.where("repeated").select("doc_id", "text_key", "start", "windows")
    return whole.unionAll(_pooled(slices.where("large is null"), pools, length)).unionAll(_by_window(slices.where("large"), length))


def without_repeats(docs: DataFrame, length: int = LENGTH, pool_bytes: int = POOL_BYTES) -> DataFrame:
    """Each document without the bytes that a repeated string of ``length`` bytes covers.

    Returns ``doc_id, n_bytes, starts, ends, kept`` for every row of ``docs``: the
    removed runs as two arrays of byte places, and the remaining bytes joined.
    All occurrences go, the first included. Strings are judged on the input, and
    matches never cross documents. Null texts count as empty; rows that repeat a
    text, with or without the same ``doc_id``, are repeats of each other.
    """
    texts = _texts(docs)
    spans = repeated_windows(docs, length, pool_bytes).groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(text: bytes, spans: list[dict]) -> tuple[list[int], list[int], bytes]:
        starts, ends, kept, at = [], [], [], 0
        for start, windows in sorted((s["start"], s["windows"]) for s in spans):
            if starts and start <= ends[-1]:
                ends[-1] = max(ends[-1], start + windows + length - 1)
            else:
                starts.append(start)
                ends.append(start + windows + length - 1)
        for start, end in zip(starts, ends, strict=True):
            kept.append(text[at:start])
            at = end
        return starts, ends, b"".join([*kept, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [cut(t, s or ()) for t, s in zip(texts, batch.column("spans").to_pylist(), strict=True)]
            starts, ends, kept = zip(*rows, strict=True) if rows else ((), (), ())
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()), pa.array(starts, longs), pa.array(ends, longs), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "starts", "ends", "kept"],
            )

    return (
        texts.join(spans, _same_text(texts, spans), "left")
        .select(texts.doc_id, "text", "spans")
        .mapInArrow(run, f"doc_id {kind}, n_bytes long, starts array<long>, ends array<long>, kept binary")
    )
