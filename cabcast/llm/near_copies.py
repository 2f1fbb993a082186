"""Near-copy search on 64-bit SimHash fingerprints, pruned by distances to pivots.

Every distinct fingerprint is compared only within groups that agree on two of
``max_bits + 2`` bit blocks: fingerprints that differ in at most ``max_bits``
bits share at least one such group. Within a group, a table of Hamming
distances to fixed pivot fingerprints discards pairs: by the triangle
inequality, two fingerprints are at least as far apart as their distances to
any pivot differ. Only the survivors are compared bit by bit.

A group never yields all its pairs. Each fingerprint that has been reached
leaves the search, so a group gives at most one link for each member, which is
all that components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabcast.llm.components import connected_components
from cabcast.llm.hashing import xxh64
from cabcast.llm.shared import arrays, as_rows, checkpointed, stored, text_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Reference fingerprints whose distances are tabled.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
#: Members of a group that one task compares; larger groups are dealt out as pairs of parts.
GROUP_PART = 20_000
_SHINGLES_AT_ONCE = 1 << 14
_BYTES_AT_ONCE = 1 << 20


def simhashes(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of texts: a bit is set if it is set in over half of the text's shingles' hashes."""
    joined = [b" ".join(text.lower().split()) for text in texts]  # on bytes: A-Z only, and ASCII white space only
    buffer = b" ".join([*joined, b""])
    ends = np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" "))
    starts = np.concatenate(([0], ends[:-1] + 1))
    buffer += bytes(8)  # the hash reads whole words of eight bytes
    n_words = np.array([text.count(b" ") + 1 for text in joined])
    after = np.cumsum(n_words)  # the word that follows each text
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    owner = np.repeat(np.arange(len(texts)), n_shingles)
    first = np.arange(len(owner)) + (after - n_words - np.cumsum(n_shingles) + n_shingles)[owner]
    last = np.minimum(first + shingle_words, after[owner]) - 1
    set_bits = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(owner), _SHINGLES_AT_ONCE):
        part = slice(at, at + _SHINGLES_AT_ONCE)
        begin = starts[first[part]]
        hashes = xxh64(buffer, begin, ends[last[part]] - begin)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        owners, runs = np.unique(owner[part], return_index=True)
        set_bits[owners] += np.add.reduceat(bits, runs, axis=0, dtype=np.int64)
    prints = np.packbits(2 * set_bits > n_shingles[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return np.where([bool(text) for text in joined], prints, np.uint64(0))


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``_BYTES_AT_ONCE``."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= _BYTES_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a long) of every row; texts without words get zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.concatenate([np.empty(0, np.uint64), *(simhashes(x, shingle_words) for x in _portions(batch.column("text")))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _block_masks(max_bits: int) -> list[int]:
    """Bit masks of all pairs of ``max_bits + 2`` blocks, as signed 64-bit numbers."""
    edges = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group_part: int = GROUP_PART) -> DataFrame:
    """Links ``a, b`` that connect every two fingerprints that are at most ``max_bits`` apart.

    ``prints`` has one column of distinct fingerprints. Two close ones are linked
    directly or through others that are close as well; a link may come more than
    once. Groups beyond
    ``group_part`` are cut into parts, and each pair of parts is a task's work.
    """
    name = prints.columns[0]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col(name).bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_block_masks(max_bits))])
    members = prints.select(F.col(name).alias("print"), F.explode(keys).alias("key")).select("print", "key.*")
    sizes = members.groupBy("band", "bits").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / group_part)
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    cells = (
        members.join(sizes, ["band", "bits"])
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("band", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)  # the last cell so far, which may go on in the next batch
        for batch in batches:
            held = np.concatenate([held, np.array(arrays(batch, "cell", "print"))], axis=1)
            whole = np.searchsorted(held[0], held[0][-1])
            if whole:
                yield _links(held[:, :whole], max_bits)
                held = held[:, whole:]
        if held.size:
            yield _links(held, max_bits)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _links(cells: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal cells (first row) of fingerprints (second row)."""
    prints = np.ascontiguousarray(cells[1]).view(np.uint64)
    to_pivots = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    starts = np.flatnonzero(np.diff(cells[0], prepend=cells[0][0] - 1))
    sizes = np.diff(starts, append=len(prints))
    pairs = starts[sizes == 2]  # most groups are pairs: all at once
    found = [_close(prints, to_pivots, pairs, pairs + 1, max_bits)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        found += _spread(prints, to_pivots, np.arange(start, start + size), max_bits)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], ["a", "b"])


def _close(prints: np.ndarray, to_pivots: np.ndarray, a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the index pairs, those that the pivots don't discard and that are close indeed."""
    left = np.abs(to_pivots[a] - to_pivots[b]).max(axis=1, initial=0) <= max_bits
    a, b = a[left], b[left]
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    return a[near], b[near]


def _spread(prints: np.ndarray, to_pivots: np.ndarray, rest: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that span each component of a group; what has been reached isn't compared again."""
    found = []
    while rest.size:
        front, rest = [rest[0]], rest[1:]
        while front and rest.size:
            at = np.full(rest.size, front.pop())
            a, b = _close(prints, to_pivots, at, rest, max_bits)
            if b.size:
                found.append((a, b))
                front.extend(b)
                rest = np.setdiff1d(rest, b, assume_unique=True)
    return found


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included. Null and empty texts have fingerprint zero and are linked like any
    other. Repeated rows stay repeated. Rows with a null ``doc_id`` take part, but
    can't name a component: it is null only where no member has an id.
    """
    prints = checkpointed(fingerprints(docs, shingle_words))
    firsts = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(near_links(firsts.select("fingerprint"), max_bits))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so different texts that share a
    ``doc_id`` both stay, and copies without one are found as well. A row without
    an id stays only where no row of its group has one. Columns stay as they are.
    """
    rows = stored(as_rows(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-rows")
    groups = near_copy_groups(rows.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, max_bits)
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("id"), "id", "key")).alias("first")).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")
