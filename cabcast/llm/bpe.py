"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded in halves, down to short leaves, and neighbours are joined by
encoding a window around their border anew. The window grows to both sides up
to a place where white space follows another character. No match of the split
pattern spans such a place, and nothing in the pattern looks back, so tokens
outside the window can't change. Decoding joins the bytes of both halves.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Split pattern of the vocabularies in tiktoken's rank format.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest text that is encoded at once. Most documents are longer and get halved; still shorter leaves cost more than they split.
LEAF_CHARACTERS = 1 << 9
_LEAF_TOKENS = 1 << 7
_BORDER = re.compile(r"(?<=\S)(?<![\x1c-\x1f])[ \n]")
#: Runs of white space that the split pattern's matcher would run out of stack on.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{4096,}")


class TreeCodec:
    """Encoder and decoder for one vocabulary, given as the text of its rank file."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = LEAF_CHARACTERS):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._leaf = leaf
        self._base = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={})
        self._sizes = np.zeros(max(tokens.values()) + 1, np.int64)
        for token, rank in tokens.items():
            self._sizes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._encode_window(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        first, last, reach = start, end, 64
        while first == start and reach < 2 * (middle - start):
            borders = [m.start() for m in _BORDER.finditer(text, max(start, middle - reach), middle)]
            first, reach = (borders[-1] if borders else start), 2 * reach
        if border := _BORDER.search(text, middle + 1, end):
            last = border.start()
        before = len(left) - self._tokens(left[::-1], text[first:middle])
        after = self._tokens(right, text[middle:last])
        return np.concatenate([left[:before], self._encode_window(text[first:last]), right[after:]])

    def _encode_window(self, text: str) -> np.ndarray:
        """Tokens of a short text; a long run of white space is one match, without its last character if text follows."""
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._base.encode_ordinary(text[at : run.start()]) + self._base._encode_single_piece(text[run.start() : end])
            at = end
        return np.array(ids + self._base.encode_ordinary(text[at:]), "<u4")

    def _tokens(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up a text."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self._sizes[ids[: size + 1]]), size)) + 1 if size else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of token ids."""
        if len(ids) <= _LEAF_TOKENS:
            return self._base.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> TreeCodec:
    """One codec for each vocabulary in a Python worker."""
    return TreeCodec(ranks, pattern)


def encode_documents(docs: DataFrame, rank_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for every row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ``decoded`` the bytes that they decode to. Null texts count as empty and give
    no tokens. ``rank_file`` is read by the driver; its size doesn't depend on the data.
    """
    with open(os.fspath(rank_file), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks.value, pattern)
        for batch in batches:
            ids = [codec.encode(text) for text in batch.column("text").to_pylist()]
            columns = [
                pa.array([len(x) for x in ids], pa.int64()),
                pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([codec.decode(x) for x in ids], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded binary")
