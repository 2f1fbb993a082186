"""Scores documents for toxicity with a recurrent network that is trained from labelled rows.

A text is read in overlapping windows of words, to its end, and the document's
score is that of its worst window, so a short outburst in a long text counts.

What is known of a word beforehand is how unevenly labelled documents of either kind use
it. For training, that comes from the other half of the rows, so the network
doesn't learn to trust words that only its own rows set apart.
"""

from __future__ import annotations

import pickle
import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cabcast.llm import recurrent
from cabcast.llm.hashing import xxh64
from cabcast.llm.shared import text_bytes

WINDOW, STRIDE = 64, 32
#: Labelled rows of each kind that a model is trained from at most, and windows that a row gives at most.
MAX_LABELLED, MAX_WINDOWS = 4000, 6
#: Words with a vector of their own, and documents that must hold them.
MAX_WORDS, LEAST_DOCUMENTS = 20_000, 4
LETTER_GROUPS = 4096
_BATCHES, _BATCH = 500, 128
#: Share of words that training treats as unknown, so that rare words aren't learned by heart.
_HIDDEN = 0.95
#: Standard deviations by which chance alone may set a word apart.
_CHANCE = 3
_BYTES_AT_ONCE, _OVERLAP = 1 << 19, 1 << 11
_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


class Words(NamedTuple):
    """The words of several texts: their hashes, letter groups with each word's end, and words by text."""

    hashes: np.ndarray
    letters: np.ndarray
    ends: np.ndarray
    by_text: np.ndarray


class Model(NamedTuple):
    """A trained network with its known words' hashes, sorted, and how unevenly they are used."""

    weights: recurrent.Weights
    hashes: np.ndarray
    known: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Each text's score, that of its worst window."""
        words = split_words(texts)
        numbers = self.numbers(words.hashes)
        inputs = recurrent.word_inputs(self.weights, numbers, self.known[numbers], words.letters, words.ends)
        windows, owner = _windows(words.by_text)
        found = np.zeros(len(texts))
        np.maximum.at(found, owner, recurrent.scores(self.weights, inputs, windows))
        return found

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of words; 0 is the filler, 1 stands for all unknown ones."""
        at = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes, at + 2, 1) * (hashes > 0)


def split_words(texts: list[bytes]) -> Words:
    """Runs of letters and digits in lower case; the first word is the filler and belongs to no text."""
    buffer = b"0 " + b" ".join([*texts, bytes(8)]).lower()
    signs = np.frombuffer(buffer, np.uint8)
    in_word = _LETTER[signs]
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    hashes = xxh64(buffer, starts, sizes)
    hashes[0] = 0
    plain = np.where(in_word, signs, 0).astype(np.int32)
    groups = (np.roll(plain, 1) * 961 + plain * 31 + np.roll(plain, -1)) % LETTER_GROUPS
    text_ends = np.cumsum([len(text) + 1 for text in texts]) + 2
    return Words(hashes, groups[in_word], np.cumsum(sizes), np.diff(np.searchsorted(starts, text_ends), prepend=1))


def _windows(by_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows over the texts' words as rows of word places, 0 where a text ends, and each one's text."""
    number = np.maximum(-(-(by_text - WINDOW) // STRIDE), 0) + 1
    owner = np.repeat(np.arange(len(by_text)), number)
    nth = np.arange(len(owner)) - (np.cumsum(number) - number)[owner]
    first = nth * STRIDE
    places = first[:, None] + np.arange(WINDOW)
    start = np.cumsum(by_text) - by_text + 1
    return np.where(places < by_text[owner, None], places + start[owner, None], 0), owner


def _unevenness(words: np.ndarray, documents: np.ndarray, toxic: np.ndarray, n_words: int) -> np.ndarray:
    """How far each word's number of toxic documents is from the expected one, beyond what chance allows.

    ``toxic`` has the label of each place in ``words``, ``documents`` its document.
    """
    pairs, first = np.unique(documents.astype(np.int64) << 32 | words, return_index=True)
    words, toxic = pairs & 0xFFFFFFFF, toxic[first]
    share = min(max(toxic.mean() if len(toxic) else 0.5, 0.001), 0.999)
    number = np.bincount(words, minlength=n_words)
    off = np.bincount(words, toxic, n_words) - share * number
    off = off / np.sqrt(np.maximum(number, 1) * share * (1 - share))
    known = np.sign(off) * np.clip((np.abs(off) - _CHANCE) / 4, 0, 3)
    known[:2] = 0
    return known.astype(np.float32)


def fit(rows: Sequence[tuple[list[bytes], int]], toxic_share: float, seed: int = 3) -> Model:
    """A model from rows' windows of text and labels, of which ``toxic_share`` are 1 in truth.

    If the rows don't have both labels, every score is about that share.
    """
    labels = np.array([label for _, label in rows], float)
    texts = [text for windows, _ in rows for text in windows]
    document = np.repeat(np.arange(len(rows)), [len(windows) for windows, _ in rows])
    words = split_words(texts)
    of_word = np.repeat(np.arange(len(texts)), words.by_text)  # the filler has none
    hashes, number = np.unique(words.hashes[1:], return_inverse=True)
    in_documents = np.bincount(np.unique(document[of_word].astype(np.int64) << 32 | number) & 0xFFFFFFFF, minlength=len(hashes))
    common = np.argsort(-in_documents, kind="stable")[:MAX_WORDS]
    hashes = np.sort(np.append(hashes[common[in_documents[common] >= LEAST_DOCUMENTS]], np.uint64(2**64 - 1)))
    model = Model(recurrent.new_weights(len(hashes) + 2, LETTER_GROUPS), hashes, np.zeros(len(hashes) + 2, np.float32))
    if len(np.unique(labels)) < 2:
        share = min(max(toxic_share, 0.01), 0.99)
        model.weights["out"][:], model.weights["out_bias"][:] = 0, np.log(share / (1 - share))
        return model
    numbers, half = model.numbers(words.hashes), document[of_word] % 2
    known = [_unevenness(numbers[1:][half == h], document[of_word][half == h], labels[document[of_word]][half == h], len(model.known)) for h in (0, 1)]
    importance = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    adam, rng = recurrent.Adam(model.weights), np.random.default_rng(seed)
    for _ in range(-(-_BATCHES * _BATCH // len(texts))):
        order = rng.permutation(len(texts))
        for part in np.split(order, range(_BATCH, len(order), _BATCH)):
            batch = split_words([texts[i] for i in part])
            places, owner = _windows(batch.by_text)
            numbers = model.numbers(batch.hashes)
            own = np.where(rng.random(len(numbers)) < _HIDDEN, np.minimum(numbers, 1), numbers)
            other = np.append(0, np.repeat(1 - document[part] % 2, batch.by_text))
            inputs = recurrent.word_inputs(model.weights, own, np.choose(other, [k[numbers] for k in known]), batch.letters, batch.ends)
            row = document[part][owner]
            found, to_inputs = recurrent.gradients(model.weights, inputs, places, labels[row], importance[row])
            adam.step(found | recurrent.input_gradients(model.weights, to_inputs, own, batch.letters, batch.ends))
    return model._replace(known=(known[0] + known[1]) / 2)


def sample_windows(text: bytes, most: int = MAX_WINDOWS) -> list[bytes]:
    """Up to ``most`` windows from all over a text."""
    words = re.findall(rb"[0-9A-Za-z\x80-\xff]+", text)
    starts = range(0, max(len(words) - WINDOW + STRIDE, 1), STRIDE)
    if len(starts) > most:
        starts = random.Random(len(text)).sample(starts, most)
    return [b" ".join(words[i : i + WINDOW]) for i in starts]


def _sampled(labels: DataFrame, most: int) -> tuple[DataFrame, float]:
    """At most ``most`` rows of each label, and the share of label 1 in all rows."""
    rows = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)).alias("draw")).where("toxic in (0, 1)")
    number = {0: 0, 1: 0} | {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    kinds = [rows.where((F.col("toxic") == kind) & (F.col("draw") < (1 << 20) * most / max(n, 1))).limit(most) for kind, n in number.items()]
    return kinds[0].unionAll(kinds[1]), number[1] / max(sum(number.values()), 1)


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Model:
    """A model fitted to ``labels`` (``doc_id, toxic``) of ``docs`` (``doc_id, text``), by one task.

    Of each label, ``most`` rows at most are drawn, and ``MAX_WINDOWS`` windows at most of each
    text. Rows without a label of 0 or 1 don't count. Without both labels, all scores are alike.
    """
    sample, share = _sampled(labels, most)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([sample_windows(text.as_py()) for text in batch.column("text")], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("toxic"), texts], ["draw", "toxic", "windows"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(r["windows"], r["toxic"]) for batch in batches for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows, share))], pa.binary())], ["model"])

    known = sample.select(F.col("doc_id").alias("known"), "toxic", "draw")
    texts = docs.select("doc_id", text_bytes().alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("known"))
    drawn = texts.select("draw", "toxic", "text").mapInArrow(windows, "draw long, toxic int, windows array<binary>")
    # Between rows with the same draw, the text decides, so that equal tables give equal models.
    in_order = drawn.repartition(1).sortWithinPartitions("draw", "toxic", "windows")
    found = in_order.mapInArrow(fitted, "model binary").first()
    return pickle.loads(found.model) if found else fit([], share)


def _parts(texts: pa.Array) -> Iterator[tuple[list[int], list[bytes]]]:
    """Numbers and bytes of texts, about ``_BYTES_AT_ONCE`` at a time; parts of a longer text overlap by some windows."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        text = text.as_py()
        for at in range(0, max(len(text), 1), _BYTES_AT_ONCE):
            start = max(text.rfind(b" ", 0, max(at - _OVERLAP, 0)), 0)
            rows.append(row)
            held.append(text[start : at + _BYTES_AT_ONCE])
            size += len(held[-1])
            if size >= _BYTES_AT_ONCE:
                yield rows, held
                rows, held, size = [], [], 0
    if rows:
        yield rows, held


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row of ``docs`` (``doc_id, text``), from 0 to 1.

    A null text counts as empty; an empty text has the score of a window without
    words. Repeated rows are scored alike.
    """
    schema = StructType([docs.schema["doc_id"], StructField("score", DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(len(batch))
            for rows, texts in _parts(batch.column("text")):
                np.maximum.at(scores, rows, sent.value.scores(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(run, schema)
