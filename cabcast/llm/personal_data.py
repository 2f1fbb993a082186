"""Personal data in texts: fixed patterns, and a linear-chain conditional random field.

The patterns find well-formed mail addresses, IP addresses, card and phone
numbers. The model adds spans that look alike but break a pattern, such as a
card number with a wrong digit. It labels tokens by the shapes of the word and
its neighbours, is trained from a small labelled table, and finds the best
labels for many passages at once by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabcast.llm.personal_data_examples import LABELLED
from cabcast.llm.shared import as_rows

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each ``@`` outwards, so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        else:
            done = max(done, at + 1) if start == at else done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of well-formed personal data, by kind and start; places count code points."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 40 and 13 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.findall("[0-9]", m[0])) <= 15]
    return found


#: Ways to write ``@`` and the dots of a mail address that keep it from being collected.
_SPELLED_AT = r"[(\[{<] ?(?i:at|ät|arroba|arobase) ?[)\]}>]"
_SPELLED_DOT = r"[(\[{<] ?(?i:dot|punkt|punto|point) ?[)\]}>]"
_TOKEN = re.compile(rf"[^\W\d_]+|\d+|(?P<at>{_SPELLED_AT})|(?P<dot>{_SPELLED_DOT})|[^\w\s]|_")
_SIGN = re.compile(rf"[0-9@]|{_SPELLED_AT}")
_AROUND = 40  # characters of context on both sides of a digit or @
_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
_LABELS = ("", *(f"{part}{kind}" for kind in KINDS for part in ("B", "I")))
#: Labels that may follow each other: a span's inner tokens follow only its own kind.
_ALLOWED = np.array([[b[:1] != "I" or a[1:] == b[1:] for b in _LABELS] for a in _LABELS])
_FORBIDDEN = -1e4


def _tokens(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[str]]:
    """Places and shapes of a passage's tokens; a shape also says if white space stands before."""
    places, shapes, last = [], [], -1
    for m in _TOKEN.finditer(text, start, end):
        word = m[0]
        if word[0].isdigit():
            shape = f"9{min(len(word), 20)}"
        elif word[0].isalpha():
            shape = ("A" if word[0].isupper() else "a") + str(min(len(word), 3))
        else:
            shape = {"at": "@", "dot": "."}.get(m.lastgroup, word)
        places.append(m.span())
        shapes.append(shape if m.start() == last else f" {shape}")
        last = m.end()
    return places, shapes


def _passages(text: str) -> list[tuple[int, int]]:
    """Surroundings of digits and ``@``, also spelled out, without which there is none of the kinds; neighbours are joined."""
    found: list[tuple[int, int]] = []
    for m in _SIGN.finditer(text):
        if found and m.start() < found[-1][1]:
            found[-1] = found[-1][0], m.end() + _AROUND
        else:
            found.append((max(found[-1][1] if found else 0, m.start() - _AROUND), m.end() + _AROUND))
    return found


@dataclass
class SpanModel:
    """A linear-chain conditional random field: weights of shapes by offset, and of label pairs."""

    shapes: dict[str, int]
    emit: np.ndarray  # offset, shape, label
    step: np.ndarray  # label, next label

    def _scores(self, shapes: Sequence[str]) -> np.ndarray:
        ids = np.array([self.shapes.get(s, 0) for s in shapes])
        padded = np.concatenate([np.ones(3, int), ids, np.ones(3, int)])  # 1 stands beyond the ends
        return sum(self.emit[i, padded[i : i + len(ids)]] for i in range(len(_OFFSETS)))

    def best_labels(self, passages: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """Viterbi over all passages together; those of like length share a batch."""
        order = sorted(range(len(passages)), key=lambda i: len(passages[i]))
        best: list[np.ndarray] = [np.empty(0, int)] * len(passages)
        step = np.where(_ALLOWED, self.step, _FORBIDDEN)
        for at in range(0, len(order), 256):
            rows = order[at : at + 256]
            sizes = np.array([len(passages[i]) for i in rows])
            scores = np.zeros((len(rows), sizes.max(initial=0), len(_LABELS)))
            for r, i in enumerate(rows):
                if sizes[r]:
                    scores[r, : sizes[r]] = self._scores(passages[i])
            came = np.zeros(scores.shape, np.int8)
            state = np.where(_ALLOWED[0], 0.0, _FORBIDDEN) + scores[:, 0] if scores.shape[1] else scores.sum(1)
            for t in range(1, scores.shape[1]):
                ways = state[:, :, None] + step
                came[:, t] = ways.argmax(1)
                moved = ways.max(1) + scores[:, t]
                state = np.where((t < sizes)[:, None], moved, state)
            label = state.argmax(1)
            labels = np.zeros(scores.shape[:2], int)
            for t in range(scores.shape[1] - 1, -1, -1):
                labels[:, t] = label
                label = np.where((t < sizes) & (t > 0), came[np.arange(len(rows)), t, label], label)
            for r, i in enumerate(rows):
                best[i] = labels[r, : sizes[r]]
        return best


def parse_examples(lines: str) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Texts with their labelled spans, from lines that mark a span as ``[kind text]``."""
    examples = []
    for line in filter(None, lines.splitlines()):
        text, spans = "", []
        for plain, kind, marked in re.findall(rf"([^\[]+)|\[({'|'.join(KINDS)}) ([^\]]+)\]", line):
            if kind:
                spans.append((kind, len(text), len(text) + len(marked)))
            text += plain or marked
        examples.append((text, spans))
    return examples


def train(examples: Iterable[tuple[str, list[tuple[str, int, int]]]], rounds: int = 150, decay: float = 0.02) -> SpanModel:
    """Fits the model by gradient ascent on the examples' likelihood, with a penalty on large weights."""
    shapes: dict[str, int] = defaultdict(lambda: len(shapes) + 2)
    data = []
    for text, spans in examples:
        places, names = _tokens(text, 0, len(text))
        labels = np.zeros(len(names), int)
        for kind, start, end in spans:
            inner = [i for i, (a, b) in enumerate(places) if a >= start and b <= end]
            labels[inner] = _LABELS.index(f"I{kind}")
            labels[inner[:1]] = _LABELS.index(f"B{kind}")
        ids = np.array([shapes[s] for s in names])
        data.append((np.stack([np.concatenate([np.ones(3, int), ids, np.ones(3, int)])[i : i + len(ids)] for i in range(len(_OFFSETS))]), labels))
    size = len(_LABELS)
    emit, step = np.zeros((len(_OFFSETS), len(shapes) + 2, size)), np.zeros((size, size))
    past = [np.full_like(emit, 1e-8), np.full_like(step, 1e-8)]
    at = np.arange(len(_OFFSETS))[:, None]
    for _ in range(rounds):
        up = [-decay * emit, -decay * step]
        for ids, labels in data:
            single, double = _marginals(emit[at, ids].sum(0), np.where(_ALLOWED, step, _FORBIDDEN))
            np.add.at(up[0], (at, ids), np.eye(size)[labels] - single)
            np.add.at(up[1], (labels[:-1], labels[1:]), 1)
            up[1] -= double
        for weights, gradient, seen in zip((emit, step), up, past, strict=True):
            seen += gradient**2
            weights += 0.3 * gradient / np.sqrt(seen)
    return SpanModel(dict(shapes), emit, step)


def _marginals(scores: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each token's label, and the expected number of each label pair."""

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)

    ahead, back = scores.copy(), np.zeros_like(scores)
    ahead[0] += np.where(_ALLOWED[0], 0.0, _FORBIDDEN)
    for t in range(1, len(scores)):
        ahead[t] += total(ahead[t - 1][:, None] + step, 0)
    for t in range(len(scores) - 2, -1, -1):
        back[t] = total(step + scores[t + 1] + back[t + 1], 1)
    whole = total(ahead[-1], 0)
    pairs = np.exp(ahead[:-1, :, None] + step + (scores + back)[1:, None] - whole)
    return np.exp(ahead + back - whole), pairs.sum(0)


def find_spans(texts: Sequence[str], model: SpanModel) -> list[list[tuple[str, int, int, bool]]]:
    """``kind, start, end, pattern`` for each text, by kind and start; the model's spans don't overlap a pattern's."""
    found, passages = [], []
    for row, text in enumerate(texts):
        signs = _passages(text)
        found.append([(*span, True) for span in pattern_spans(text)] if signs else [])
        passages += [(row, *_tokens(text, *p)) for p in signs]
    for (row, places, _), labels in zip(passages, model.best_labels([p[2] for p in passages]), strict=True):
        taken = [(a, b) for _, a, b, pattern in found[row] if pattern]
        begins = [i for i, x in enumerate(labels) if _LABELS[x][:1] == "B"]
        for i in begins:
            last = i
            while last + 1 < len(labels) and _LABELS[labels[last + 1]][:1] == "I":
                last += 1
            start, end = places[i][0], places[last][1]
            if _SIGN.search(text := texts[row][start:end]) and len(text) > 5 and all(end <= a or start >= b for a, b in taken):
                found[row].append((_LABELS[labels[i]][1:], start, end, False))
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), *s[1:3])) for spans in found]


def personal_spans(text: Column, model: SpanModel | None = None) -> Column:
    """Spans of personal data of a text column, see :func:`find_spans`; null counts as empty."""
    model = model or train(parse_examples(LABELLED))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = find_spans(texts.tolist(), model)
        return pd.Series([[dict(zip(("kind", "start", "end", "pattern"), s, strict=True)) for s in row] for row in found], dtype=object)

    return spans(F.coalesce(text, F.lit("")))


def redacted(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``[email]``.

    Overlapping spans become one replacement. Null texts stay null. ``n_chars``,
    if there is such a column, follows the new text; other columns stay as they are.
    """
    model = model or train(parse_examples(LABELLED))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def replaced(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
            parts, at = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                if start >= at:
                    parts += [text[at:start], f"[{kind}]"]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        filled = texts.fillna("").tolist()
        return pd.Series([None if missing else replaced(t, s) for t, s, missing in zip(filled, find_spans(filled, model), texts.isna(), strict=True)], dtype=object)

    rows = as_rows(docs).withColumn("new", clean("row.text"))
    changed = {"text": F.col("new")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("new").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
