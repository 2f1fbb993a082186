"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word comes in as a vector of its own, as the mean
of its letter groups' vectors, and with a fixed number that the caller knows of
it. Attention weighs the states of both directions, and a logistic unit gives
the window's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]
_LEARNING_RATE = 0.01
#: Vectors of words and letters learn this much slower: with many of them, a small sample is soon learned by heart.
_SLOWER = {"words": 0.05, "letters": 0.05}


def new_weights(n_words: int, n_letter_groups: int, width: int = 8, states: int = 8, seed: int = 11) -> Weights:
    """Random weights. Word 0 fills up short windows."""
    rng = np.random.default_rng(seed)
    normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    weights = {"words": normal(0.05, n_words, width), "letters": normal(0.3, n_letter_groups, width // 2)}
    for way in ("ahead", "back"):
        weights[f"{way}_in"] = normal(0.4, width + width // 2 + 1, 3 * states)
        weights[f"{way}_state"] = normal(0.3, states, 3 * states)
        weights[f"{way}_bias"] = np.zeros(3 * states, np.float32)
    return weights | {"attention": normal(0.1, 2 * states), "out": normal(0.3, 2 * states), "out_bias": np.full(1, -1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def word_inputs(weights: Weights, words: np.ndarray, known: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Input vectors of words, from their numbers, what is known of them and their letter groups up to each of ``ends``."""
    sizes = np.diff(ends, prepend=0)
    spelled = np.add.reduceat(weights["letters"][letters], ends - sizes, axis=0) / sizes[:, None]
    return np.column_stack([weights["words"][words], spelled, known]).astype(np.float32)


def _steps(weights: Weights, way: str, inputs: np.ndarray, windows: np.ndarray) -> Iterator[tuple]:
    """The gates and states of one direction, word by word; ``windows`` names rows of ``inputs``."""
    projected = inputs @ weights[f"{way}_in"] + weights[f"{way}_bias"]
    n = projected.shape[1] // 3
    state = np.zeros((len(windows), n), np.float32)
    places = range(windows.shape[1])
    for place in places if way == "ahead" else reversed(places):
        given, own = projected[windows[:, place]], state @ weights[f"{way}_state"]
        gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
        before, state = state, new + keep * (state - new)
        yield place, before, own, keep, reset, new, state


def _pooled(weights: Weights, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention shares, pooled states and scores of windows; ``states`` is by place, window and unit."""
    looks = np.where(filled.T, states @ weights["attention"], -1e9)
    shares = np.exp(looks - looks.max(axis=0))
    shares /= shares.sum(axis=0)
    pooled = np.einsum("pw,pwu->wu", shares, states)
    return shares, pooled, _sigmoid(pooled @ weights["out"] + weights["out_bias"])


def _states(weights: Weights, inputs: np.ndarray, windows: np.ndarray, passes: dict[str, list] | None = None) -> np.ndarray:
    """States of both directions by place, window and unit; ``passes`` collects what the gradients need."""
    n = weights["ahead_state"].shape[0]
    states = np.empty((windows.shape[1], len(windows), 2 * n), np.float32)
    for way, units in (("ahead", slice(0, n)), ("back", slice(n, 2 * n))):
        for step in _steps(weights, way, inputs, windows):
            states[step[0], :, units] = step[-1]
            if passes is not None:
                passes.setdefault(way, []).append(step)
    return states


def scores(weights: Weights, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Scores from 0 to 1 of windows, whose rows name ``inputs``; input 0 fills up."""
    return _pooled(weights, _states(weights, inputs, windows), windows > 0)[2]


def gradients(weights: Weights, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean log loss by weight and by input. But for the filler, windows share no inputs."""
    passes: dict[str, list] = {}
    states = _states(weights, inputs, windows, passes)
    shares, pooled, score = _pooled(weights, states, windows > 0)
    n = weights["ahead_state"].shape[0]
    error = ((score - labels) * importance / len(labels)).astype(np.float32)
    found = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["out"]
    to_shares = np.einsum("wu,pwu->pw", to_pooled, states)
    to_looks = shares * (to_shares - (shares * to_shares).sum(axis=0))
    found["attention"] = np.einsum("pw,pwu->u", to_looks, states)
    to_states = shares[:, :, None] * to_pooled + to_looks[:, :, None] * weights["attention"]
    to_inputs = np.zeros_like(inputs)
    for way, units in (("ahead", slice(0, n)), ("back", slice(n, 2 * n))):
        turn = weights[f"{way}_state"]
        to_turn, to_projected = np.zeros_like(turn), np.zeros((len(inputs), 3 * n), np.float32)
        carried = np.zeros((len(windows), n), np.float32)
        for place, before, own, keep, reset, new, _ in reversed(passes[way]):
            carried = carried + to_states[place, :, units]
            to_new = carried * (1 - keep) * (1 - new * new)
            to_keep = carried * (before - new) * keep * (1 - keep)
            to_reset = to_new * own[:, 2 * n :] * reset * (1 - reset)
            to_own = np.column_stack([to_keep, to_reset, to_new * reset])
            to_turn += before.T @ to_own
            carried = carried * keep + to_own @ turn.T
            change = np.column_stack([to_keep, to_reset, to_new])
            filler = windows[:, place] == 0
            to_projected[windows[~filler, place]] += change[~filler]
            to_projected[0] += change[filler].sum(axis=0)
        found |= {f"{way}_state": to_turn, f"{way}_in": inputs.T @ to_projected, f"{way}_bias": to_projected.sum(axis=0)}
        to_inputs += to_projected @ weights[f"{way}_in"].T
    return found, to_inputs


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """``values`` summed by row number."""
    return np.column_stack([np.bincount(rows, column, n) for column in values.T]).astype(np.float32)


def input_gradients(weights: Weights, to_inputs: np.ndarray, words: np.ndarray, letters: np.ndarray, ends: np.ndarray) -> Weights:
    """Gradients of the words' and letter groups' vectors."""
    width, sizes = weights["words"].shape[1], np.diff(ends, prepend=0)
    spelled = np.repeat(to_inputs[:, width:-1] / sizes[:, None], sizes, axis=0)
    return {"words": _summed(words, to_inputs[:, :width], len(weights["words"])), "letters": _summed(letters, spelled, len(weights["letters"]))}


class Adam:
    """Changes weights by the Adam rule."""

    def __init__(self, weights: Weights, rate: float = _LEARNING_RATE):
        self.weights, self.rate, self.time = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, found: Weights) -> None:
        self.time += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.time) / (1 - 0.9**self.time)
        for name, gradient in found.items():
            self.mean[name] += 0.1 * (gradient - self.mean[name])
            self.square[name] += 0.001 * (gradient**2 - self.square[name])
            self.weights[name] -= (_SLOWER.get(name, 1) * rate * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)).astype(np.float32)
