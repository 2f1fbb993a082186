"""The recurrent network's gradients, and its accuracy on held-out rows of made-up words."""

import random

import numpy as np
import pytest

from cabcast.llm import recurrent, toxicity


def test_gradients_equal_differences_of_the_loss():
    rng = np.random.default_rng(0)
    weights = {k: w.astype(float) for k, w in recurrent.new_weights(10, 20, width=4, states=3).items()}
    words, letters, ends, known = np.arange(8), rng.integers(0, 20, 15), np.array([1, 3, 5, 7, 9, 11, 13, 15]), rng.standard_normal(8)
    windows, labels, importance = np.array([[1, 2, 3, 4], [5, 6, 7, 0]]), np.array([1.0, 0.0]), np.array([1.0, 2.0])
    inputs = lambda: recurrent.word_inputs(weights, words, known, letters, ends)

    def loss():
        score = recurrent.scores(weights, inputs(), windows)
        return -np.mean(importance * (labels * np.log(score) + (1 - labels) * np.log(1 - score)))

    found, to_inputs = recurrent.gradients(weights, inputs(), windows, labels, importance)
    found |= recurrent.input_gradients(weights, to_inputs, words, letters, ends)
    for name, gradient in found.items():
        for place in {tuple(rng.integers(0, n) for n in gradient.shape) for _ in range(8)}:
            before = weights[name][place]
            weights[name][place] = before + 1e-2
            more = loss()
            weights[name][place] = before - 1e-2
            less = loss()
            weights[name][place] = before
            assert gradient[place] == pytest.approx((more - less) / 2e-2, rel=0.03, abs=2e-5), (name, place)


def test_windows_overlap_and_cover_every_word():
    by_text = np.array([0, 1, 64, 65, 200])
    windows, owner = toxicity._windows(by_text)
    starts = np.cumsum(by_text) - by_text + 1
    for text, (start, n) in enumerate(zip(starts, by_text, strict=True)):
        assert set(windows[owner == text].ravel()) - {0} == set(range(start, start + n))
    assert np.bincount(owner).tolist() == [1, 1, 1, 2, 6]


def test_held_out_rows_are_told_apart(spark):
    # Made-up words; none of them means anything.
    rnd = random.Random(5)
    plain = ["".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(300)]

    def text(i):
        words = [rnd.choice(plain) for _ in range(rnd.choice([20, 90, 400]))]
        for _ in range(max(len(words) // 60, 1) if i % 4 == 0 else 0):
            words[rnd.randrange(len(words))] = rnd.choice(["Zorkig", "quimpf!"])
        return " ".join(words)

    rows = [(i, text(i)) for i in range(1200)] + [(None, None), (5000, ""), (5001, "zorkig quimpf " * 9 + "\u00e9 " * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as score", "'x' as toxic")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)] + [(1001, None), (None, 1)], "doc_id int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(1000, 1200)]) >= 0.93
    assert scores[5001] >= 0.5 > scores[5000]


def test_tables_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r.score < 0.5 for r in toxicity.scored(docs, model).collect()} == {True}
    assert toxicity.scored(docs.limit(0), model).isEmpty()
