"""The severity model on small texts that are made up for the test."""

from __future__ import annotations

import numpy as np

from sensorflow.llm.toxicity import fit, grade, presence


def test_presence_is_the_matrix_of_words_held():
    texts, words = ["Bad worse bad", None, "", "fine bad", "fine"], [b"bad", b"fine", b"worse"]
    x, dense = presence(texts, words), np.array([[1, 0, 1], [0, 0, 0], [0, 0, 0], [1, 1, 0], [0, 1, 0]])
    weights, shares = np.array([0.5, -2.0, 4.0]), np.array([1.0, 2.0, 3.0, 4.0, 5.0])
    assert np.allclose(x.by_text(weights), dense @ weights) and np.allclose(x.by_word(shares), dense.T @ shares)
    assert presence([], words).by_word(np.empty(0)).tolist() == [0, 0, 0]


def test_severity_rises_with_the_grades():
    texts = ["calm words"] * 40 + ["rude words"] * 20 + ["rude vile words"] * 20 + ["rude vile cruel words"] * 20
    grades, words = np.repeat([0, 1, 2, 3], [40, 20, 20, 20]), [b"calm", b"cruel", b"rude", b"vile"]
    model = fit(presence(texts, words), words, grades)
    assert (np.diff(model.thresholds) > 0).all()
    found = [model.score(t).sum() for t in ("calm words", "rude words", "rude vile words", "rude vile cruel words")]
    assert np.allclose(found, [0, 1, 2, 3], atol=0.4)


def test_grades_of_plain_labels():
    words = [b"a", b"b", b"c", b"d", b"calm"]
    x = presence(["a calm", "a b", "a b c d", "calm", "calm"], words)
    assert grade(x, np.array([1, 1, 1, 0, 0], bool)).tolist() == [1, 2, 3, 0, 0]
    assert grade(x, np.zeros(5, bool)).tolist() == [0] * 5 and grade(x, np.ones(5, bool)).tolist() == [1] * 5
