"""Severity of toxic language by cumulative-link ordinal regression.

The probability that a text's grade is k or more is the logistic function of one score minus
the k-th threshold. All thresholds share the score, a sum of weights over the text's distinct
words and stems; they are ordered. The expected severity is the sum of these probabilities.

Labels that only tell toxic texts from clean ones are graded by :func:`grade`. Severity then says how
much toxic wording a text holds, not how much harm a reader would see in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> set[bytes]:
    """Distinct words of a whole text, and the stems that inflected words share.

    Words are letters only, with A-Z in lower case; a stem is the first six bytes and a hyphen.
    """
    words = set((text or "").encode().translate(_LETTERS).split())
    return words | {w[:6] + b"-" for w in words if len(w) > 5}


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: np.ndarray

    def score(self, text: str | None) -> np.ndarray:
        """Probabilities that the grade is 1 or more, 2 or more, and so on."""
        return _logistic(sum(self.weights[w] for w in self.weights.keys() & words_of(text)) - self.thresholds)


def informative_words(texts: list[str], toxic: np.ndarray, least_z: float = 5.0, least_docs: int = 4) -> list[bytes]:
    """Words whose share of documents differs between toxic and clean texts beyond chance.

    Words are counted by their hashes, which keeps the sample's vocabulary small in memory.
    """
    hashed = [np.fromiter(map(xxh3_64_intdigest, words_of(t)), np.uint64) for t in texts]
    keys, at = np.unique(np.concatenate([*hashed, np.empty(0, np.uint64)]), return_inverse=True)
    is_toxic = np.repeat(toxic, [len(h) for h in hashed])
    c1, c0 = np.bincount(at[is_toxic], minlength=len(keys)), np.bincount(at[~is_toxic], minlength=len(keys))
    n1, n0 = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    p = (c0 + c1 + 1) / (n0 + n1 + 2)
    far = np.abs(c1 / n1 - c0 / n0) >= least_z * np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0))
    kept = set(keys[far & (c0 + c1 >= least_docs)].tolist())
    return sorted({w for t in texts for w in words_of(t) if xxh3_64_intdigest(w) in kept}) if kept else []


@dataclass
class Presence:
    """Which words each text holds, as a sparse matrix of ones: ``text`` and ``word`` are their places."""

    text: np.ndarray
    word: np.ndarray
    texts: int
    words: int

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each text's words."""
        return np.bincount(self.text, weights[self.word], self.texts)

    def by_word(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of the texts that hold each word."""
        return np.bincount(self.word, weights[self.text], self.words)


def presence(texts: list[str], words: list[bytes]) -> Presence:
    """Find the words in the texts."""
    place = {w: i for i, w in enumerate(words)}
    held = [np.array(sorted(place[w] for w in place.keys() & words_of(t)), np.int64) for t in texts]
    return Presence(np.repeat(np.arange(len(texts)), [len(h) for h in held]), np.concatenate([*held, np.empty(0, np.int64)]), len(texts), len(words))


def fit(x: Presence, words: list[bytes], grades: np.ndarray, steps: int = 600, decay: float = 2e-4) -> SeverityModel:
    """Fit shared weights and ordered thresholds by gradient descent on the log-likelihood."""
    levels = max(1, int(grades.max(initial=0)))
    above = (grades[:, None] >= np.arange(1, levels + 1)).astype(float)
    # Thresholds are the first one plus positive steps, which keeps them in order.
    p = np.concatenate([np.zeros(len(words)), [1.0], np.zeros(levels - 1)])
    m, v = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1):
        gaps = np.exp(np.clip(p[len(words) + 1 :], -10, 10))
        limits = p[len(words)] + np.concatenate([[0.0], np.cumsum(gaps)])
        over = np.column_stack([np.ones(x.texts), _logistic(x.by_text(p[: len(words)])[:, None] - limits), np.zeros(x.texts)])
        rows = np.arange(x.texts)
        hit = np.maximum(over[rows, grades] - over[rows, grades + 1], 1e-9)
        slope = over * (1 - over)
        by_limit = np.zeros((x.texts, levels + 2))
        by_limit[rows, grades] += slope[rows, grades] / hit
        by_limit[rows, grades + 1] -= slope[rows, grades + 1] / hit
        by_limit = by_limit[:, 1:-1] / max(1, x.texts)
        down = by_limit.sum(0)  # the log-likelihood falls by this much as a threshold rises
        tail = np.cumsum(down[::-1])[::-1]
        grad = np.concatenate([decay * p[: len(words)] - x.by_word(by_limit.sum(1)), [tail[0]], tail[1:] * gaps])
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        p = p - 0.05 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    gaps = np.exp(np.clip(p[len(words) + 1 :], -10, 10))
    return SeverityModel(dict(zip(words, p[: len(words)].tolist(), strict=True)), p[len(words)] + np.concatenate([[0.0], np.cumsum(gaps)]))


def grade(x: Presence, toxic: np.ndarray) -> np.ndarray:
    """Severity grades for texts labelled only toxic or clean: clean ones are 0.

    Toxic texts are 1 with at most one of the words that set toxic texts apart, 2 with up to
    three, and 3 with more.
    """
    shares = [x.by_word(side.astype(float)) / max(1, side.sum()) for side in (toxic, ~toxic)]
    typical = (shares[0] > shares[1]) & (toxic.any() and not toxic.all())
    n = x.by_text(typical.astype(float))
    return np.where(toxic, 1 + (n > 1) + (n > 3), 0)


def fit_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SeverityModel:
    """Fit on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    Labels and texts that are NULL are left out, as are all but one row of a repeated id.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("__id")).agg(F.max(label_col).alias("__toxic"))
    picked = known.orderBy(F.xxhash64("__id"), "__id").limit(sample_rows)
    rows = docs.where(F.col(text_col).isNotNull()).join(F.broadcast(picked), docs[id_col].cast("long") == F.col("__id"))
    found = rows.select("__id", F.col("__toxic").cast("int").alias("__toxic"), F.col(text_col).alias("__text")).toLocalIterator()
    seen = {r["__id"]: (r["__text"], r["__toxic"] > 0) for r in found}
    order = sorted(seen)
    texts, toxic = [seen[i][0] for i in order], np.array([seen[i][1] for i in order], bool)
    words = informative_words(texts, toxic)
    x = presence(texts, words)
    return fit(x, words, grade(x, toxic))


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", name: str = "severity") -> DataFrame:
    """Add a struct (severity, toxic) for each text.

    ``severity`` is the expected grade, ``toxic`` whether a grade of 1 or more is likelier than
    not. NULL and empty texts score like texts without any informative word.
    """

    @F.pandas_udf("severity double, toxic boolean")
    def scored(texts: pd.Series) -> pd.DataFrame:
        p = [model.score(t) for t in texts]
        return pd.DataFrame({"severity": [float(x.sum()) for x in p], "toxic": [bool(x[0] >= 0.5) for x in p]})

    return docs.withColumn(name, scored(F.col(text_col)))
