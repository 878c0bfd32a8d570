"""Counting the tokens of whole texts as a SentencePiece BPE model cuts them.

No piece of the model spans from a word to the blank after it, so a text's words are cut on
their own. New words are held together in ragged arrays and merged in step: in every round
each word joins its best pair wherever it stands, until no word has a pair left; what remains
is counted. Counts of words seen before are looked up.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART = re.compile("▁+[^▁]*")
_MOST_WORDS = 400_000
_LONG = 24


class PieceCounter:
    """Token counts under the BPE model in ``model_file``."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = sorted(((model.id_to_piece(i), model.get_score(i)) for i in plain), key=lambda x: -x[1])
        if any("▁" in p.lstrip("▁") for p, _ in pieces):
            raise ValueError("the model has pieces that span words")
        self.ids = {p: i for i, (p, _) in enumerate(pieces)}
        scores = sorted({s for _, s in pieces}, reverse=True)
        place = {s: i for i, s in enumerate(scores)}
        self.rank = np.array([place[s] for _, s in pieces] + [0], np.int64)
        self.pairs = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        base = len(pieces) + 1
        joins = sorted((self.ids[p[:i]] * base + self.ids[p[i:]], n) for p, n in self.ids.items() for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids)
        self.base, self.keys, self.made = base, np.array([k for k, _ in joins] or [-1]), np.array([n for _, n in joins] or [0])
        self.none, self.known = len(pieces), {}

    def _merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        key = a * self.base + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a != self.none) & (b != self.none), self.made[at], -1)

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, all words merged in step."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        ids = self.ids
        symbol = np.fromiter((ids.get(c, self.none) for c in text), np.int64, len(text))
        word = np.repeat(np.arange(len(words)), lengths)
        out = np.zeros(len(words), np.int64)
        lost = np.flatnonzero(symbol == self.none)  # characters without a piece become bytes
        np.add.at(out, word[lost], np.array([len(text[i].encode()) - 1 for i in lost], np.int64))
        never = np.iinfo(np.int64).max
        made = np.full(len(symbol), -1)
        made[:-1] = np.where(word[:-1] == word[1:], self._merge(symbol[:-1], symbol[1:]), -1)
        while len(symbol):
            place = np.where(made >= 0, self.rank[made], never)
            start = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat(place, start)
            ends = np.r_[start[1:], len(symbol)]
            done = best == never
            out[word[start[done]]] += (ends - start)[done]
            at = np.flatnonzero((place == np.repeat(best, ends - start)) & (place != never))
            # Of places that overlap, as in a run of one letter, every second one joins.
            first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(at - np.repeat(at[first], np.diff(first, append=len(at)))) % 2 == 0]
            symbol[at] = made[at]
            keep = np.repeat(~done, ends - start)
            keep[at + 1] = False
            now = np.cumsum(keep) - 1
            symbol, word, made, at = symbol[keep], word[keep], made[keep], now[at]
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(symbol) - 1)
                made[left] = np.where((word[left] == word[right]) & (left != right), self._merge(symbol[left], symbol[right]), -1)
        return out

    def _cut(self, word: str) -> list[str]:
        """Long words, cut where no piece can span."""
        if len(word) <= _LONG:
            return [word]
        at = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.pairs), len(word)]
        return [word[i:j] for i, j in zip(at, at[1:], strict=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; 0 for NULL and empty texts."""
        known = self.known
        if len(known) > _MOST_WORDS:
            known.clear()
        split = []
        for text in texts:
            text = (text or "").replace("▁", " ")
            plain = "  " not in text and text[:1] != " "
            split.append((text.split(" ") if plain else [p[1:] for p in _PART.findall("▁" + text.replace(" ", "▁"))]) if text else [])
        new = list({w for words in split for w in words}.difference(known))
        for i in range(0, len(new), 50_000):
            part = new[i : i + 50_000]
            cut = [self._cut("▁" + w) for w in part]
            counts = self.counts([x for xs in cut for x in xs])
            starts = np.cumsum([0, *map(len, cut)])[:-1]
            known.update(zip(part, np.add.reduceat(counts, starts).tolist(), strict=True))
        return [sum(map(known.__getitem__, words)) for words in split]


def token_counts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) for every row; NULL and empty texts have neither bytes nor tokens.

    Every executor reads the model from ``model_file``. Texts are counted whole, without begin
    or end tokens; strings that look like special tokens are ordinary text.
    """

    def run(batches):
        counter = PieceCounter(model_file)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                texts = part.column(1).to_pylist()
                yield pa.record_batch([part.column(0), part.column(2), pa.array(counter.count(texts), pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, "id long, n_bytes long, n_tokens long")
