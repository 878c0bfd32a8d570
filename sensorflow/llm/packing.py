"""Packing tokenised documents into fixed-length training sequences by minimum bin slack.

Every document gives its full windows away at once; what is left over waits in a pool. A
window starts with the longest rest, and dynamic programming over a bitset of reachable sums
picks the multiset of other rests that fills it closest to its capacity. Each task packs its
own documents, so nothing is shuffled.
"""

from __future__ import annotations

import os
import string
import sys
import unicodedata
from collections import defaultdict
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POOL = 2048
_MOST_WORDS = 250_000
PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers, then an end id."""

    def __init__(self, tokenizer_file: str, end: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(tokenizer_file), np.array([end], "<u4").tobytes()
        self.words: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.met = np.zeros(8 * _MOST_WORDS, bool)  # by hash, which words were met before
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.last[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def _each(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> list[bytes]:
        """Encode words of letters only, many at a time, and cut their ids where a word ends."""
        found: list[bytes] = []
        for i in range(0, len(new), 10_000):
            parts = [new[j : j + 1000] for j in range(i, min(i + 10_000, len(new)), 1000)]
            for part, encoded in zip(parts, self.tokenizer.encode_batch_fast([" ".join(p) for p in parts], add_special_tokens=False), strict=True):
                ids = np.array(encoded.ids, "<u4")
                ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
                raw = ids.tobytes()
                found += [raw[i:j] for i, j in zip([0, *ends], ends, strict=False)] if len(ends) == len(part) else self._each(part)
        return found

    def _keep(self, words: list[str], found: list[bytes]) -> None:
        """Keep the words that were met before: most new words never come again."""
        at = np.fromiter(map(hash, words), np.int64, len(words)) % len(self.met)
        self.words.update(compress(zip(words, found, strict=True), self.met[at].tolist()))
        self.met[at] = True

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words one after another, and how many each has."""
        if len(self.words) > _MOST_WORDS:  # words still in use come back from the old ones
            self.words, self.old = {}, self.words
            self.met[:] = False
        names = words.to_numpy(zero_copy_only=False).tolist()
        raw = list(map(self.words.get, names))
        if self.old:
            back = {w: self.old[w] for w, ids in zip(names, raw, strict=True) if ids is None and w in self.old}
            self.words.update(back)
            raw = [back.get(w) if ids is None else ids for w, ids in zip(names, raw, strict=True)]
        letters = _only_letters(words).to_numpy(zero_copy_only=False).tolist()
        missing = [i for i, ids in enumerate(raw) if ids is None]
        for learn, at in (self._learn, [i for i in missing if letters[i]]), (self._each, [i for i in missing if not letters[i]]):
            new = [names[i] for i in at]
            found = learn(new)
            self._keep(new, found)
            for i, ids in zip(at, found, strict=True):
                raw[i] = ids
        return np.frombuffer(b"".join(raw), "<u4"), np.fromiter(map(len, raw), np.int64, len(raw)) // 4

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_look_up``, but letters are looked up in lower case and without the marks that follow them.

        The tokenizer puts letters in lower case, and always cuts marks off the letters before them.
        It groups marks with what some letters leave behind when it normalises them, so letters have
        to stay letters.
        """
        heads = pc.utf8_rtrim(words, string.punctuation)
        letters = _only_letters(heads)
        marks = np.where(letters, pc.subtract(pc.binary_length(words), pc.binary_length(heads)), 0)
        marked = np.flatnonzero(marks)
        ends = [w[-n:] for w, n in zip(words.take(pa.array(marked)).to_pylist(), marks[marked].tolist(), strict=True)]
        parts = pa.concat_arrays([pc.if_else(letters, pc.utf8_lower(heads), words), pa.array(ends, words.type)]).dictionary_encode()
        ids, sizes = self._look_up(parts.dictionary)
        at = parts.indices.to_numpy()
        pairs = np.full((len(words), 2), len(sizes))  # letters, then marks; the last run is empty
        pairs[:, 0], pairs[marked, 1] = at[: len(words)], at[len(words) :]
        sizes = np.append(sizes, 0)
        return _runs(ids, sizes, pairs.ravel()), sizes[pairs].sum(axis=1)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text; the tokenizer drops white space and never joins across it, so words stand alone."""
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        found = split.flatten().dictionary_encode()
        ids, sizes = self._encode_words(found.dictionary)
        at = found.indices.to_numpy()
        all_ids = _runs(ids, sizes, at).tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        cuts = (4 * ends[split.offsets.to_numpy() - split.offsets[0].as_py()]).tolist()
        return [all_ids[i:j] + self.end for i, j in zip(cuts, cuts[1:], strict=False)]


@cache
def _unstable_letters() -> str:
    """Pattern of the letters that leave a mark behind when normalised or put in lower case, such as İ."""
    letters = filter(str.isalpha, map(chr, range(sys.maxunicode + 1)))
    return f"[{''.join(c for c in letters if not unicodedata.normalize('NFC', c).lower().isalpha())}]"


def _only_letters(words: pa.Array) -> pa.Array:
    """Which words hold nothing but letters, also once they are normalised and in lower case."""
    return pc.and_not(pc.utf8_is_alpha(words), pc.match_substring_regex(words, _unstable_letters()))


def _runs(ids: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The runs numbered ``at``, one after another; ``ids`` holds all runs, ``sizes`` their lengths."""
    n = sizes[at]
    before = np.cumsum(n) - n
    return ids[np.repeat((np.cumsum(sizes) - sizes)[at] - before, n) + np.arange(n.sum())]


@cache
def shared_encoder(tokenizer_file: str, end: int) -> Encoder:
    """One encoder for all tasks of a worker process, which keeps the words it has learnt."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already gives each core a task
    return Encoder(tokenizer_file, end)


def fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to the capacity as it can be.

    ``reach`` has bit s set where some of the lengths so far add up to s; going back through
    its earlier states tells how many of each length made the best sum.
    """
    full, reach, steps = (1 << (capacity + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, reach))
            grown = (reach | reach << length) & full
            if grown == reach:
                steps.pop()
                break
            reach = grown
            if reach >> capacity:
                break
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += 1
            total -= length
    return taken


class Packer:
    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next, self.pool, self.size = capacity, first_id, defaultdict(list), 0

    def add(self, doc: int | None, ids: bytes):
        n, most = len(ids) // 4, self.capacity
        for start in range(0, n - n % most, most):
            yield from self._sequence([(doc, start, ids[4 * start : 4 * (start + most)], n)])
        if n % most:
            self.pool[n % most].append((doc, n - n % most, ids[4 * (n - n % most) :], n))
            self.size += 1
        while self.size > _POOL:
            yield from self._window()

    def _sequence(self, pieces):
        at = 0
        for doc, start, ids, n in pieces:
            yield doc, start, len(ids) // 4, ids, n, self.next, at
            at += len(ids) // 4
        self.next += 1

    def _take(self, length: int):
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.size -= 1
        return piece

    def _best(self):
        longest = max(self.pool)
        pieces = [self._take(longest)]
        for length, n in fill({k: len(v) for k, v in self.pool.items()}, self.capacity - longest).items():
            pieces += [self._take(length) for _ in range(n)]
        return pieces

    def _window(self):
        yield from self._sequence(self._best())

    def rest(self):
        """The pool's end: a window that can't be filled is cut into powers of two, which need no padding."""
        while self.size:
            pieces = self._best()
            left = sum(len(p[2]) // 4 for p in pieces)
            while left:
                room = 1 << (left.bit_length() - 1) if left < self.capacity else self.capacity
                left -= room
                now = []
                while room:
                    doc, start, ids, n = pieces.pop(0)
                    now.append((doc, start, ids[: 4 * room], n))
                    if len(ids) // 4 > room:
                        pieces.insert(0, (doc, start + room, ids[4 * room :], n))
                    room -= len(now[-1][2]) // 4
                yield from self._sequence(now)


def packed(docs: DataFrame, tokenizer_file: str | None = None, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end: int = 1) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. A document's
    ids are its text's, then ``end``; NULL and empty texts have only that. ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's. Repeated rows are packed as often
    as they come. ``capacity`` has to be a power of two. The tokenizer must treat words between
    blanks on their own and drop the blanks, as BPE models with word-end marks do; its file
    defaults to word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity has to be a power of two")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches):
        encoder, packer = shared_encoder(file, end), Packer(capacity, TaskContext.get().partitionId() << 36)

        def pieces():
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    part = batch.slice(i, 1000)
                    for id_, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1)), strict=True):
                        yield from packer.add(id_, ids)
            yield from packer.rest()

        out, size = [], 0
        for piece in pieces():
            out.append(piece)
            size += len(piece[3])
            if size > 8_000_000 or len(out) == 10_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)
                out, size = [], 0
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)
