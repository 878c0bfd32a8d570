"""Phrases whose words stand together often, for each language.

Counting every phrase of a large corpus would move several times its size. A first pass therefore
finds out which phrases can be frequent at all: every task counts the hashes of its phrases, and
each range of hashes is merged into a Misra-Gries summary. A summary whose capacity exceeds its
mass divided by the threshold never loses a phrase that reaches the threshold. The survivors mark
a bitmap of fixed size, and a second pass counts exactly the phrases that it lets through.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import store

#: Marks and line breaks that end a piece become full stops, which stand alone between words.
_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
#: Words taken at a time; a task needs some 300 bytes for each.
_TOKENS = 250_000
#: Bits of the phrase filter's index; the filter takes 16 MB, whatever the corpus.
_FILTER = 27
#: Phrases that one summary should see at most; they reach their task in one Arrow batch.
_MASS = 20_000_000
_MIX = np.random.default_rng(20250111).integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hash(word: bytes) -> int:
    return 0 if word == b"." else xxhash.xxh3_64_intdigest(word) | 1


def _chunks(batches):
    """(languages, words, words in each text) for many texts at a time; a full stop ends each piece."""
    langs, words, sizes = [], [], []
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = (text.as_py() or "").encode().lower().translate(_ENDS).replace(b".", b" . ").split()
            found.append(b".")
            langs.append(lang)
            words += found
            sizes.append(len(found))
            if len(words) >= _TOKENS:
                yield langs, words, sizes
                langs, words, sizes = [], [], []
    if words:
        yield langs, words, sizes


def _phrases(langs: list[str], words: list[bytes], sizes: list[int], most_words: int):
    """(number of words, starts, keys) of all phrases up to ``most_words`` words that lie in one piece."""
    distinct = pa.array(words, pa.binary()).dictionary_encode()
    h = np.array([_hash(w) for w in distinct.dictionary.to_pylist()], np.uint64)[distinct.indices.to_numpy()]
    lang = np.repeat(np.array([xxhash.xxh3_64_intdigest(x) for x in langs], np.uint64), sizes) * _MIX[7]
    inside, key = h != 0, lang
    for n in range(most_words):
        if n:
            inside, key = inside[:-1] & (h[n:] != 0), key[:-1]
        key = key + h[n:] * _MIX[n]
        starts = np.flatnonzero(inside)
        yield n + 1, starts, key[starts]


def _summaries(most_words: int, bits: int, parts: int):
    """Rows (part, keys, counts): the phrases of a chunk, by the upper ``bits`` bits of their hashes.

    Phrases of each length have rows of their own, so that a task holds only one length at a time.
    Keys count from the start of their part. They are sorted and stored as the gaps between them,
    bytes of equal worth together, since the upper ones are mostly zero and compress well.
    """
    span = (1 << bits) // parts

    def run(batches):
        for chunk in _chunks(batches):
            for _, _, keys in _phrases(*chunk, most_words):
                keys, counts = np.unique(keys >> np.uint64(64 - bits), return_counts=True)
                at = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) * np.uint64(span))
                out = [(p, _gaps(keys[i:j] - np.uint64(p * span)), counts[i:j].astype("<u4").tobytes()) for p, i, j in zip(range(parts), at, at[1:], strict=False) if i < j]
                if out:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "keys", "counts"])

    return run


def _gaps(keys: np.ndarray) -> bytes:
    gaps = np.diff(keys, prepend=np.uint64(0))
    width = 4 if gaps.max() < 1 << 32 else 8
    return gaps.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _keys(gaps: bytes, n: int) -> np.ndarray:
    width = len(gaps) // n
    return np.cumsum(np.frombuffer(gaps, np.uint8).reshape(width, n).T.copy().view(f"<u{width}").ravel(), dtype=np.uint64)


class Summary:
    """A Misra-Gries summary that keeps every key seen ``least`` times or more.

    Merging adds counts up. Above its capacity, which is twice what it has seen by ``least``, the
    same amount is taken off all counters and those at zero go; ``lost`` is what was taken off in
    all. It stays below ``least``, so a key that reaches it keeps a counter.
    """

    def __init__(self, least: int):
        self.least, self.mass, self.lost = least, 0, 0
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def merge(self, keys: list[np.ndarray], counts: list[np.ndarray]) -> None:
        self.mass += int(sum(c.sum() for c in counts))
        keys, counts = np.concatenate([self.keys, *keys]), np.concatenate([self.counts, *counts])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        capacity = 2 * self.mass // self.least + 1
        if len(keys) > capacity:
            off = min(int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]), self.least - 1 - self.lost)
            self.lost += off
            keys, counts = keys[counts > off], counts[counts > off] - off
        self.keys, self.counts = keys, counts

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.lost >= self.least]


def _survivors(least: int, bits: int, parts: int):
    """Filter words (at, bits) that mark all phrases of a part that may be frequent; batches are sorted by part."""

    def run(batches):
        part, summary, keys, counts, size = None, None, [], [], 0

        def marks():
            summary.merge(keys, counts)
            place = (summary.survivors() + np.uint64(part * ((1 << bits) // parts))) >> np.uint64(bits - _FILTER)
            at, first = np.unique(place >> np.uint64(6), return_index=True)
            marked = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(first) else place
            return pa.record_batch([pa.array(at.view(np.int64)), pa.array(marked.view(np.int64))], ["at", "bits"])

        for batch in batches:
            for p, gaps, n in zip(*batch.columns, strict=True):
                if p.as_py() != part:
                    if summary:
                        yield marks()
                    part, summary, keys, counts, size = p.as_py(), Summary(least), [], [], 0
                counts.append(np.frombuffer(n.as_buffer(), "<u4").astype(np.int64))
                keys.append(_keys(gaps.as_buffer(), len(counts[-1])))
                size += len(keys[-1])
                if size > max(250_000, len(summary.keys)):
                    summary.merge(keys, counts)
                    keys, counts, size = [], [], 0
        if summary:
            yield marks()

    return run


def _counts(most_words: int, shared):
    """Rows (lang, phrase, words, n): the phrases of a chunk that the filter lets through, and each language's words."""
    shift = np.uint64(64 - _FILTER)

    def run(batches):
        for langs, words, sizes in _chunks(batches):
            of = np.repeat(np.arange(len(langs)), sizes)
            for n, starts, keys in _phrases(langs, words, sizes, most_words):
                place = keys >> shift
                hit = np.flatnonzero(shared.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1))
                _, first, counts = np.unique(keys[hit], return_index=True, return_counts=True)
                at = starts[hit[first]].tolist()
                out = [langs[i] for i in of[at]], [b" ".join(words[i : i + n]).decode() for i in at], [n] * len(at), counts.tolist()
                if n == 1:
                    totals = Counter()
                    for lang, total in zip(langs, np.bincount(of[starts], minlength=len(langs)).tolist(), strict=True):
                        totals[lang] += total
                    for column, values in zip(out, (totals.keys(), [None] * len(totals), [0] * len(totals), totals.values()), strict=True):
                        column += values
                yield pa.record_batch([pa.array(c, t) for c, t in zip(out, (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)], ["lang", "phrase", "words", "n"])

    return run


def frequent_phrases(docs: DataFrame, most_words: int = 4, least: int = 30) -> DataFrame:
    """(lang, phrase, words, n) of all phrases found ``least`` times or more, for (lang, text).

    Each language also has one row without a phrase, of 0 words, that counts all its words.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    mass = most_words * size // 4
    # Sixteen times as many keys as phrases, so that rare ones seldom share a key.
    bits = max(_FILTER, mass.bit_length() + 4)
    parts = 1 << max(5, (mass // _MASS).bit_length())
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = docs.select("lang", "text").mapInArrow(_summaries(most_words, bits, parts), "part int, keys binary, counts binary")
    ranged = summaries.repartition(max(width, parts), "part").sortWithinPartitions("part")
    marks = ranged.mapInArrow(_survivors(least, bits, parts), "at long, bits long").toArrow()
    passed = np.zeros(1 << (_FILTER - 6), np.uint64)
    passed[marks.column("at").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(passed)
    found = docs.select("lang", "text").mapInArrow(_counts(most_words, shared), "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most_words: int = 4, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    Words are the text between blanks, with A-Z in lower case, within pieces that marks and line
    breaks end. Phrases have 2 to ``most_words`` words and ``a`` >= ``least`` places. A phrase cut
    in two, whose parts have l and r places, scores 2,000,000 a / (l + r), rounded down; its lowest
    cut counts. A phrase found to ``inside`` percent or more in one longer phrase is left out.
    ``n`` counts the language's words. A NULL language is ``und``; NULL and empty texts have no
    words; repeated rows count each time.
    """
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    counts = store(frequent_phrases(rows, most_words, least), "phrase-counts")
    candidates = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    cuts = candidates.select(
        "lang", "phrase", F.col("n").alias("a"),
        F.posexplode(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")))).alias("k", "cut"),
    ).select("lang", "phrase", "a", "k", "cut.*")
    # A part stands wherever its phrase does, so its count is among the frequent ones.
    l, r = (counts.where("phrase is not null").select(F.col("lang"), F.col("phrase").alias(side), F.col("n").alias(c)) for side, c in (("left", "l"), ("right", "r")))
    scored = cuts.join(l, ["lang", "left"]).join(r, ["lang", "right"])
    scored = scored.withColumn("score", F.expr("(cast(2000000 as decimal(20, 0)) * a) div cast(l + r as decimal(20, 0))"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    lengths = F.sequence(F.lit(2), F.col("words") - 1)
    shorter = F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: part(i, m))))
    longer = candidates.where("words > 2").select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = best.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
