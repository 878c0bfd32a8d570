"""Phrase mining against plain counting, on invented texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from sensorflow.llm import collocations


def plain(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        words[lang] += 0
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = []
    for lang, c in counts.items():
        known = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + n] for p, a in known.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * a >= 80 * c[p[i : i + n]]}
        scored = []
        for p in known.keys() - inside:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(6)
    words = [*"abcdefgh", "É", "Über", "été", "x\x00y", "\x1c", "'s", "new", "York"]
    texts = [None, "", " \t", "New york " * 5000, "of the, of the. OF THE\x0bof the"] + ["".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]) for w in rng.choices(words, range(1, len(words) + 1), k=rng.randint(1, 60))) for _ in range(400)]
    rows = [(rng.choice(["en", "de", None, "und"]), t) for t in texts] + [("fr", "only once")]
    df = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, text string, n long, phrase string").repartition(6)
    for least, top in ((30, 2000), (5, 20)):
        got = sorted(tuple(r) for r in collocations.collocations(df, least=least, top=top).collect())
        assert got == plain(rows, least, top) and got


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summary_keeps_all_frequent_keys_within_its_capacity():
    rng = np.random.default_rng(2)
    keys = np.concatenate([rng.integers(0, 2**40, 300_000), np.repeat(rng.integers(0, 2**40, 50), 30), np.full(20_000, 5)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = collocations.Summary(30)
    for part in np.array_split(keys, 40):
        summary.merge(*([x] for x in np.unique(part, return_counts=True)))
        assert len(summary.keys) <= max(20_000, 2 * summary.mass // 30 + 1)
    found, counts = np.unique(keys, return_counts=True)
    assert np.isin(found[counts >= 30], summary.survivors()).all()
    assert len(summary.survivors()) < 1000 or summary.lost < 29


def test_tasks_hold_few_words_at_a_time():
    """Both passes over 1.2 million words of made-up text; a million held at once take 129 MB."""
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.zipf(1.3, 2000) % 100_000)) for _ in range(600)]
    batches = [pa.record_batch([["en"] * 100, texts[i : i + 100]], ["lang", "text"]) for i in range(0, 600, 100)]
    some = SimpleNamespace(value=np.ones(1 << 21, np.uint64))
    for task in (collocations._summaries(4, 34, 64), collocations._counts(4, some)):
        tracemalloc.start()
        try:
            assert sum(out.num_rows for out in task(iter(batches)))
            assert tracemalloc.get_traced_memory()[1] < 80e6
        finally:
            tracemalloc.stop()
