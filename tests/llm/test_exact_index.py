"""The directory of the exact-copy index and how its buckets are dealt to tasks."""

from __future__ import annotations

import hashlib

import numpy as np

from sensorflow.llm.exact_index import directory, exact_duplicates, owners


def test_only_overfull_buckets_split():
    sizes = np.array([9.0, 9, 1, 1, 1, 1, 1, 1])
    assert directory(sizes, 100).tolist() == [0]
    assert directory(sizes, 10).tolist() == [0, 1, 2, 4]
    assert directory(sizes, 0).tolist() == list(range(8))


def test_owners_take_neighbouring_buckets_of_equal_size():
    sizes = np.random.default_rng(4).integers(0, 100, 1 << 12).astype(float)
    of = owners(sizes, directory(sizes, 500), 16)
    assert len(of) == len(sizes) and (np.diff(of) >= 0).all() and set(of) == set(range(16))
    held = np.bincount(of, sizes)
    assert held.max() < 1.2 * held.mean()
    assert owners(np.zeros(8), directory(np.zeros(8), 5), 4).tolist() == [0] * 8


def test_many_small_buckets_find_all_copies(spark):
    """Made-up texts: copies of each other spread over many batches, rows without an id or text."""
    texts = [f"text {i % 300} " * (i % 300) for i in range(2000)] + [None, "", None]
    rows = [(None if i % 50 == 7 else i, t) for i, t in enumerate(texts)]
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), capacity=2_000).collect()
    assert len(found) == len(rows)
    want = {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in g if i is not None), default=None), len(g)) for t, g in groups.items()}
    assert all((r["keep_id"], r["group_size"]) == want[r["text_sha256"]] for r in found)
    assert sorted(r["text_sha256"] for r in found if r["kept"]) == sorted(want)
