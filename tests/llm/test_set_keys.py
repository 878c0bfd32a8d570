"""Keys of shingle sets, by which equal documents are told from others."""

from __future__ import annotations

import numpy as np

from sensorflow.llm.common import Memo
from sensorflow.llm.minhash import _hash, set_key, shingles


def test_the_order_of_words_changes_both_keys():
    words = Memo(_hash)
    texts = ["a b c d a b c", "b c d a b c a", "c d a b c a b", "a b c d", "d c b a", "a c b d"]
    for which in (8, 9):
        assert len({set_key(shingles(t, 4, words), which) for t in texts}) == len(texts)
        assert set_key(np.empty(0, np.uint64), which) == 0
    assert set_key(shingles("x y z w x y z w x", 4, words), 8) == set_key(shingles("x y z w x y z w x y z w", 4, words), 8)
