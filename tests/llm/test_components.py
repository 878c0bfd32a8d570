"""Connected components where one node has very many links, and signatures of near copies."""

from __future__ import annotations

import numpy as np
import pytest

from sensorflow.llm.components import _star, connected_components
from sensorflow.llm.minhash import least_agreement, signature


def test_hubs_and_chains(spark):
    hub = [(5000, i) for i in range(5001, 8000)] + [(i, 9000) for i in range(5000, 6500)]
    chain = [(i, i + 1) for i in range(100, 140)]
    rows = [*hub, *hub[:10], *chain, (3, 3), (None, 4), (140, 9000)]
    links = spark.createDataFrame(rows, "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {n: 100 for pair in [*hub, *chain] for n in pair}
    assert connected_components(links.limit(0)).count() == 0


def test_steps_have_short_plans(spark):
    """Each step reads its links a few times only, so that its plan stays small on the driver."""
    links = spark.range(100).selectExpr("id as a", "id + 1 as b")
    for both_ways in (True, False):
        plan = _star(links, both_ways)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Range (") == 2


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_signatures_of_links_agree(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        both = rng.integers(0, 2**64, size, dtype=np.uint64)
        shared = size * 8 // 10
        x, y = both[: shared + (size - shared) // 2], np.concatenate([both[:shared], both[shared + (size - shared) // 2 :]])
        agree = np.frombuffer(signature(x), np.uint8) == np.frombuffer(signature(y), np.uint8)
        assert agree.sum() >= least_agreement(80)
    other = rng.integers(0, 2**64, size, dtype=np.uint64)
    assert (np.frombuffer(signature(both), np.uint8) == np.frombuffer(signature(other), np.uint8)).sum() < least_agreement(80)
