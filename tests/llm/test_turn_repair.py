"""Conversation repair against a search over all edits, on invented turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from sensorflow.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, id string, row string, part int, h1 string"
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        shown = re.findall("[^\x20\x09-\x0d]", text)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, lines) by Dijkstra's search, ties by the least audit."""
    found, heap, done = faults(turns), [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, lines = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, audit, lines
        if (i, state) in done:
            continue
        done.add((i, state))
        role, after = NEXT[state]
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, (*lines, f"{role}:")))
        if i == len(turns):
            continue
        _, own, text = turns[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, lines))
        if found[i] not in ("blank", "duplicate"):
            late = found[i] == "truncated"
            heapq.heappush(heap, (cost + 2 + late, audit + "R", i + 1, after, (*lines, f"{role}:{text}")))
            kept = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}.get(own[:1], {}).get(state)
            if kept:
                heapq.heappush(heap, (cost + late, audit + "K", i + 1, kept, (*lines, f"{own}:{text}")))


def made_up_turns():
    """Invented turns: NULLs, blank and repeated texts, equal turn numbers, and one conversation of 600 turns."""
    rng = random.Random(8)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(600 if conv == 7 else rng.randint(1, 9)):
            text = rng.choice([None, "", " \t", "Hi.", "Well", "So?", f"No {rng.random()}.", f"And {rng.random()}  ", "ü" * 50 + "!"])
            rows.append((conv, rng.choice([turn, turn, turn, None, turn // 2]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), text, "x", "y", 0, "z"))
    return rows


@pytest.fixture(scope="module")
def repaired(spark):
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ordered = turn_repair.ordered_turns(turns)
    edits = turn_repair.repaired_turns(turns, turn_repair.planned_edits(ordered))
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role or " ", " " if text is None else text))
    return {k: sorted(v, key=lambda t: (t[0] is not None, t[0] or 0, t[1:])) for k, v in groups.items()}, ordered, edits


def test_edits_are_the_cheapest_with_the_least_audit(repaired):
    groups, ordered, edits = repaired
    assert ordered.where("id = 7").select("part").distinct().count() > 1
    got = {r["id"]: tuple(r)[1:] for r in turn_repair.conversation_digests(edits).collect()}
    want = {}
    for conv, turns in groups.items():
        cost, audit, lines = cheapest(turns)
        want[conv] = (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert got == want
    assert {letter for _, audit, _ in want.values() for letter in audit} == set("DIKR")


def test_fault_counts(repaired):
    groups, ordered, _ = repaired
    got = {r["id"]: tuple(r)[1:] for r in turn_repair.turn_faults(ordered).collect()}
    for conv, turns in groups.items():
        known, found = [t for t, *_ in turns if t is not None], faults(turns)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:], strict=False)]
        gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
        assert got[conv] == (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs))


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    ordered = turn_repair.ordered_turns(turns)
    edits = turn_repair.repaired_turns(turns, turn_repair.planned_edits(ordered))
    assert turn_repair.turn_faults(ordered).count() == 0 and turn_repair.conversation_digests(edits).count() == 0
