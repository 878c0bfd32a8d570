"""Repairing the turn structure of conversations with the fewest edits.

A repaired conversation is empty, or has an optional system turn and then pairs of a user's and
an assistant's turn. Turns are kept (K), given another role (R), deleted (D) or inserted without
text (I). Dynamic programming from a conversation's end gives the lowest cost of the rest for
every place and state; the edits that keep to it form a graph. Its nodes are ranked by their
audits, the letters of their least paths, at lengths of one, two, four and so on, with pointers
that double alike. Starts of equal rank share one audit, which is spelled from the pointers.

Turns are sorted over all tasks, so a conversation may span several. For those that do, every
task first gives the costs from each state at its beginning to each at its end; chained, these
tell what the rest of the conversation costs, and then which state each task begins in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import BLANKS, store

#: Letters of the edits in ASCII order, and what each costs; a kept or renamed truncated turn adds 1.
EDITS = "DIKR"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States: 0 nothing yet, 1 after a system turn, 2 after a user's, 3 after an assistant's.
_NEXT = np.array([2, 2, 3, 2])
_NEVER = 1 << 40
_END = (0, 4, 2, 0)
#: Turns planned at a time, but for longer conversations.
_CHUNK = 100_000
_DIGESTS = "id long, cost long, audit string, sha256 string"


def _before(initial: str, gone: bool, late: int, rest: tuple) -> tuple:
    """Lowest costs from each state before a turn, from those after it."""
    c = [3 + x for x in rest]
    if not gone:
        user = late + rest[2] + (0 if initial == "u" else 2)
        c = [min(c[0], user), min(c[1], user), min(c[2], late + rest[3] + (0 if initial == "a" else 2)), min(c[3], user)]
        if initial == "s":
            c[0] = min(c[0], late + rest[1])
    user, assistant = min(c[2], 2 + c[3]), min(c[3], 2 + c[2])
    return min(c[0], 2 + user), min(c[1], 2 + user), user, assistant


def _costs(turns: list[tuple], rest: tuple) -> list[tuple]:
    """Lowest costs at every place, the end included, from those at the end."""
    out = [rest]
    for initial, fault in reversed(turns):
        out.append(_before(initial, fault in (BLANK, DUPLICATE), int(fault == TRUNCATED), out[-1]))
    return out[::-1]


def least_audits(runs: list[tuple[list[tuple], tuple | None]]) -> list[list[str]]:
    """For each run of turns, the least audit among the cheapest from each of the four states.

    A run is its (initial of the role, fault) pairs and the costs of what follows it, None at a
    conversation's end.
    """
    costs, rows, final, starts, at = [], [], [], [], 0
    for turns, rest in runs:
        starts.append(at)
        costs += _costs(turns, rest or _END)
        rows += [*turns, ("", "end")]
        final.append(at + len(turns) if rest is None else -1)
        at += len(turns) + 1
    cost = np.array(costs, np.int64)
    initial, fault = (np.array(x) for x in zip(*rows, strict=True))
    inside = (fault != "end")[:, None]
    stays = inside & ~np.isin(fault, (BLANK, DUPLICATE))[:, None]
    late = (fault == TRUNCATED).astype(np.int64)[:, None]
    after = np.vstack([cost[1:], cost[-1:]])
    insertable = inside.copy()
    insertable[[x for x in final if x >= 0]] = True
    kept = np.full(cost.shape, -1)
    kept[initial == "u"], kept[initial == "a"] = (2, 2, -1, 2), (-1, -1, 3, -1)
    kept[initial == "s", 0] = 1
    state, layer = np.arange(4)[None, :], 4 * np.arange(len(cost))[:, None]
    # The optimal edits from each node; of several, the one with the least letter is set last.
    to, rank = layer + state, np.zeros(cost.shape, np.int64)
    for letter, allowed, price, next_layer, target in (
        (4, stays, 2 + late, 1, _NEXT[None, :]),
        (3, stays & (kept >= 0), late, 1, kept),
        (2, insertable, 2, 0, _NEXT[None, :]),
        (1, inside, 3, 1, state),
    ):
        target = np.broadcast_to(target, cost.shape)
        best = allowed & (price + np.take_along_axis(after if next_layer else cost, np.maximum(target, 0), 1) == cost)
        rank[best], to[best] = letter, (layer + 4 * next_layer + target)[best]
    first, jump, jumps = rank.ravel(), to.ravel(), []
    rank = first  # 0 for the ends, which lead to themselves
    while first[jump].any():
        jumps.append(jump)
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    roots, spelled = 4 * np.array(starts)[:, None] + state, {}
    for r, root in zip(rank[roots].ravel().tolist(), roots.ravel().tolist(), strict=True):
        if r not in spelled:
            path = np.array([root])
            for doubled in jumps:
                if not first[path[-1]]:
                    break
                path = np.concatenate([path, doubled[path]])
            spelled[r] = "".join(EDITS[x - 1] for x in first[path].tolist() if x)
    return [[spelled[r] for r in of] for of in rank[roots].tolist()]


def apply_audit(initials: list[str], audit: str, state: int) -> tuple[list[tuple[int, str, str | None]], int]:
    """(place, letter, new role) of every edit, and the state after the last; ``place`` counts turns."""
    out, at = [], 0
    for letter in audit:
        role = None
        if letter == "K":
            state = {"s": 1, "u": 2, "a": 3}[initials[at]]
        elif letter != "D":
            state = int(_NEXT[state])
            role = "user" if state == 2 else "assistant"
        out.append((min(at, len(initials) - 1), letter, role))
        at += letter != "I"
    return out, state


def _runs(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[list[tuple]]:
    """Rows of each (part, conversation) in turn; the first ``width`` columns tell them apart."""
    key, held = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:width] != key:
                if held:
                    yield held
                key, held = row[:width], []
            held.append(row)
    if held:
        yield held


_CROSSING = "part int, id long, last boolean, costs array<long>"
_PLANNED = "id long, part int, entry int, leaves int, row long, step int, edit string, new_role string, late boolean, h1 long, h2 long"


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*(c.split(" ") for c in schema.split(", ")), strict=True)
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _cross(batches):
    """The lowest costs of a task's part of a conversation, from each state to each."""
    for run in _runs(batches, 2):
        part, id_, last = run[0][:3]
        turns = [r[3:5] for r in run]
        ends = [tuple(0 if s == t else _NEVER for s in range(4)) for t in range(4)]
        yield _table([(part, id_, last, [c for e in ([_END] if last else ends) for c in _costs(turns, e)[0]])], _CROSSING)


def _chain(table: pa.Table) -> pa.Table:
    """What follows each part of a conversation costs, from its last part back to its first."""
    rows, out, rest = sorted(table.to_pylist(), key=lambda r: -r["part"]), [], None
    for r in rows:
        out.append({"id": r["id"], "part": r["part"], "rest": rest, "begins": r is rows[-1]})
        c = r["costs"]
        rest = c if rest is None else [min(c[4 * t + s] + rest[t] for t in range(4)) for s in range(4)]
    return pa.Table.from_pylist(out, pa.schema([("id", pa.int64()), ("part", pa.int32()), ("rest", pa.list_(pa.int64())), ("begins", pa.bool_())]))


def _plan(batches):
    """Edits of all runs; those that go on from another task are planned for each state they may begin in."""

    def planned(runs):
        audits = least_audits([([r[5:7] for r in run], run[0][2]) for run in runs])
        out = []
        for run, of in zip(runs, audits, strict=True):
            part, id_, _, begins, *_ = run[0]
            for entry in range(1 if begins else 4):
                edits, leaves = apply_audit([r[5] for r in run], of[entry], entry)
                for step, (at, letter, role) in enumerate(edits):
                    turn, stays = run[at], letter in "KR"
                    out.append((id_, part, entry, leaves, turn[4], step, letter, role, stays and turn[6] == TRUNCATED, *(turn[7:9] if stays else (None, None))))
        return _table(out, _PLANNED)

    held, size = [], 0
    for run in _runs(batches, 2):
        held.append(run)
        size += len(run)
        if size >= _CHUNK:
            yield planned(held)
            held, size = [], 0
    if held:
        yield planned(held)


def _follow(table: pa.Table) -> pa.Table:
    """The state in which each part of a conversation begins."""
    leaves = {(r["part"], r["entry"]): r["leaves"] for r in table.to_pylist()}
    out, state = [], 0
    for part in sorted({p for p, _ in leaves}):
        out.append((table.column("id")[0].as_py(), part, state))
        state = leaves[part, state]
    return pa.Table.from_batches([_table(out, "id long, part int, begins_in int")])


def _same(a: DataFrame, b: DataFrame, *columns: str) -> F.Column:
    found = F.lit(True)
    for c in columns:
        found = found & a[c].eqNullSafe(b[f"_{c}"])
    return found


def _marked(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}" for c in columns})


def ordered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn without its text: id, part, row, turn, initial, fault, h1, h2, previous.

    ``row`` numbers all turns by conversation, turn (NULL first), role and text. A turn is
    blank without a visible character, else a duplicate if its conversation had its role and text
    before, else truncated if it ends without a full stop, exclamation or question mark.
    ``previous`` is the turn before in the same conversation. NULL roles and texts are one space.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    seen = F.rtrim(text, F.lit(BLANKS))
    fault = F.when(seen == "", BLANK).when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    narrow = turns.select(
        F.col(conv_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.substring(role, 1, 1).alias("initial"),
        fault.alias("fault"), *_hashes(role, text), F.monotonically_increasing_id().alias("copy"),
    )
    order = ["id", "turn", "role", "text", "copy"]
    width = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = narrow.repartitionByRange(width, *order).sortWithinPartitions(*order)
    rows = store(ranged.select("id", "turn", "initial", "fault", "h1", "h2", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "turns")
    first = rows.groupBy("id", "h1", "h2").agg(F.min("row").alias("first")).select("first")
    found = rows.join(first, F.col("row") == F.col("first"), "left")
    fault = F.when(F.col("fault") == BLANK, BLANK).when(F.col("first").isNull(), DUPLICATE).otherwise(F.coalesce("fault", F.lit("")))
    # The turn before the first one of a task is the last one of the tasks before it.
    turn = F.struct("id", "turn", "initial")
    ends = rows.groupBy("part").agg(F.max_by(turn, "row").alias("end"))
    ends = ends.select(F.col("part").alias("_part"), F.lag("end").over(Window.orderBy("part")).alias("end"))
    before = F.coalesce(F.lag(turn).over(Window.partitionBy("part").orderBy("row")), F.col("end"))
    known = found.withColumn("fault", fault).drop("first").join(F.broadcast(ends), F.col("part") == F.col("_part")).withColumn("previous", before)
    return store(known.withColumn("previous", F.when(F.col("previous.id").eqNullSafe(F.col("id")), F.col("previous"))).drop("end", "_part"), "turn-faults")


def _hashes(role: F.Column, text: F.Column) -> list[F.Column]:
    return [F.xxhash64(role, text).alias("h1"), F.xxhash64(text, F.lit(1), role).alias("h2")]


def turn_faults(ordered: DataFrame) -> DataFrame:
    """Per conversation of :func:`ordered_turns`: gaps, blank, duplicate, truncated, illegal.

    ``gaps`` counts the missing numbers between its least and greatest turn, ``illegal`` the
    neighbouring turns other than system and user, user and assistant, or assistant and user.
    """
    new = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("previous.turn"))
    pair = F.concat("previous.initial", "initial")
    return ordered.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
        F.count_if(F.col("previous").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
    )


def planned_edits(ordered: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of :func:`ordered_turns`, ties by the least letters.

    One row per edit: id, row, step, edit, new_role, late, h1, h2; (row, step) orders a conversation's
    edits, and ``late`` marks truncated turns that stay.
    """
    spans = ordered.groupBy("id").agg(F.min("part").alias("_first"), F.max("part").alias("_last")).where("_first < _last").withColumnRenamed("id", "_id")
    width = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    crossing = ordered.join(spans, _same(ordered, spans, "id")).withColumn("last", F.col("part") == F.col("_last"))
    crossing = crossing.select("part", "id", "last", "initial", "fault", "row").repartition(width, "part").sortWithinPartitions("row")
    chained = crossing.mapInArrow(_cross, _CROSSING).groupBy("id").applyInArrow(_chain, "id long, part int, rest array<long>, begins boolean")
    chained = _marked(store(chained, "turn-costs"), "id", "part")
    every = ordered.join(chained, _same(ordered, chained, "id", "part"), "left").select("part", "id", "rest", F.coalesce("begins", F.lit(True)).alias("begins"), "row", "initial", "fault", "h1", "h2")
    planned = store(every.repartition(width, "part").sortWithinPartitions("row").mapInArrow(_plan, _PLANNED), "turn-edits")
    parts = planned.join(chained, _same(planned, chained, "id", "part"), "left_semi").select("id", "part", "entry", "leaves").distinct()
    begun = _marked(parts.groupBy("id").applyInArrow(_follow, "id long, part int, begins_in int"), "id", "part")
    return planned.join(begun, _same(planned, begun, "id", "part"), "left").where(F.col("entry") == F.coalesce("begins_in", F.lit(0))).select("id", "row", "step", "edit", "new_role", "late", "h1", "h2")


def repaired_turns(turns: DataFrame, edits: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The edits with the turns they leave: id, row, step, edit, late, role, text.

    Deleted turns have neither role nor text, inserted ones an empty text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in (role_col, text_col))
    texts = turns.select(F.col(conv_col).cast("long").alias("id"), role.alias("role"), text.alias("text"), *_hashes(role, text))
    texts = _marked(texts.dropDuplicates(["id", "h1", "h2"]), "id", "h1", "h2")
    stays = edits.where("edit in ('K', 'R')")
    shown = ["id", "row", "step", "edit", "late"]
    kept = stays.join(texts, _same(stays, texts, "id", "h1", "h2")).select(*shown, F.coalesce("new_role", "role").alias("role"), "text")
    other = edits.where("edit in ('D', 'I')").select(*shown, F.col("new_role").alias("role"), F.when(F.col("edit") == "I", "").alias("text"))
    return kept.unionByName(other)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """Per conversation of :func:`repaired_turns`: cost, audit, sha256 of its ``role:text`` lines.

    A digest needs its lines in order, so a conversation streams through one task, which holds
    one line at a time.
    """

    def run(batches):
        now, cost, audit, digest = None, 0, [], None
        for batch in batches:
            out = []
            for id_, edit, late, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (id_,):
                    if now:
                        out.append((*now, cost, "".join(audit), digest.hexdigest()))
                    now, cost, audit, digest, empty = (id_,), 0, [], hashlib.sha256(), True
                cost += COSTS[edit] + late
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                    empty = False
            yield _table(out, _DIGESTS)
        if now:
            yield _table([(*now, cost, "".join(audit), digest.hexdigest())], _DIGESTS)

    width = int(repaired.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = repaired.repartition(width, "id").sortWithinPartitions("id", "row", "step")
    return lines.select("id", "edit", "late", "role", "text").mapInArrow(run, _DIGESTS)
