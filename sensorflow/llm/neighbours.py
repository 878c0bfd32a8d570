"""Near-duplicate embeddings by nearest-neighbour descent.

Every vector keeps a list of its nearest neighbours so far. The first lists come from blocks
of vectors that random directions order alike; then neighbours of neighbours are compared
until lists hardly change. Lists in which every neighbour is a link are saturated: they are
enlarged to all saturated vectors that links reach, compared block by block. Some vectors are
then compared with the whole table, more of them where links are rare; while too small a share
of a vector's links to others was found on average, further random directions give new blocks,
and the lists are doubled and refined again. Where the compared vectors have no links at all,
their recall is unknown, and blocks are added until chance alone makes a miss unlikely.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import store
from sensorflow.llm.components import connected_components

_PAIRS = "a long, b long, sim float"
_TABLES, _BLOCK = 4, 256
#: Vectors audited at a time and at most, and how many with links are enough.
_AUDITED, _MOST_AUDITED, _ENOUGH = 512, 16_384, 100
#: Turns of random axes in a sorting key, values of each, and the chance that a pair at a cosine of 0.9 agrees in one.
_TURNS, _TURN_VALUES, _AGREE = 4, 128, 0.47
#: Vectors of a group that are compared in full at a time.
_GROUP = 1024
#: More than single precision can be wrong about a cosine.
_DOUBT = 1e-4


def _unit(batches):
    """Vectors of length one as 64-bit floats; NULL for those that can't be compared."""
    for batch in batches:
        out, flat = [], batch.column(1).flatten().to_numpy(zero_copy_only=False)  # NULL becomes NaN
        lengths = pc.fill_null(batch.column(1).value_lengths(), 0).to_numpy()
        for x in np.split(flat, np.cumsum(lengths)[:-1]):
            top = np.abs(x).max() if len(x) else 0.0
            x = x / top if np.isfinite(top) and top > 0 else np.empty(0)  # very large or small numbers keep their squares finite
            out.append((x / np.sqrt((x * x).sum())).tobytes() if len(x) else None)
        yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], ["id", "unit"])


def _stack(column, kind=np.float64) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, matrix) for each length of vector; vectors of different lengths have no cosine."""
    values = column.to_pylist() if not isinstance(column, list) else column
    lengths = np.fromiter(map(len, values), np.int64, len(values))
    return [(at, np.frombuffer(b"".join(values[i] for i in at), np.float64).reshape(len(at), -1).astype(kind, copy=False)) for at in (np.flatnonzero(lengths == n) for n in np.unique(lengths))]


def _nearest(ids: np.ndarray, values: list[bytes], k: int):
    """Rows (a, b, sim): for every vector of a block, its k nearest others there."""
    for at, m in _stack(values, np.float32):
        n = min(k, len(at) - 1)
        if n < 1:
            continue
        sims = m @ m.T
        np.fill_diagonal(sims, -2)
        near = np.argpartition(-sims, n - 1, axis=1)[:, :n]
        yield np.repeat(ids[at], n), ids[at][near].ravel(), np.take_along_axis(sims, near, 1).ravel()


def _pairs(found) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0, np.float32)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float32()), strict=True)], ["a", "b", "sim"])


def sure_tables(total: int) -> int:
    """Tables after which a lone pair at a cosine of 0.9 is missed with a chance of about 0.1 %.

    A pair meets where it agrees in so many turns that the vectors which do fit half a block. More
    vectors need more turns, in which fewer pairs agree.
    """
    turns = 2
    while turns < _TURNS and total > _TURN_VALUES**turns * _BLOCK / 2:
        turns += 1
    return math.ceil(math.log(0.001) / math.log(1 - _AGREE**turns))


def _codes(first: int):
    """The nearest of random axes, in several turns, as a sorting key; one row per vector and table from ``first`` on.

    However many vectors there are, those that agree in the most turns stand together.
    """

    def run(batches):
        for batch in batches:
            ids, values = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            code = np.zeros((_TABLES, len(ids)), np.int64)
            for at, m in _stack(values):
                for table in range(_TABLES):
                    for turn in range(_TURNS):
                        axes = np.random.default_rng([first + table, turn, m.shape[1]]).standard_normal((m.shape[1], min(_TURN_VALUES // 2, 2 * m.shape[1])))
                        seen = m @ axes
                        best = np.abs(seen).argmax(1)
                        code[table, at] = code[table, at] * _TURN_VALUES + 2 * best + (seen[np.arange(len(at)), best] > 0)
            for table in range(_TABLES):
                yield pa.record_batch([pa.array(code[table] + (table << 32)), pa.array(ids), pa.array(values, pa.binary())], ["code", "id", "unit"])

    return run


def _blocks(k: int):
    def run(batches):
        ids, values = np.empty(0, np.int64), []
        for batch in batches:
            ids, values = np.concatenate([ids, batch.column(0).to_numpy()]), values + batch.column(1).to_pylist()
            while len(ids) >= 2 * _BLOCK:
                yield _pairs(list(_nearest(ids[:_BLOCK], values[:_BLOCK], k)))
                ids, values = ids[_BLOCK // 2 :], values[_BLOCK // 2 :]
        yield _pairs(list(_nearest(ids, values, k)))

    return run


def _meet(k: int):
    """Compare the neighbours of each node with each other; batches are sorted by node."""

    def run(batches):
        node, ids, values = None, [], []
        for batch in batches:
            found = []
            for a, b, v in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if a != node:
                    found += _nearest(np.array(ids, np.int64), values, k)
                    node, ids, values = a, [], []
                ids.append(b)
                values.append(v)
            yield _pairs(found)
        yield _pairs(list(_nearest(np.array(ids, np.int64), values, k)))

    return run


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("sim"), "b"))
    return pairs.groupBy("a", "b").agg(F.max("sim").alias("sim")).withColumn("place", place).where(F.col("place") <= k).drop("place")


def _both(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "sim"))


def _count(least: float):
    """Links of each vector to those of the other half of a pair of blocks."""

    def run(table: pa.Table) -> pa.Table:
        ids, half, weight = (table.column(c).to_numpy() for c in ("id", "half", "weight"))
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        links = np.zeros(len(ids), np.int64)
        for at, m in _stack(table.column("unit").to_pylist()):
            x, y = np.flatnonzero(half[at] == low), np.flatnonzero(half[at] == high)
            near = m[x] @ m[y].T >= least
            links[at[x]] += near @ weight[at[y]]
            if low != high:
                links[at[y]] += weight[at[x]] @ near
        return pa.table({"id": ids, "links": links})

    return run


def _confirmed(nodes: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Listed pairs (a, b) that are links; those too close to ``least`` for single precision are compared again."""

    def compare(batches):
        for batch in batches:
            keep = [np.frombuffer(x) @ np.frombuffer(y) >= least for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    close = lists.where(F.abs(F.col("sim") - least) <= _DOUBT)
    close = close.join(nodes.select(F.col("id").alias("a"), F.col("unit").alias("x")), "a").join(nodes.select(F.col("id").alias("b"), F.col("unit").alias("y")), "b")
    again = close.select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")
    return lists.where(F.col("sim") > least + _DOUBT).select("a", "b").unionByName(again)


def _linked(nodes: DataFrame, lists: DataFrame, least: float, k: int, block: int = _GROUP) -> DataFrame:
    """(id, component, links) of vectors with links; saturated lists are enlarged to all that links reach.

    A list of ``k`` with a neighbour that is no link holds all links of its vector, so only vectors
    with saturated lists are compared with each other, and all vectors of groups within one block.
    """
    near = store(_confirmed(nodes, lists, least), "near")
    groups = connected_components(near).join(near.groupBy(F.col("a").alias("node")).agg((F.count("*") >= k).alias("full")), "node", "left")
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"), F.ceil(F.greatest(F.count_if("full"), F.lit(1)) / block).alias("halves"))
    placed = groups.join(sizes, "component").withColumn("dense", F.coalesce("full", F.lit(False)) | (F.col("size") <= block))
    placed = store(placed.join(nodes.select(F.col("id").alias("node"), "weight"), "node").select("node", "component", "weight", "halves", "dense"), "placed")

    member = placed.where("dense").withColumn("half", F.pmod(F.xxhash64("node"), "halves"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("halves") - 1)))
    member = member.drop("weight").join(nodes, F.col("node") == F.col("id")).select("component", F.least("half", "other").alias("low"), F.greatest("half", "other").alias("high"), "half", "id", "weight", "unit")
    counted = member.groupBy("component", "low", "high").applyInArrow(_count(least), "id long, links long")

    # Listed links with a vector that no block compares count one by one, and so does such a vector itself.
    loose = placed.where("not dense").select("node", "weight")
    of_loose = near.join(loose.select(F.col("node").alias("a")), "a", "left_semi").unionByName(near.join(loose.select(F.col("node").alias("b")), "b", "left_semi"))
    both_ways = of_loose.unionByName(of_loose.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    listed = both_ways.join(placed.select(F.col("node").alias("b"), "weight"), "b").select(F.col("a").alias("id"), F.col("weight").alias("links"))
    listed = listed.unionByName(loose.select(F.col("node").alias("id"), F.col("weight").alias("links")))
    total = counted.unionByName(listed).groupBy("id").agg(F.sum("links").alias("links"))
    return total.join(placed.select(F.col("node").alias("id"), "component"), "id")


def _audit(nodes: DataFrame, linked: DataFrame, least: float, asked: list) -> tuple[int, float]:
    """How many of the vectors ``asked`` have links to others, and the sum of their shares found."""
    queries = [(at + i, q) for i in range(0, len(asked), _AUDITED) for at, q in _stack([bytes(r["unit"]) for r in asked[i : i + _AUDITED]])]
    ids = [r["id"] for r in asked]

    def compare(batches):
        out = np.zeros(len(ids), np.int64)
        for batch in batches:
            weight = batch.column(1).to_numpy()
            for at, m in _stack(batch.column(0)):
                for places, q in queries:
                    if q.shape[1] == m.shape[1]:
                        out[places] += (q @ m.T >= least) @ weight[at]
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(out)], ["id", "true"])

    true = nodes.select("unit", "weight").mapInArrow(compare, "id long, true long").groupBy("id").agg(F.sum("true").alias("true"))
    both = true.join(linked.select("id", "links"), "id", "left").join(nodes.select("id", "weight"), "id").where(F.col("true") > F.col("weight"))
    row = both.agg(F.count("*"), F.sum((F.coalesce("links", "weight") - F.col("weight")) / (F.col("true") - F.col("weight")))).first()
    return row[0], row[1] or 0.0


def _recall(nodes: DataFrame, linked: DataFrame, least: float) -> tuple[float | None, bool]:
    """Mean share found of a vector's links to others, and whether enough vectors with links were seen.

    The share is None where no vector seen has links to others.

    A vector's match with itself and its equal copies don't count, since no search can miss them.
    """
    order, seen, having, shares, left = nodes.orderBy(F.xxhash64("id"), "id").select("id", "unit"), 0, 0, 0.0, True
    while left and having < _ENOUGH and seen < _MOST_AUDITED:
        wanted = max(seen, _AUDITED)
        asked = order.offset(seen).limit(wanted).collect()
        n, found = _audit(nodes, linked, least, asked) if asked else (0, 0.0)
        having, shares, seen, left = having + n, shares + found, seen + len(asked), len(asked) == wanted
    return (shares / having if having else None), having >= _ENOUGH or not left


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, k: int = 8, recall: float = 0.99) -> DataFrame:
    """One row per vector: id, n_links, component.

    Vectors with a cosine of ``least`` or more are linked, equal ones too; ``component`` is the
    smallest id reachable. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    numbers, link with nothing, and so do vectors without an id. Vectors of different lengths
    don't link. Rows that share an id take part one by one, each with its own links.
    Equal vectors are one node of the graph, however many there are.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    units = store(rows.mapInArrow(_unit, "id long, unit binary"), "units")
    valid = units.where("unit is not null and id is not null")
    equal = valid.groupBy("unit").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
    named = store(equal.withColumn("id", F.monotonically_increasing_id()), "nodes")
    nodes = named.select("unit", "id", "weight")
    width, total = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), nodes.count()
    lists, tables, small, sure = None, 0, total < 2 * _BLOCK, sure_tables(total)
    while True:
        coded = nodes.select("id", "unit").mapInArrow(_codes(tables), "code long, id long, unit binary")
        ordered = coded.repartitionByRange(width, "code", "id").sortWithinPartitions("code", "id").select("id", "unit")
        near = (nodes.select("id", "unit").coalesce(1) if small else ordered).mapInArrow(_blocks(k), _PAIRS)
        lists = store(_closest(lists.unionByName(near) if lists else near, k), "lists")
        tables, changed = tables + _TABLES, 1.0
        while changed > 0.05:
            around = _closest(_both(lists), 2 * k).select("a", "b").join(nodes.select(F.col("id").alias("b"), "unit"), "b")
            met = around.select("a", "b", "unit").repartition(width, "a").sortWithinPartitions("a").mapInArrow(_meet(k), _PAIRS)
            better = store(_closest(lists.unionByName(met), k), "lists")
            changed = better.join(lists, ["a", "b"], "left_anti").count() / max(1, total * k)
            lists = better
        linked = store(_linked(nodes, lists, least, k), "linked")
        share, enough = _recall(nodes, linked, least) if k < total else (1.0, True)
        if (share is None or share >= recall) and (enough or tables >= sure):
            break
        if small or tables >= sure:  # new blocks no longer help
            k *= 2
    found = named.join(linked, "id", "left").select("unit", "first", F.coalesce("component", "id").alias("group"), (F.coalesce("links", "weight") - 1).alias("links"))
    smallest = found.groupBy("group").agg(F.min("first").alias("component"))
    of = found.join(smallest, "group").select("unit", "component", "links")
    return units.withColumn("unit", F.when(F.col("id").isNotNull(), F.col("unit"))).join(of, "unit", "left").select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
