"""Near-duplicate documents by MinHash.

Each document is the set of its word shingles. Universal hash functions give a signature
whose bands serve as bucket keys; documents that share a bucket are candidates. Candidates whose
signatures agree in too few places are dropped, and every link is confirmed on the full sets. Documents with equal sets are one class from the start,
so that thousands of copies cost as much as one. Candidates are compared with one centre
per bucket first, which settles most of them. Buckets that still hold several groups, such as
those of a passage that many documents quote, go through finer bands; what these connect is
compared block by block inside the tasks, which return only the links that join groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import Memo, store, text_key
from sensorflow.llm.components import connected_components

#: Number of bands and of hash functions in each: of the first search, and of the finer one.
WIDE, FINE = (32, 4), (100, 10)
_BLOCK = 512
_RNG = np.random.default_rng(20240229)
_MUL = (_RNG.integers(0, 2**32, FINE[0] * FINE[1], dtype=np.uint64) | 1).astype(np.uint32)[:, None]
_ADD = _RNG.integers(0, 2**32, FINE[0] * FINE[1], dtype=np.uint64).astype(np.uint32)[:, None]
_MIX = _RNG.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _RNG.integers(0, 2**63, FINE[0], dtype=np.uint64)


def shingles(text: str | None, width: int, words: dict) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    A text with fewer words than a shingle has its whole word sequence as the only one; a
    text without words, or NULL, has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = min(width, len(h))
    out = np.full(len(h) - n + 1, _MIX[63 - n], np.uint64)
    for i in range(n):
        out += h[i : len(h) - n + 1 + i] * _MIX[i]
    return np.unique(out)


def minima(items: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    low = (items ^ (items >> np.uint64(32))).astype(np.uint32)
    mul, add = _MUL[:functions], _ADD[:functions]
    least, step = np.full(len(mul), 2**32 - 1, np.uint32), 131_072 // len(mul)
    for i in range(0, len(low), step):
        np.minimum(least, (low[i : i + step] * mul + add).min(1), out=least)
    return least


def signature(items: np.ndarray) -> bytes:
    """The last byte of each minimum of the first search, by which candidates are verified."""
    return minima(items, WIDE[0] * WIDE[1]).astype(np.uint8).tobytes()


def least_agreement(percent: int) -> int:
    """Places in which the signatures of a link agree, but for a chance of about one in a billion."""
    places, share = WIDE[0] * WIDE[1], percent / 100
    return int(places * share - 7 * (places * share * (1 - share)) ** 0.5)


def band_keys(items: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band of minima."""
    least = minima(items, bands * rows)
    out = _BAND[:bands].copy()
    for column in least.reshape(bands, rows).astype(np.uint64).T:
        out = (out ^ column) * _MIX[0]
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def set_key(items: np.ndarray, which: int) -> int:
    """A key of the whole set; 0 for an empty one.

    Shingle hashes are sums over words, so each is mixed first: their plain sum would hardly depend
    on the order of the words.
    """
    mixed = (items ^ (items >> np.uint64(31))) * _MIX[which]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[which + 10]
    return int(mixed.sum(dtype=np.uint64).view(np.int64))


def _hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _sketch(width: int):
    def run(batches):
        words = Memo(_hash)
        for batch in batches:
            ids, n, one, two, keys = batch.column(0), [], [], [], []
            for text in batch.column(1):
                items = shingles(text.as_py(), width, words)
                n.append(len(items))
                one.append(set_key(items, 8))
                two.append(set_key(items, 9))
                keys.append(band_keys(items, *WIDE).tobytes() if len(items) else None)
            yield pa.record_batch([ids, batch.column(2), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(keys, pa.binary())], ["id", "key", "n_shingles", "h1", "h2", "bands"])

    return run


def _buckets(batches):
    for batch in batches:
        keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
        yield pa.record_batch([pa.array(keys), pa.array(np.repeat(batch.column(0).to_numpy(), WIDE[0]))], ["bucket", "id"])


def _fine_buckets(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            keys = [band_keys(np.frombuffer(x.as_buffer(), np.uint64), *FINE) for x in part.column(1)]
            yield pa.record_batch([pa.array(np.concatenate(keys)), pa.array(np.repeat(part.column(0).to_numpy(), FINE[0]))], ["bucket", "id"])


def joining_links(ids: np.ndarray, sets: list[np.ndarray], signatures: np.ndarray, asked: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of the sets at the places ``asked`` to any of the sets, as few as connect the same.

    A set is compared only if its signature agrees with one of another group so far.
    """
    enough = least_agreement(percent)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, owner, group, out = items[order], np.repeat(np.arange(len(sets)), sizes)[order], np.arange(len(sets)), []
    for x in asked:
        others = signatures[group != group[x]]
        if not len(others) or (others == signatures[x]).sum(1).max() < enough:
            continue
        start, end = np.searchsorted(items, sets[x], "left"), np.searchsorted(items, sets[x], "right")
        n = end - start
        both = np.bincount(owner[np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        near = np.flatnonzero(100 * both >= percent * (sizes + sizes[x] - both))
        groups, first = np.unique(group[near], return_index=True)
        if len(groups) > 1:
            out += [(int(ids[x]), int(ids[near[i]])) for g, i in zip(groups, first, strict=True) if g != group[x]]
            group[np.isin(group, groups)] = groups[0]
    return out


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        low = table.column("low")[0].as_py()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("items")]
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(sets), -1)
        links = joining_links(table.column("id").to_numpy(), sets, signatures, np.flatnonzero(table.column("part").to_numpy() == low), percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    return run


def _sets(width: int):
    def run(batches):
        words = Memo(_hash)
        for batch in batches:
            found = [shingles(t.as_py(), width, words) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()), pa.array(map(signature, found), pa.binary())], ["id", "items", "signature"])

    return run


def _verify(percent: int):
    def run(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(batch.num_rows, WIDE[0] * WIDE[1]) for i in (2, 3))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array((x == y).sum(1) >= least_agreement(percent)))

    return run


def _confirm(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                keep.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield pa.record_batch([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, key, n_shingles, component.

    Two documents are linked when their shingle sets overlap by ``percent`` of their union or
    more; ``component`` is the smallest id reachable through links, the document's own
    included. ``key`` is :func:`text_key` of the row. Documents without words are linked with
    nothing. Rows that share an id are one document for the links and stay separate rows. A
    row without an id has the group's smallest id, or NULL where no row of its set has one.
    Candidates share one of 32 bands of 4 hashes; a pair at the threshold of 0.8 is missed with
    a chance under one in ten million, and in the finer search with about one in 80,000.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_key(text_col).alias("key"))
    sketch = store(rows.mapInArrow(_sketch(width), "id long, key long, n_shingles long, h1 long, h2 long, bands binary"), "sketches")
    same = sketch.where("n_shingles > 0").groupBy("n_shingles", "h1", "h2").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    same = store(same, "classes")
    buckets = same.where("first is not null").select("first", "bands").mapInArrow(_buckets, "bucket long, id long")
    centres = buckets.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    shared = store(buckets.join(centres.select("bucket", "centre"), "bucket"), "buckets")

    wanted = shared.select("id").distinct()
    texts = rows.select("id", "text").join(same.select(F.col("first").alias("id")).join(wanted, "id"), "id")
    # Rows that share an id may differ in text: the id then stands for the union of their links.
    sets = store(texts.mapInArrow(_sets(width), "id long, items binary, signature binary"), "sets")

    def checked(pairs: DataFrame, what: str, check) -> DataFrame:
        a, b = (sets.select(F.col("id").alias(end), F.col(what).alias(value)) for end, value in (("a", "x"), ("b", "y")))
        return pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y").mapInArrow(check(percent), "a long, b long")

    def grouped(links: DataFrame) -> DataFrame:
        found = connected_components(links)
        return store(shared.select("bucket", "id", "centre").join(found, F.col("id") == F.col("node"), "left").select("bucket", "id", "centre", F.coalesce("component", "id").alias("component")), "grouped")

    candidates = shared.where("id <> centre").groupBy(F.col("id").alias("a")).agg(F.min("centre").alias("b"))
    verified = store(checked(candidates, "signature", _verify).distinct(), "verified")
    links = store(checked(verified, "items", _confirm), "confirmed")
    now = grouped(links)
    mixed = now.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("bucket")
    unsettled = store(now.join(mixed, "bucket").select("id").distinct().join(sets, "id"), "unsettled")
    fine = store(unsettled.mapInArrow(_fine_buckets, "bucket long, id long"), "fine-buckets")
    meet = fine.join(fine.groupBy("bucket").agg(F.min("id").alias("centre")), "bucket").where("id <> centre")
    family = connected_components(meet.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    parts = family.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias("parts"))
    member = family.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    member = member.join(unsettled, F.col("node") == F.col("id")).select("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "items", "signature")
    links = links.unionByName(member.groupBy("component", "low", "high").applyInArrow(_compare(percent), "a long, b long"))
    doubles = sketch.where("n_shingles > 0 and id is not null").join(same.select("n_shingles", "h1", "h2", "first"), ["n_shingles", "h1", "h2"])
    if sketch.where("id is not null").groupBy("id").count().where("count > 1").limit(1).count():
        links = links.unionByName(doubles.select(F.col("id").alias("a"), F.col("first").alias("b")))
    found = connected_components(links).withColumnRenamed("node", "first")
    classes = same.join(found, "first", "left").select("n_shingles", "h1", "h2", F.coalesce("component", "first").alias("component"))
    return sketch.join(classes, ["n_shingles", "h1", "h2"], "left").select("id", "key", "n_shingles", F.coalesce("component", "id").alias("component"))
