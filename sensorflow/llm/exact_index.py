"""Exact duplicates through an extendible-hash index on shared files.

Entries are keyed by SHA-256. A directory maps key prefixes to buckets; it starts with one
bucket and doubles while a bucket is overfull, splitting only the overfull ones. Owner tasks
then take ranges of neighbouring buckets that hold about equally many bytes, chain entries
whose keys collide and compare the texts' bytes. Copies within a batch are merged before
anything moves, so a text that makes up a third of the table reaches its owner once per
batch, not once per row.

The directory has at most 65,536 prefixes however large the table is, so the driver can hold
it. Owners read their entries sorted by key, which lets buckets outgrow their capacity.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import store

_ENTRY = "entry long, id long, best boolean, digest binary, text string, copies long, largest long"
_NONE = -(2**63)
#: Bits of the longest key prefix in the directory, and the most owner tasks.
_DEPTH, _MOST_OWNERS = 16, 16_384


def _enter(batches):
    at = TaskContext.get().partitionId() << 32
    for batch in batches:
        groups: dict[str, list[int]] = {}
        ids, texts = (c.to_pylist() for c in batch.columns)
        order = [_NONE if i is None else i for i in ids]
        for row, text in enumerate(texts):
            groups.setdefault(text or "", []).append(row)
        out = []
        for text, rows in groups.items():
            digest, best = hashlib.sha256(text.encode()).digest(), max(rows, key=order.__getitem__)
            out += [(at, ids[r], r == best, digest, text if r == best else None, len(rows), ids[best]) for r in rows]
            at += 1
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.string(), pa.int64(), pa.int64()]
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], [c.split()[0] for c in _ENTRY.split(", ")])


def directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """First key prefix of every bucket.

    ``sizes`` has the bytes under each prefix of the deepest directory allowed. A bucket above
    the capacity splits in two, which doubles the directory when the bucket was as deep as that.
    """
    totals = [sizes]
    while len(totals[0]) > 1:
        totals.insert(0, totals[0].reshape(-1, 2).sum(1))
    starts, splitting = [], np.zeros(1, np.int64)
    for level, held in enumerate(totals):
        over = (held[splitting] > capacity) & (level < len(totals) - 1)
        starts.append(splitting[~over] << (len(totals) - 1 - level))
        splitting = (2 * splitting[over, None] + np.arange(2)).ravel()
    return np.sort(np.concatenate(starts))


def owners(sizes: np.ndarray, starts: np.ndarray, tasks: int) -> np.ndarray:
    """The owner task of every key prefix: neighbouring buckets, about as many bytes for each task."""
    held = np.add.reduceat(sizes, starts)
    middle = np.cumsum(held) - held / 2
    task = np.minimum(middle * tasks / max(1, held.sum()), tasks - 1).astype(np.int32)
    return np.repeat(task, np.diff(np.append(starts, len(sizes))))


def _own(batches):
    """Rows (entry, keep_id, group_size, kept_entry) for each entry of the task's buckets, sorted by key."""
    key, chain = None, []

    def settled():
        for _, entries in chain:
            top = max(entries, key=lambda e: (_NONE if e[2] is None else e[2], -e[0]))
            size = sum(e[1] for e in entries)
            for e in entries:
                yield e[0], top[2], size, top[0]

    def table(rows):
        columns = list(zip(*rows, strict=True)) if rows else [()] * 4
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["of", "keep_id", "group_size", "kept_entry"])

    for batch in batches:
        out = []
        for digest, text, *entry in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest != key:
                out += settled()
                key, chain = digest, []
            for known, entries in chain:
                if known == text:
                    entries.append(entry)
                    break
            else:
                chain.append((text, [entry]))
        yield table(out)
    yield table(list(settled()))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 16_000_000) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their bytes are; NULL counts as empty. Of equal texts the row with the
    largest id stays, rows without an id last; of several such rows, exactly one. ``capacity``
    is a bucket's size in bytes of text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = store(rows.mapInArrow(_enter, _ENTRY), "entries")
    heads = index.where("best")
    prefix = F.conv(F.hex(F.substring("digest", 1, _DEPTH // 8)), 16, 10).cast("int")
    sizes = np.zeros(1 << _DEPTH)
    for row in heads.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text") + 64).alias("bytes")).collect():
        sizes[row["prefix"]] = row["bytes"]
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = max(width, min(_MOST_OWNERS, int(sizes.sum() // (4 * capacity))))
    owner_of = owners(sizes, directory(sizes, capacity), width)

    @F.pandas_udf("int")
    def owner(p: pd.Series) -> pd.Series:
        return pd.Series(owner_of[p.to_numpy()])

    owned = heads.repartitionById(width, owner(prefix)).sortWithinPartitions("digest")
    found = owned.select("digest", "text", "entry", "copies", "largest").mapInArrow(_own, "of long, keep_id long, group_size long, kept_entry long")
    return index.drop("text").join(found, F.col("entry") == F.col("of")).select("id", "keep_id", "group_size", (F.col("best") & (F.col("entry") == F.col("kept_entry"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
