"""Removing lines that many documents repeat.

Line hashes are range-partitioned by hash and document, so that a line found everywhere is
spread over many tasks, and sorted by hash, document and position. Each task streams its
range, holding back a line's rows only until enough documents are seen. A line whose range
crosses tasks is settled from the tasks' counts. The result is one compressed bitmap of
kept lines per document that loses any; texts are only read again to apply it.
"""

from __future__ import annotations

import zlib
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import BLANKS, store, text_key

_LINES = "h1 long, h2 long, id long, key long, places binary"
#: Bytes of one line number in ``places``.
_PLACE = 4


def _split(min_chars: int):
    def run(batches):
        for batch in batches:
            out = ([], [], [], [], [])
            for id_, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen: dict[bytes, list[int]] = {}
                for at, line in enumerate((text or "").encode().lower().split(b"\n")):
                    line = line.strip(BLANKS.encode())
                    if line and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
                        seen.setdefault(line, []).append(at)
                for line, places in seen.items():
                    h = xxhash.xxh3_128_digest(line)
                    for column, x in zip(out, (int.from_bytes(h[:8], "big", signed=True), int.from_bytes(h[8:], "big", signed=True), id_, key, np.array(places, "<u4").tobytes()), strict=True):
                        column.append(x)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, [pa.int64()] * 4 + [pa.binary()], strict=True)], ["h1", "h2", "id", "key", "places"])

    return run


def _stream(min_docs: int, keep_first: bool):
    """Rows (h1, h2, id, key, places, docs): docs is -1 where the line is known to be frequent.

    The first and last line of a range may go on in another task: their rows that were held
    back are returned with docs = 1, and one row without places carries the count of the rest.
    With ``keep_first`` a line's first row is held back to its end, and loses its first place.
    """

    def run(batches):
        held, line, last, docs, first = [], None, None, 0, True

        def edge():
            rest = [(*line, None, None, None, docs - len(held))] if docs > len(held) else []
            return [(*line, *r, 1) for r in held] + rest

        for batch in batches:
            out = []
            for h1, h2, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (h1, h2) != line:
                    if first and line:
                        out += edge()
                        first = False
                    elif docs >= min_docs:
                        out += [(*line, i, k, places[_PLACE:], -1) for i, k, places in held if len(places) > _PLACE]
                    line, last, docs, held = (h1, h2), None, 0, []
                if row[:2] == last:  # a repeated row
                    continue
                last = row[:2]
                docs += 1
                held.append(row)
                if docs >= min_docs:
                    out += [(*line, *r, -1) for r in held[keep_first:]]
                    del held[keep_first:]
            yield _rows(out)
        if line:
            yield _rows(edge())

    return run


def _rows(out: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*out, strict=True)) if out else [()] * 6
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["h1", "h2", "id", "key", "places", "docs"])


def _bitmap(places):
    at = np.frombuffer(b"".join(places), "<u4")
    kept = np.ones((int(at.max()) // 8 + 1) * 8, bool)
    kept[at] = False
    return zlib.compress(np.packbits(kept).tobytes(), 1)


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(id, key, kept_lines): a bitmap for each document that loses lines.

    A line's key is the line without surrounding white space and with A-Z in lower case. Keys
    of ``min_chars`` or more code points found in ``min_docs`` or more documents lose all
    their lines, or with ``keep_first`` all but the first: that of the smallest id (rows without
    one come first), and there the topmost. ``kept_lines`` is zlib-compressed, one bit per line, highest bit first; lines
    after its end stay. Rows that repeat both id and text count as one document.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("key"), F.col(text_col).alias("text"))
    lines = store(rows.mapInArrow(_split(min_chars), _LINES), "lines")
    width = max(lines.rdd.getNumPartitions(), int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = lines.repartitionByRange(width, "h1", "h2", "id", "key").sortWithinPartitions("h1", "h2", "id", "key", "places")
    found = store(ordered.mapInArrow(_stream(min_docs, keep_first), _LINES + ", docs long"), "line-runs")
    edges = found.where("docs > 0")
    row = F.struct("id", "key")
    frequent = edges.groupBy("h1", "h2").agg(F.sum("docs").alias("all_docs"), F.min(F.when(F.col("places").isNotNull(), row)).alias("first")).where(F.col("all_docs") >= min_docs)
    late = edges.where("places is not null").join(frequent, ["h1", "h2"])
    if keep_first:
        late = late.withColumn("places", F.when(row.eqNullSafe(F.col("first")), F.substring("places", _PLACE + 1, 2**31 - 1)).otherwise(F.col("places"))).where(F.length("places") > 0)
    late = late.select(found.columns)
    gone = found.where("docs < 0").unionByName(late)
    bitmap = F.udf(_bitmap, "binary", useArrow=False)
    return gone.groupBy("id", "key").agg(bitmap(F.collect_list("places")).alias("kept_lines"))


def _apply(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
    out = []
    for text, bits in zip(texts, bitmaps, strict=True):
        lines = (text or "").split("\n")
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))[: len(lines)] if bits else ()
        left = [*compress(lines, kept), *lines[len(kept) :]]
        out.append(("\n".join(left) if bits else text, len(lines) - len(left)))
    return pd.DataFrame(out, columns=["text", "dropped"])


def without_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text", dropped: str | None = None) -> DataFrame:
    """The documents, all columns and rows, with their lines dropped as the bitmaps say.

    ``dropped`` names a column to add with the number of lines dropped. Texts that lose no line,
    NULL ones included, stay as they are.
    """
    key = bitmaps.select(F.col("id").alias("__id"), F.col("key").alias("__key"), F.col("kept_lines").alias("__kept"))
    joined = docs.join(key, docs[id_col].cast("long").eqNullSafe(key["__id"]) & (text_key(text_col) == key["__key"]), "left")
    apply = F.pandas_udf(_apply, "text string, dropped long")
    cut = joined.withColumn("__cut", apply(F.when(F.col("__kept").isNotNull(), F.col(text_col)), F.col("__kept")))
    text = F.when(F.col("__kept").isNull(), F.col(text_col)).otherwise(F.col("__cut.text")).alias(text_col)
    more = [F.col("__cut.dropped").alias(dropped)] if dropped else []
    return cut.select(*(text if c == text_col else F.col(f"`{c}`") for c in docs.columns), *more)
