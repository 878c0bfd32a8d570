"""Message jobs checked against brute-force Python over the same table."""

from __future__ import annotations

import csv
import json
import os
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.layout import READING_COLUMNS
from sensorflow.operators import messages as ops
from sensorflow.plans import exports, messages
from sensorflow.sources.tables import read_message_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def table(scale_dir):
    return pq.read_table(os.path.join(scale_dir, "climate_messages.parquet")).to_pylist()


def _object(payload):
    if payload is None:
        return None
    try:
        obj = json.loads(payload.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def test_schema_check_matches_python(spark, scale_dir, table):
    counts = Counter()
    for row in table:
        obj = _object(row["value"])
        if obj is None:
            counts[None] += 1
        else:
            counts.update(set(obj))
    got = {r.key_name: (r.messages, r.expected) for r in messages.message_schema_check(spark, scale_dir).collect()}
    want = {k: (n, k in READING_COLUMNS) for k, n in counts.items()}
    for name in READING_COLUMNS:
        want.setdefault(name, (0, True))
    assert got == want


def test_offset_continuity_matches_python(spark, scale_dir, table):
    by_part = {}
    for row in table:
        by_part.setdefault((row["topic"], row["partition"]), []).append(row["offset"])
    got = {(r.topic, r.partition): tuple(r)[2:] for r in messages.offset_continuity(spark, scale_dir).collect()}
    for key, offs in by_part.items():
        lo, hi, distinct = min(offs), max(offs), len(set(offs))
        assert got[key] == (lo, hi, len(offs), distinct, hi - lo + 1 - distinct)
    assert len(got) == len(by_part)


def test_decode_reads_payload_fields(spark, scale_dir, table):
    decoded = {(r.partition, r.offset): r for r in messages.decode_messages(spark, scale_dir).collect()}
    assert len(decoded) == len(table)
    checked = 0
    for row in table:
        obj = _object(row["value"])
        got = decoded[(row["partition"], row["offset"])]
        if obj is None:
            assert all(getattr(got, c) is None for c in READING_COLUMNS)
            continue
        for c in ("Departamento", "DescripcionSensor", "FechaObservacion", "NombreEstacion"):
            v = obj.get(c)
            if isinstance(v, str):
                assert getattr(got, c) == v
                checked += 1
        v = obj.get("ValorObservado")
        if isinstance(v, (int, float)) and not isinstance(v, bool) and v == v:
            assert got.ValorObservado == float(v)
    assert checked > 0


def test_encode_then_decode_round_trip(spark, sf0001):
    from sensorflow.plans import batch

    raw = batch._raw(spark, sf0001)
    schema = ", ".join(f"{c} string" for c in READING_COLUMNS)
    back = ops.encode_messages(raw).select(F.from_json("json", schema).alias("r")).select("r.*")
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_late_messages_match_running_maximum(spark, scale_dir):
    msgs = read_message_table(spark, scale_dir)
    kept = ops.precipitation_observations(msgs).select("partition", "offset", "timestamp", F.col("FechaObservacion").alias("time"))
    rows = sorted(kept.collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    latest = None
    late = set()
    for r in rows:
        if latest is not None:
            wm = latest - timedelta(minutes=10)
            end = r.time.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
            if end <= wm:
                late.add((r.partition, r.offset, r.timestamp))
        latest = r.time if latest is None else max(latest, r.time)
    got = {(r.partition, r.offset, r.timestamp) for r in messages.late_messages(spark, scale_dir).collect()}
    assert got == late


def test_quarantine_reasons(spark, scale_dir, table):
    got = {(r.partition, r.offset): r.reason for r in messages.message_quarantine(spark, scale_dir).collect()}
    for row in table:
        obj = _object(row["value"])
        if obj is None and row["value"] is not None:
            assert got.get((row["partition"], row["offset"])) == "malformed"


def test_backfill_equals_stream_on_one_batch(spark, sf0001):
    from sensorflow.plans import streams

    backfill = messages.hourly_precipitation_backfill(spark, sf0001)
    stream = streams.hourly_precipitation_stream(spark, sf0001)
    assert backfill.exceptAll(stream).count() == 0 and stream.exceptAll(backfill).count() == 0


def test_csv_file_checks_match_python(spark, scale_dir):
    lines = pq.read_table(os.path.join(scale_dir, "readings_csv.parquet")).to_pylist()
    files = {}
    for row in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        text = row["line"]
        if text.endswith("\r"):
            text = text[:-1]
        if row["line_no"] == 1 and text.startswith("\ufeff"):
            text = text[1:]
        files.setdefault(row["file_name"], []).append(text)
    got = {r.file_name: tuple(r)[1:] for r in exports.csv_file_checks(spark, scale_dir).collect()}
    for name, texts in files.items():
        header = texts[0]
        blank = sum(1 for t in texts if t == "")
        headers = sum(1 for t in texts if t == header)
        data = [t for t in texts if t != "" and t != header]
        widths = [len(next(csv.reader([t]))) for t in data]
        want = (
            header == ",".join(READING_COLUMNS), len(texts), blank, headers, len(data),
            sum(1 for w in widths if w < 13), sum(1 for w in widths if w > 13),
        )
        assert got[name] == want, name


def test_csv_export_rows_match_python(spark, scale_dir):
    lines = pq.read_table(os.path.join(scale_dir, "readings_csv.parquet")).to_pylist()
    files = {}
    for row in sorted(lines, key=lambda r: (r["file_name"], r["line_no"])):
        text = row["line"].removesuffix("\r")
        if row["line_no"] == 1:
            text = text.removeprefix("\ufeff")
        files.setdefault(row["file_name"], []).append(text)
    want = Counter()
    for texts in files.values():
        for t in texts:
            if t == "" or t == texts[0]:
                continue
            fields = next(csv.reader([t]))[:13]
            fields += [""] * (13 - len(fields))
            want[tuple(f if f != "" else None for f in fields)] += 1
    got = Counter(tuple(r) for r in exports.export_rows(spark, scale_dir).collect())
    assert got == want


def test_offset_continuity_matches_sql(spark, scale_dir):
    from sensorflow.plans import messages_sql
    from tests.compare import duck, same_rows

    want = duck(messages_sql.OFFSET_CONTINUITY_SQL, {"climate_messages": os.path.join(scale_dir, "climate_messages.parquet")})
    ok, why = same_rows(messages.offset_continuity(spark, scale_dir).collect(), want)
    assert ok, why
