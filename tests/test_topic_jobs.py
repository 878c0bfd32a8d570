"""Jobs from the export through the topic, on the test tables and on messages made up for the test."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sensorflow.layout import MESSAGE_SCHEMA, READING_COLUMNS
from sensorflow.operators.messages import decode_messages, late_messages, typed_observations, wire_messages
from sensorflow.plans import batch, messages, stations, streams
from sensorflow.sources.tables import read_message_table, read_readings
from sensorflow.sources.topic import Transport, publish_messages, read_messages
from sensorflow.streaming import ingest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def means(rows):
    groups = defaultdict(list)
    for r in rows:
        if "PRECIPITACI" in (r.DescripcionSensor or ""):
            groups[hour(r.FechaObservacion), r.Departamento].append(r.ValorObservado)
    return {k: (len(v), sum(v) / len(v)) for k, v in groups.items()}


def test_export_reaches_the_hourly_means_through_the_topic(spark, folder):
    from sensorflow.operators.cleaning import drop_incomplete, parse_readings

    rows = drop_incomplete(parse_readings(read_readings(spark, folder))).collect()
    got = {(r.window_start, r.Departamento): (r.readings, r.mean) for r in streams.export_to_hourly_precipitation(spark, folder).collect()}
    want = means(r for r in rows if math.isfinite(r.ValorObservado))
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_second_export_goes_on_where_the_stream_stopped(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    topic, paths = Transport.files(str(tmp_path / "topic")), streams.StreamPaths(str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    once = {tuple(r)[:3]: r.readings for r in streams.export_to_hourly_precipitation(spark, folder, topic, paths).collect()}
    twice = {tuple(r)[:3]: r.readings for r in streams.export_to_hourly_precipitation(spark, folder, topic, paths).collect()}
    assert twice == {k: 2 * n for k, n in once.items()}
    held = read_messages(spark, topic, streaming=False)
    assert held.select("partition", "offset").distinct().count() == held.count() == 2 * read_readings(spark, folder).count()


def observation(at, station="0000000012", sensor="0240", value=1.0, arrived=0, offset=0, **fields):
    """An invented message."""
    body = dict.fromkeys(READING_COLUMNS) | {"CodigoEstacion": station, "CodigoSensor": sensor, "ValorObservado": value, "FechaObservacion": f"2025 Jan 05 {at}:00 AM"} | fields
    return None, json.dumps(body).encode(), "t", 0, offset, datetime(2025, 1, 5, 12, arrived), 0


def test_a_late_message_never_replaces_a_newer_reading(spark, tmp_path):
    steps = [
        [observation("08:00", value=1.0, offset=1), observation("07:00", sensor=None, value=2.0, offset=2), observation("11:00", value=-9999.0, offset=3)],
        [observation("07:30", value=3.0, arrived=1, offset=4), observation("07:00", sensor=None, value=4.0, arrived=1, offset=5), observation("06:00", station=7, value=5.0, arrived=1, offset=6)],
        [observation("09:00", station=12, value=6.0, arrived=2, offset=7), observation("06:00", station="0000000007", value=7.0, arrived=0, offset=8)],
        [observation("05:00", value=8.0, arrived=3, offset=9)],
    ]
    want = [{("12", "0240"): 1.0, ("12", None): 2.0}, {("12", "0240"): 1.0, ("12", None): 4.0, ("7", "0240"): 5.0}, {("12", "0240"): 6.0, ("12", None): 4.0, ("7", "0240"): 5.0}]
    feed, board, checkpoint = (str(tmp_path / n) for n in ("feed", "board", "checkpoint"))
    for step, expected in zip(steps, [*want, want[-1]], strict=True):
        spark.createDataFrame(step, MESSAGE_SCHEMA).write.mode("append").parquet(feed)
        ingest.keep_board(read_messages(spark, Transport.files(feed)), board, checkpoint)
        rows = ingest.read_board(spark, board).collect()
        assert {(r.CodigoEstacion.lstrip("0"), r.CodigoSensor): r.ValorObservado for r in rows} == expected
        assert all(len(r.CodigoEstacion) == 10 for r in rows)


def test_the_board_does_not_depend_on_triggers(spark, folder, tmp_path):
    feed = str(tmp_path / "feed")
    read_message_table(spark, folder).repartition(9, "offset").write.parquet(feed)
    ingest.keep_board(read_messages(spark, Transport.files(feed), files_per_trigger=2), str(tmp_path / "board"), str(tmp_path / "checkpoint"))
    key = lambda r: tuple(map(str, r))
    many = sorted((tuple(r)[:-3] for r in ingest.read_board(spark, str(tmp_path / "board")).collect()), key=key)
    assert many == sorted(map(tuple, streams.current_conditions(spark, folder).collect()), key=key) and many


def test_messages_are_completed_from_the_register(spark, folder):
    known = {r.CodigoEstacion: r for r in stations.station_registry(spark, folder).collect()}
    plain = {(r.partition, r.offset): r for r in streams.stream_clean_to_table(spark, folder).collect()}
    rows, filled = streams.enrich_messages(spark, folder).collect(), 0
    assert len(rows) == len(plain)
    for r in rows:
        own = plain[r.partition, r.offset].asDict()
        code = own["CodigoEstacion"]
        if code and code.isdigit() and len(code) < 10:
            own["CodigoEstacion"] = code.zfill(10)
        station = known.get(own["CodigoEstacion"])
        if station:
            for c in ("NombreEstacion", "Departamento", "Municipio", "ZonaHidrografica", "Entidad"):
                filled += own[c] is None and station[c] is not None
                own[c] = station[c] if own[c] is None else own[c]
            if (own["Latitud"] is None or own["Longitud"] is None) and station.Latitud is not None:
                own |= {"Latitud": station.Latitud, "Longitud": station.Longitud}
        assert {k: v for k, v in r.asDict().items() if k != "topic"} == own
    assert filled


def test_every_message_of_the_hourly_stream_is_accounted_for(spark, folder):
    r = streams.hourly_stream_audit(spark, folder).first()
    assert r.messages == r.unusable + r.other_sensor + r.counted + r.dropped_late == read_message_table(spark, folder).count()
    assert r.unusable == messages.message_quarantine(spark, folder).count()
    assert 0 <= r.dropped_late <= late_messages(read_message_table(spark, folder)).count()


def test_reconciliation_lists_both_sources(spark, folder):
    topic = {bytes(r.value): (r.partition, r.offset) for r in read_message_table(spark, folder).select("value", "partition", "offset").collect() if r.value is not None}
    kept = set(topic.values())
    one = means(batch.clean_table(spark, folder).collect())
    two = means(r for r in streams.stream_clean_to_table(spark, folder).collect() if (r.partition, r.offset) in kept)
    got = {(r.window_start, r.Departamento): (r.export_readings, r.topic_readings, r.export_mean, r.topic_mean) for r in messages.export_topic_reconciliation(spark, folder).collect()}
    assert got.keys() == one.keys() | two.keys()
    for k, (n, m, a, b) in got.items():
        assert (n, m) == (one.get(k, (0,))[0], two.get(k, (0,))[0])
        assert a == pytest.approx(one.get(k, (0, None))[1]) and b == pytest.approx(two.get(k, (0, None))[1])


def test_only_exact_names_of_infinity_are_numbers(spark):
    values = {'"+INF"': None, '"-INF"': None, '"+Infinity"': None, '"INF"': None, '"12.5"': None, '"Infinity"': math.inf, "-Infinity": -math.inf, '"-Infinity"': -math.inf, "3": 3.0, "null": None}
    rows = [(bytearray(f'{{"ValorObservado":{v},"Departamento":"A"}}'.encode()), 0, i) for i, v in enumerate(values)]
    got = decode_messages(spark.createDataFrame(rows, "value binary, partition long, offset long")).orderBy("offset").collect()
    assert [r.ValorObservado for r in got] == list(values.values()) and all(r.Departamento == "A" for r in got)


def test_payloads_are_parsed_once(spark, folder):
    plan = messages.decode_messages(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(ArrayType") == 1


def test_published_folder_reads_like_a_topic(spark, data_root, tmp_path):
    raw = read_readings(spark, os.path.join(data_root, "sf0.001"))
    topic = Transport.files(str(tmp_path / "topic"), )
    publish_messages(wire_messages(raw), topic)
    back = decode_messages(read_messages(spark, topic, streaming=False)).drop("partition", "offset", "ValorObservado")
    assert back.exceptAll(raw.drop("ValorObservado")).count() == 0 and back.count() == raw.count()
    assert read_messages(spark, topic, streaming=False).where(F.col("key").isNotNull()).count() == 0


def rainy_windows(rows):
    """(station, window start) of 24 hours with 50 mm or more, from (station, time, value)."""
    totals = defaultdict(list)
    for station, at, value in rows:
        for back in range(24):
            totals[station, hour(at) - timedelta(hours=back)].append(value)
    return {k: (round(sum(v), 2), len(v)) for k, v in totals.items() if round(sum(v), 2) >= 50}


def test_heavy_rain_alerts(spark, folder):
    table = read_message_table(spark, folder).dropDuplicates(["value"])
    rows = typed_observations(table).where("CodigoEstacion is not null and contains(DescripcionSensor, 'PRECIPITACI')").collect()
    code = lambda c: c.zfill(10) if c.isascii() and c.isdigit() else c
    want = rainy_windows((code(r.CodigoEstacion), r.FechaObservacion, r.ValorObservado) for r in rows if 0 <= r.ValorObservado < math.inf)
    got = {(r.CodigoEstacion, r.window_start): (r.total, r.readings) for r in streams.heavy_rain_alerts(spark, folder).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=0.011) for k in want)


def test_alerts_come_with_the_trigger_that_reaches_them(spark, tmp_path):
    """Invented messages in three deliveries, with a stop after each; the second repeats a payload."""
    rain = lambda at, value, **more: observation(at, value=value, **{"DescripcionSensor": "PRECIPITACIÓN"} | more)
    steps = [[rain("08:00", 30.0), rain("08:10", 60.0, station="x", DescripcionSensor="NIVEL")], [rain("08:00", 30.0, arrived=1), rain("09:30", 19.99, station=12)], [rain("07:00", 0.01, arrived=2)]]
    paths, seen = streams.StreamPaths(str(tmp_path / "sink"), str(tmp_path / "checkpoint")), []
    for step in steps:
        spark.createDataFrame(step, MESSAGE_SCHEMA).write.mode("append").parquet(str(tmp_path / "climate_messages.parquet"))
        seen.append({r.window_start: (r.total, r.readings) for r in streams.heavy_rain_alerts(spark, str(tmp_path), paths).collect()})
    assert seen[0] == seen[1] == {}
    # Windows that hold all three readings start from 10:00 the day before to 07:00.
    assert len(seen[2]) == 22 and set(seen[2].values()) == {(50.0, 3)}
