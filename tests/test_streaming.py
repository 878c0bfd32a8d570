"""The hourly precipitation stream over scripted message files, one file per trigger."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest

from sensorflow.layout import MESSAGE_SCHEMA, READING_COLUMNS
from sensorflow.sources.topic import Transport, read_messages
from sensorflow.streaming import hourly

# Invented observations: (time on one day, department, value, sensor).
STEPS = [
    [("10:05", "A", 2), ("10:55", "A", 4), ("10:30", "B", 1), ("15:00", "A", 20, "TEMPERATURA")],
    [("10:10", "A", 6), ("11:00", "A", 5)],
    [("11:20", "A", 7)],
    [("10:20", "A", 8)],
    [("10:25", "A", 100)],
]
EXPECTED = [
    {(10, "A"): (3.0, 2), (10, "B"): (1.0, 1)},
    {(10, "A"): (4.0, 3), (11, "A"): (5.0, 1)},
    {(11, "A"): (6.0, 2)},
    {(10, "A"): (5.0, 4)},
    {},
]


def _message(step: int, i: int, item) -> tuple:
    clock, dep, value = item[:3]
    sensor = item[3] if len(item) > 3 else "PRECIPITACIÓN"
    hh, mm = (int(x) for x in clock.split(":"))
    text = datetime(2025, 1, 5, hh, mm).strftime("%Y %b %d %I:%M:%S %p")
    body = {c: None for c in READING_COLUMNS}
    body.update(FechaObservacion=text, ValorObservado=value, Departamento=dep, DescripcionSensor=sensor)
    return (None, json.dumps(body).encode(), "t", 0, step * 10 + i, datetime(2025, 1, 5, 12, step), 0)


def _write_step(spark, folder: str, step: int) -> None:
    rows = [_message(step, i, item) for i, item in enumerate(STEPS[step])]
    path = os.path.join(folder, f"step-{step}")
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + step * 100
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"step-{step}.parquet")
            with open(os.path.join(path, name), "rb") as src, open(target, "wb") as dst:
                dst.write(src.read())
            os.utime(target, (stamp, stamp))


def _emissions(spark, sink):
    rows = spark.read.parquet(sink).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, {})[(r.window_start.hour, r.Departamento)] = (r.mean, r.readings)
    return [by_batch[b] for b in sorted(by_batch)]


def _run(spark, feed, sink, checkpoint):
    stream = read_messages(spark, Transport.files(feed, pathGlobFilter="*.parquet"), files_per_trigger=1)
    agg = hourly.hourly_stream(stream, "Departamento")
    return hourly.run_update_stream(agg, sink, checkpoint)


def test_scripted_emissions(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    scratch = os.path.join(base, "scratch")
    for step in range(len(STEPS)):
        _write_step(spark, scratch, step)
    for step in range(len(STEPS)):
        name = f"step-{step}.parquet"
        with open(os.path.join(scratch, name), "rb") as src, open(os.path.join(feed, name), "wb") as dst:
            dst.write(src.read())
        stamp = 1_700_000_000 + step * 100
        os.utime(os.path.join(feed, name), (stamp, stamp))
    run = _run(spark, feed, os.path.join(base, "sink"), os.path.join(base, "cp"))
    emitted = [e for e in _emissions(spark, os.path.join(base, "sink")) if e]
    assert emitted == [e for e in EXPECTED if e]
    assert run.rows_dropped_by_watermark == 1
    final = hourly.latest_state(spark, os.path.join(base, "sink"), ["window_start", "window_end", "Departamento"], "x int")
    got = {(r.window_start.hour, r.Departamento): (r.mean, r.readings) for r in final.collect()}
    assert got == {(10, "A"): (5.0, 4), (10, "B"): (1.0, 1), (11, "A"): (6.0, 2)}


def test_restart_keeps_state(spark):
    base = tempfile.mkdtemp(prefix="stream-restart-")
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    scratch = os.path.join(base, "scratch")
    for step in range(len(STEPS)):
        _write_step(spark, scratch, step)

    def deliver(step):
        name = f"step-{step}.parquet"
        with open(os.path.join(scratch, name), "rb") as src, open(os.path.join(feed, name), "wb") as dst:
            dst.write(src.read())
        stamp = 1_700_000_000 + step * 100
        os.utime(os.path.join(feed, name), (stamp, stamp))

    sink, cp = os.path.join(base, "sink"), os.path.join(base, "cp")
    for step in (0, 1, 2):
        deliver(step)
    _run(spark, feed, sink, cp)
    for step in (3, 4):
        deliver(step)
    _run(spark, feed, sink, cp)
    final = hourly.latest_state(spark, sink, ["window_start", "window_end", "Departamento"], "x int")
    got = {(r.window_start.hour, r.Departamento): (r.mean, r.readings) for r in final.collect()}
    # The watermark (11:10) survives the stop, so the 10:20 row delivered after the restart
    # is late for the 10:00 window, exactly as when it arrives after an empty trigger.
    assert got == {(10, "A"): (4.0, 3), (10, "B"): (1.0, 1), (11, "A"): (6.0, 2)}


@pytest.mark.parametrize("every", ["1 second"])
def test_processing_time_trigger(spark, every):
    base = tempfile.mkdtemp(prefix="stream-timed-")
    scratch = os.path.join(base, "scratch")
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    _write_step(spark, scratch, 0)
    name = "step-0.parquet"
    with open(os.path.join(scratch, name), "rb") as src, open(os.path.join(feed, name), "wb") as dst:
        dst.write(src.read())
    stream = read_messages(spark, Transport.files(feed, pathGlobFilter="*.parquet"))
    run = hourly.run_update_stream(hourly.hourly_stream(stream, "Departamento"), os.path.join(base, "sink"), os.path.join(base, "cp"), every=every)
    assert run.input_rows == 4


def test_memory_sink_update_mode(spark):
    from sensorflow.streaming.sinks import write_stream

    base = tempfile.mkdtemp(prefix="stream-memory-")
    scratch = os.path.join(base, "scratch")
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    _write_step(spark, scratch, 0)
    with open(os.path.join(scratch, "step-0.parquet"), "rb") as src, open(os.path.join(feed, "step-0.parquet"), "wb") as dst:
        dst.write(src.read())
    stream = read_messages(spark, Transport.files(feed, pathGlobFilter="*.parquet"))
    query = write_stream(hourly.hourly_stream(stream, "Departamento"), sink="memory", every=None, query_name="hourly_memory")
    query.awaitTermination()
    got = {(r.Departamento, r.readings) for r in spark.sql("SELECT * FROM hourly_memory").collect()}
    assert got == {("A", 2), ("B", 1)}
