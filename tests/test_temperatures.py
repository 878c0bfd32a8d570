"""Temperature forecasts against plain Python, and that they never look ahead."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import takewhile
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from sensorflow.operators import temperatures
from sensorflow.plans import batch, stations

HOURS = "CodigoEstacion string, hour_start timestamp, actual double"


def plain_hours(clean):
    hours = defaultdict(list)
    for r in clean:
        if r.CodigoSensor == "0068" and r.CodigoEstacion is not None and abs(r.ValorObservado) < float("inf") and r.ValorObservado != -9999:
            hours[r.CodigoEstacion, r.FechaObservacion.replace(minute=0, second=0, microsecond=0)].append(r.ValorObservado)
    return {k: mean(v) for k, v in hours.items()}


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_rows_and_error(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    hours = plain_hours(batch.clean_table(spark, folder).select("CodigoEstacion", "CodigoSensor", "FechaObservacion", "ValorObservado").collect())
    last = max(h.date() for _, h in hours)
    want = {k: v for k, v in hours.items() if k[1].date() > last - timedelta(7)}
    got = stations.temperature_forecast(spark, folder, str(tmp_path / "model")).collect()
    assert {(r.CodigoEstacion, r.hour_start): r.actual for r in got} == pytest.approx(want) and len(got) == len(want)
    assert all(r.forecast is not None for r in got)
    before = defaultdict(list)
    for (station, hour), value in hours.items():
        if hour.date() <= last - timedelta(7):
            before[station].append(value)
            before[None].append(value)
    if len(got) >= 1000:
        plain = mean(abs(mean(before.get(r.CodigoEstacion) or before[None]) - r.actual) for r in got)
        assert mean(abs(r.forecast - r.actual) for r in got) <= plain
    tomorrow = temperatures.coming_day(spark.read.parquet(str(tmp_path / "model"))).collect()
    assert {r.hour_start.date() for r in tomorrow} == {last + timedelta(1)}
    assert len(tomorrow) == 24 * len({s for s, _ in hours})


def test_forecasts_follow_the_medians_of_earlier_dates(spark):
    start = datetime(2025, 3, 1)
    rows = [("a", start + timedelta(days=d, hours=h), 10.0 + d + (4 if h == 14 else 0)) for d in range(6) for h in (2, 8, 14)]
    rows += [("b", start + timedelta(days=5, hours=8), 30.0)]
    hours = spark.createDataFrame(rows, HOURS)
    first, last = (start + timedelta(days=3)).date(), (start + timedelta(days=6)).date()

    def forecasts(df):
        model = temperatures.learn_temperatures(df, first, last)
        return {(r.CodigoEstacion, r.hour_start): r.forecast for r in temperatures.with_forecast(df, model).collect()}

    got = forecasts(hours)
    for d in range(3, 6):
        known = [(t, v) for s, t, v in rows if s == "a" and t < start + timedelta(days=d)]
        usual = median(v for _, v in known)
        for h in (2, 8, 14):
            above = median(v - usual for t, v in known if t.hour == h)
            assert got["a", start + timedelta(days=d, hours=h)] == pytest.approx(usual + above)
            assert got.get(("b", start + timedelta(days=d, hours=h)), usual + above) == pytest.approx(usual + above)
    assert got["a", start + timedelta(hours=2)] is None
    changed = forecasts(hours.withColumn("actual", F.when(F.col("hour_start") >= F.lit(start + timedelta(days=4)), -50.0).otherwise(F.col("actual"))))
    assert all(changed[k] == got[k] for k in got if k[1] < start + timedelta(days=5))
    assert changed["a", start + timedelta(days=5, hours=2)] != got["a", start + timedelta(days=5, hours=2)]


def test_no_temperatures(spark):
    hours = spark.createDataFrame([], HOURS)
    day = datetime(2025, 3, 1).date()
    assert temperatures.learn_temperatures(hours, day, day).count() == 0


def test_history_is_not_repeated_for_each_date(spark):
    """The medians of all dates read the same rows."""
    hours = spark.range(9).selectExpr("string(id) as CodigoEstacion", "timestamp_seconds(id) as hour_start", "double(id) as actual")
    plan = temperatures.learn_temperatures(hours, date(2025, 1, 1), date(2025, 1, 8))._jdf.queryExecution().optimizedPlan().toString()
    lines = [(len(x) - len(x.lstrip(" :+-")), x) for x in plan.split("\n") if x]
    medians = [i for i, (_, x) in enumerate(lines) if "Aggregate" in x and "percentile(" in x]
    assert medians
    for i in medians:
        below = takewhile(lambda line: line[0] > lines[i][0], lines[i + 1 :])
        assert not any("Generate" in x for _, x in below)
