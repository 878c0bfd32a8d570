"""Cleaning and report operators on a small hand-computed table, and scalar parse cases."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.values import parse_number, parse_timestamp
from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators import cleaning, outliers, reports

# Invented readings with a hand-computed expected result; no coordinate columns, so the
# coordinate cast must be skipped.
GOLDEN = [
    ("2026 Apr 01 12:00:00 AM", "2.0", "PRECIPITACIÓN", "A", "A1", "mm"),
    ("2026 Apr 01 12:00:00 PM", "4.0", "PRECIPITACIÓN", "A", "A1", "mm"),
    ("2026 Apr 01 02:37:00 PM", "6.0", "PRECIPITACIÓN", "B", "B1", "mm"),
    ("2026 Apr 02 09:00:00 AM", "0.0", "PRECIPITACION", "A", "A1", "mm"),
    ("2026 Apr 01 02:37:00 PM", "1,006.80", "PRESIÓN", "A", "A1", "hPa"),
    ("2026 Apr 01 02:37:00 PM", "1006.8", "PRESIÓN", "A", "A1", "hPa"),
    ("2026 May 01 08:00:00 AM", "9.0", "Precipitación", "B", "B1", "mm"),
    ("2026 Abr 01 08:00:00 AM", "1.0", "PRECIPITACIÓN", "A", "A1", "mm"),
    ("2026 Apr 01 08:00:00 AM", "N/D", "PRECIPITACIÓN", "A", "A1", "mm"),
    ("2026 Apr 01 09:00:00 AM", None, "PRECIPITACIÓN", "A", "A1", "mm"),
]
GOLDEN_SCHEMA = (
    "FechaObservacion string, ValorObservado string, DescripcionSensor string, "
    "Departamento string, Municipio string, UnidadMedida string"
)


@pytest.fixture(scope="module")
def golden(spark):
    raw = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    return raw, cleaning.clean_observations(raw, DEFAULT_LAYOUT)


def test_cleaning_summary(golden):
    raw, clean = golden
    row = reports.cleaning_summary(raw, clean).first()
    assert (row.raw_rows, row.clean_rows, row.removed_rows) == (10, 6, 4)
    assert row.removed_pct == pytest.approx(40.0)


def test_daily_stats(golden):
    _, clean = golden
    rows = reports.daily_stats(clean).collect()
    assert len(rows) == 4
    first = [r for r in rows if r.day == 1 and r.DescripcionSensor == "PRECIPITACIÓN"][0]
    assert (first.mean, first.min, first.max, first.stddev, first.readings) == (4.0, 2.0, 6.0, 2.0, 3)
    assert all(r.stddev is None for r in rows if r.readings == 1)
    keys = [(r.year, r.month, r.day, r.DescripcionSensor) for r in rows]
    assert keys == sorted(keys)


def test_monthly_stats(golden):
    _, clean = golden
    rows = {(r.month, r.Departamento): r for r in reports.monthly_stats(clean).collect()}
    assert rows[(4, "A")].mean == pytest.approx(253.2)
    assert (rows[(4, "A")].min, rows[(4, "A")].max, rows[(4, "A")].readings) == (0.0, 1006.8, 4)
    assert (rows[(4, "B")].mean, rows[(4, "B")].readings) == (6.0, 1)
    assert (rows[(5, "B")].mean, rows[(5, "B")].readings) == (9.0, 1)


def test_precipitation_ranking(golden):
    _, clean = golden
    rows = [tuple(r) for r in reports.precipitation_ranking(clean).collect()]
    assert rows == [("B", 6.0), ("A", 2.0)]


def test_top_lists(golden):
    _, clean = golden
    top = [tuple(r) for r in reports.top_sensors(clean).collect()]
    assert top == [("PRECIPITACIÓN", 3), ("PRECIPITACION", 1), ("PRESIÓN", 1), ("Precipitación", 1)]
    pairs = [tuple(r) for r in reports.sensor_unit_distribution(clean).collect()]
    assert pairs[0] == ("PRECIPITACIÓN", "mm", 3)


def test_no_outliers_in_small_groups(golden):
    _, clean = golden
    rates = outliers.outlier_rates(clean).collect()
    assert len(rates) == 4 and all(r.outliers == 0 for r in rates)


@pytest.mark.parametrize(
    "n,low,high,flagged",
    [(99, 1, 99, []), (100, 1, 99, [100]), (101, 2, 100, [1, 101]), (200, 2, 198, [1, 199, 200])],
)
def test_outlier_bounds(spark, n, low, high, flagged):
    clean = spark.createDataFrame([("S", float(v)) for v in range(1, n + 1)], "DescripcionSensor string, ValorObservado double")
    bounds = outliers.percentile_thresholds(clean).first()
    assert (bounds.low, bounds.high) == (low, high)
    exact = outliers.exact_percentile_thresholds(clean).first()
    assert (exact.low, exact.high, exact.readings) == (low, high, n)
    rows = outliers.outlier_rows(clean).collect()
    assert sorted(r.ValorObservado for r in rows) == flagged


def test_exact_percentiles_with_ties_and_null_group(spark):
    values = [("S", 0.0)] * 500 + [("S", float(v)) for v in range(1, 501)] + [(None, 5.0), (None, 7.0)]
    clean = spark.createDataFrame(values, "DescripcionSensor string, ValorObservado double")
    got = {r.DescripcionSensor: (r.low, r.high, r.readings) for r in outliers.exact_percentile_thresholds(clean).collect()}
    ordered = sorted(v for s, v in values if s == "S")
    n = len(ordered)
    assert got["S"] == (ordered[math.ceil(0.01 * n) - 1], ordered[math.ceil(0.99 * n) - 1], n)
    assert got[None] == (5.0, 7.0, 2)


def test_null_sensor_gets_no_bounds(spark):
    clean = spark.createDataFrame(
        [(None, 1.0), (None, 1000.0), ("S", 2.0)], "DescripcionSensor string, ValorObservado double"
    )
    flagged = outliers.outlier_flags(clean).collect()
    assert len(flagged) == 3
    assert all(r.low is None and r.is_outlier == 0 for r in flagged if r.DescripcionSensor is None)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1,006.80", 1006.8),
        ("1,5", 15.0),
        ("1.006,80", 1.0068),
        ("  12.5 ", 12.5),
        ("1e3", 1000.0),
        ("", None),
        ("abc", None),
        ("Infinity", math.inf),
        ("-9999.00", -9999.0),
    ],
)
def test_parse_number(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_number(F.col("t")).alias("v")).first().v
    assert got == expected


def test_parse_nan(spark):
    got = spark.createDataFrame([("NaN",)], "t string").select(parse_number(F.col("t")).alias("v")).first().v
    assert math.isnan(got)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026 Apr 01 02:37:00 PM", datetime(2026, 4, 1, 14, 37)),
        ("2026 APR 01 02:37:00 pm", datetime(2026, 4, 1, 14, 37)),
        ("2026 Apr 01 12:00:00 AM", datetime(2026, 4, 1, 0, 0)),
        ("2026 Apr 01 12:00:00 PM", datetime(2026, 4, 1, 12, 0)),
        ("2015 Apr 01 12:00:00 PM", datetime(2015, 4, 1, 12, 0)),
        ("2026 Abr 01 02:37:00 PM", None),
        ("2026 Feb 30 02:37:00 PM", None),
        ("2026 Jan 32 02:37:00 PM", None),
        ("2026 Apr 01 14:37:00 PM", None),
        ("2026 Apr 01 13:37:00 AM", None),
        ("2026-04-01T14:37:00", None),
        ("2026 Apr 1 02:37:00 PM", None),
        ("sin fecha", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp(F.col("t")).alias("v")).first().v
    assert got == expected


def test_dedupe_is_idempotent_and_counts_add_up(spark, sf0001):
    from sensorflow.plans import batch

    raw = batch._raw(spark, sf0001)
    once = cleaning.dedupe_rows(raw)
    assert once.count() == cleaning.dedupe_rows(once).count()
    clean = cleaning.clean_observations(raw)
    summary = reports.cleaning_summary(raw, clean).first()
    assert summary.raw_rows == summary.clean_rows + summary.removed_rows
    assert summary.clean_rows == clean.count()


def test_narrow_layout_has_no_coordinates(spark):
    raw = spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)
    clean = cleaning.clean_observations(raw, DEFAULT_LAYOUT.without_coordinates())
    assert clean.columns == [*raw.columns, "year", "month", "day", "hour"]


def test_lenient_values_and_nullify(spark):
    # Invented value texts covering numbers, blanks and text that is not a number.
    rows = [("1,006.80",), ("N/D",), ("ERR-12",), ("  ",), (None,), ("NaN",)]
    df = spark.createDataFrame(rows, "ValorObservado string")
    got = [(r.value, r.value_text) for r in cleaning.lenient_values(df).collect()]
    assert got[0] == (1006.8, None)
    assert got[1] == (None, "N/D") and got[2] == (None, "ERR-12")
    assert got[3] == (None, None) and got[4] == (None, None)
    assert math.isnan(got[5][0]) and got[5][1] is None
    tokens = spark.createDataFrame([("NA",), (" NaN",), ("N/D",), ("",), ("null",)], "c string")
    assert [r.c for r in cleaning.nullify_missing(tokens).collect()] == [None, " NaN", "N/D", None, None]


def test_station_outlier_rates_sum_to_sensor_rates(spark, sf0001):
    from sensorflow.plans import batch

    clean = batch.clean_table(spark, sf0001)
    per_station = outliers.station_outlier_rates(clean).groupBy("DescripcionSensor").agg(
        F.sum("outliers").alias("o"), F.sum("readings").alias("n")
    )
    per_sensor = outliers.outlier_rates(clean).select("DescripcionSensor", F.col("outliers").alias("o"), F.col("readings").alias("n"))
    assert per_station.exceptAll(per_sensor).count() == 0 and per_sensor.exceptAll(per_station).count() == 0
