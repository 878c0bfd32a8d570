"""Releasing the clean table as CSV, and the nightly update of the daily report."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.values import parse_foreign_timestamp
from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators.cleaning import recovered_observations
from sensorflow.operators.reports import daily_stats
from sensorflow.plans import batch, exports
from sensorflow.sources.csv_export import scan_csv
from sensorflow.sources.tables import read_readings


def test_odd_texts_come_back_from_csv(spark, tmp_path):
    texts = ["a,b", 'say "x"', '"', '""', "line\nbreak", "cr\rin", "crlf\r\nx", "back\\slash", '\\"', "\\", " pad ", "\t", "NULL", "NaN", "", "#c", "'q'", "é x", None, "\n", "0001", " "]
    numbers = [1.5, float("inf"), float("-inf"), None, 1e-300]
    rows = [(t, datetime(2025, 1, 5, 0, 0, i), numbers[i % 5], i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "a string, t timestamp, d double, i int").repartition(3)
    got = exports.release_csv(table, str(tmp_path / "csv")).orderBy("i").collect()
    assert [tuple(r) for r in got] == [(t or None, *rest) for t, *rest in rows]
    for name in os.listdir(tmp_path / "csv"):
        if name.endswith(".csv"):
            assert (tmp_path / "csv" / name).read_text().startswith("a,t,d,i\n")


def test_a_header_that_does_not_match_is_refused(spark, tmp_path):
    (tmp_path / "x.csv").write_text("a,c\n1,2\n")
    with pytest.raises(Exception):
        scan_csv(spark, str(tmp_path / "x.csv"), spark.createDataFrame([], "a string, b string").schema).collect()


def test_release_equals_the_clean_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    clean = batch.clean_table(spark, folder).replace("", None)
    released = exports.clean_csv_release(spark, folder)
    assert released.exceptAll(clean).count() == 0 and clean.exceptAll(released).count() == 0


def _rounded(df):
    return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=str)


def test_report_after_the_nightly_run_equals_a_fresh_one(spark, sf0001):
    merged = exports.incremental_clean_merge(spark, sf0001)
    assert _rounded(exports.daily_report_update(spark, sf0001)) == _rounded(daily_stats(merged, DEFAULT_LAYOUT))


def test_only_days_with_new_readings_are_rewritten(spark, sf0001, tmp_path):
    table, report = str(tmp_path / "clean"), str(tmp_path / "report")
    clean = batch.stored_clean_table(spark, sf0001)
    old, new = clean.where("not (year = 2025 and month = 1 and day in (3, 4) and hour > 5)"), clean.where("year = 2025 and month = 1")
    exports.write_clean_table(old, table)
    exports.update_daily_report(spark, table, report, old)
    files = lambda: {os.path.join(d, n) for d, _, names in os.walk(report) for n in names if n.endswith(".parquet")}
    before = files()
    assert exports.take_in_export(spark, table, report, new) == 2
    changed = {os.path.basename(os.path.dirname(f)) for f in before ^ files()}
    assert changed == {"day=3", "day=4"}
    after = files()
    assert exports.take_in_export(spark, table, report, new) == 0 and files() == after
    # A run that stopped after the merge is made up for by the next one.
    exports.merge_clean_rows(spark, table, new.limit(1).selectExpr(*[c if c != "ValorObservado" else "1234.5D as ValorObservado" for c in new.columns]))
    assert exports.take_in_export(spark, table, report, new) == 1


def test_spanish_and_iso_times(spark):
    times = {
        "2025 Ene 05 02:37:00 PM": datetime(2025, 1, 5, 14, 37), "2025 diciembre 31 12:00:00 am": datetime(2025, 12, 31), "2025 SEPT 01 01:00:00 AM": datetime(2025, 9, 1, 1),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59), "2025-02-29T10:00:00": None, "2025-01-05T24:00:00": None, "2025-01-05 10:00:00": None, "2025-01-05T10:00:00Z": None,
        "2025 En 05 02:37:00 PM": None, "2025 Enerox 05 02:37:00 PM": None, "2025 Feb 30 02:37:00 PM": None, "2025 Ago 5 02:37:00 PM": None, "2025 Ago 05 13:37:00 PM": None, "sin fecha": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r[0]: r[1] for r in rows.select("t", parse_foreign_timestamp(F.col("t"))).collect()} == times


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recovered_readings_are_new_and_added_once(spark, data_root, tmp_path, name):
    folder, table = os.path.join(data_root, name), str(tmp_path / "clean")
    clean, recovered = batch.stored_clean_table(spark, folder), exports.recovered_readings(spark, folder)
    assert recovered.columns == clean.columns and recovered.count() == recovered.distinct().count() > 0
    assert recovered.intersect(clean).count() == 0
    exports.write_clean_table(clean, table)
    found = recovered_observations(read_readings(spark, folder))
    assert exports.merge_clean_rows(spark, table, found) == recovered.count() and exports.merge_clean_rows(spark, table, found) == 0
    held = exports.read_clean_table(spark, table, clean.columns)
    assert held.exceptAll(clean.unionByName(recovered)).count() == 0 and held.count() == clean.count() + recovered.count()
