"""Cases that the usual tables don't hold, on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorflow.functions.labels import sensor_label
from sensorflow.functions.values import parse_coordinate, parse_number
from sensorflow.layout import READING_COLUMNS
from sensorflow.operators.messages import decode_messages
from sensorflow.plans import streams
from sensorflow.sources import csv_export


def test_numbers_with_suffixes_are_text(spark):
    texts = ["5F", "12.5D", "0x1p3", "12d", "1,006.80", " 7 ", "-1e3", ".5", "5.", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t")), parse_coordinate(F.col("t"))).collect()
    assert [r[0] for r in rows] == [None, None, None, None, 1006.8, 7.0, -1000.0, 0.5, 5.0, None, None]
    assert [r[1] for r in rows[:4]] == [None] * 4


def test_labels_lose_accents_of_any_script(spark):
    row = spark.createDataFrame([("Άνεμος й É ñ",)], "t string").select(sensor_label(F.col("t"))).first()
    assert row[0] == "ΑΝΕΜΟΣ И E N"


@pytest.mark.parametrize("payload", ['{"Departamento":"A"} trailing', '{"Departamento":"A"}{"b":1}', "{'Departamento':'A'}", '[{"Departamento":"A"}]', "ping", '{"Departamento":'])
def test_payloads_that_are_not_one_object(spark, payload):
    df = spark.createDataFrame([(bytearray(payload.encode()), 0, 1), (bytearray(b' {"Departamento":"B"} '), 0, 2)], "value binary, partition long, offset long")
    assert [r["Departamento"] for r in decode_messages(df).orderBy("offset").collect()] == [None, "B"]


def test_csv_with_long_fields_and_a_missing_first_line(spark):
    header, row = ",".join(READING_COLUMNS), ",".join(["1"] * 12)
    lines = [("a", 1, header), ("a", 2, f'"{"x," * 100_000}",{row}'), ("b", 2, f"first\rpart,{row}"), ("b", 3, f"last,{row}")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    checks = {r["file_name"]: (r["data_lines"], r["short_lines"], r["long_lines"]) for r in csv_export.csv_file_checks(df).collect()}
    assert checks == {"a": (1, 0, 0), "b": (2, 0, 0)}
    read = sorted(r[0] for r in csv_export.read_csv_export(spark, df).collect())
    assert read[:2] == ["first\rpart", "last"] and len(read[2]) == 200_000


def test_streams_keep_rows_of_tables_in_many_files(spark, sf001, tmp_path):
    whole = spark.read.parquet(f"{sf001}/climate_messages.parquet")
    whole.repartition(12).write.parquet(str(tmp_path / "climate_messages.parquet"))
    for job in (streams.hourly_precipitation_stream, streams.hourly_sensor_stats_stream):
        one, many = ({tuple(r)[:3]: r["readings"] for r in job(spark, d).collect()} for d in (sf001, str(tmp_path)))
        assert one == many and one
    kept = {tuple(r)[:2] for r in streams.dedupe_redelivered_messages(spark, str(tmp_path)).collect()}
    assert kept == {tuple(r)[:2] for r in streams.dedupe_redelivered_messages(spark, sf001).collect()}


def test_a_restart_counts_what_was_on_time(spark, sf001):
    full = {tuple(r)[:3]: r["readings"] for r in streams.hourly_precipitation_stream(spark, sf001).collect()}
    again = {tuple(r)[:3]: r["readings"] for r in streams.hourly_precipitation_restart(spark, sf001).collect()}
    assert again.keys() <= full.keys() and all(n <= full[k] for k, n in again.items())
    assert sum(again.values()) > 0.95 * sum(full.values())


def test_csv_lines_of_blanks_are_rows_where_the_checks_count_them(spark):
    header = csv_export.EXPORT_HEADER
    texts = [header, "  ", "", "\t", "a,b", " \r", header, ' "x', " ,"]
    lines = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    rows = [tuple(r)[:2] for r in csv_export.read_csv_export(spark, lines).collect()]
    assert sorted(rows, key=str) == sorted([("  ", None), ("\t", None), ("a", "b"), (" ", None), (' "x', None), (" ", None)], key=str)
    assert csv_export.csv_file_checks(lines).first().data_lines == len(rows)
