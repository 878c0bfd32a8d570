"""Physical plans stay JVM-side and scale-safe; written jobs keep their exactly-once laws."""

from __future__ import annotations

import json
import os
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators import outliers, reports
from sensorflow.operators.messages import late_messages, precipitation_observations
from sensorflow.plans import batch, exports, publish, streams, weather_run
from sensorflow.sources.tables import read_message_table, read_readings
from sensorflow.sources.topic import Transport, read_messages
from sensorflow.streaming import ingest
from tests.compare import same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_evaluation(spark, sf0001):
    for name in ("daily_sensor_stats", "outlier_rates", "sensor_label_variants", "rejection_reasons"):
        plan = _plan(getattr(batch, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_threshold_join_is_broadcast(spark, sf0001):
    clean = batch.clean_table(spark, sf0001)
    flagged = outliers.outlier_flags(clean, DEFAULT_LAYOUT)
    flagged.collect()
    assert "BroadcastHashJoin" in _plan(flagged)


def test_top_lists_use_top_k(spark, sf0001):
    clean = batch.clean_table(spark, sf0001)
    for df in (reports.top_sensors(clean), reports.sensor_unit_distribution(clean), reports.preview(clean)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(batch.precipitation_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(DescripcionSensor), StringContains(DescripcionSensor,PRECIPITACI)]" in plan


def test_report_run_equals_standalone_reports(spark, sf0001):
    summary = weather_run.weather_report_run(spark, sf0001).collect()
    assert [tuple(r) for r in summary] == [tuple(r) for r in batch.cleaning_summary(spark, sf0001).collect()]


def test_written_reports_equal_the_single_jobs(spark, sf0001, tmp_path):
    raw, output = read_readings(spark, sf0001), str(tmp_path / "reports")
    paths = weather_run.run_reports(spark, raw, output)
    assert paths.keys() == {*weather_run.REPORT_NAMES, "clean"}
    for name in weather_run.REPORT_NAMES:
        written, single = spark.read.parquet(paths[name]), getattr(batch, name)(spark, sf0001)
        assert written.columns == single.columns
        same, difference = same_rows(written.collect(), single.collect())
        assert same and written.count(), f"{name}: {difference}"
    with pytest.raises(Exception, match="(?i)already exists"):
        weather_run.run_reports(spark, raw, output)


def test_merge_adds_nothing_twice(spark, sf0001):
    merged = exports.incremental_clean_merge(spark, sf0001)
    assert merged.count() == merged.distinct().count()
    both = batch.clean_table(spark, sf0001).unionByName(exports.clean_csv_export(spark, sf0001)).distinct()
    assert merged.exceptAll(both).count() == 0 and both.exceptAll(merged).count() == 0


def test_second_merge_adds_nothing_and_reads_only_the_batch_months(spark, sf0001, tmp_path):
    table = str(tmp_path / "clean")
    clean = batch.clean_table(spark, sf0001)
    exports.write_clean_table(clean.filter("month <> 1"), table)
    january = clean.filter("month = 1")
    assert exports.merge_clean_rows(spark, table, january) == january.count() > 0
    assert exports.merge_clean_rows(spark, table, january) == 0
    pruned = exports.same_months(exports.read_clean_table(spark, table, clean.columns), january)
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ \* 12", _plan(pruned))


def test_outlier_jobs_clean_the_export_once(spark, sf0001):
    for job in (batch.outlier_rates, batch.outlier_rows, batch.exact_percentile_thresholds):
        assert "readings.parquet" not in _plan(job(spark, sf0001))


def test_published_messages_decode_to_rows(spark, sf0001):
    published = publish.publish_observations(spark, sf0001)
    raw = batch._raw(spark, sf0001)
    assert published.count() == raw.count()
    sample = [json.loads(r.value) for r in published.limit(50).collect()]
    assert all(set(m) == set(raw.columns) for m in sample)
    assert all(m["ValorObservado"] is None or isinstance(m["ValorObservado"], (int, float)) for m in sample)


def test_dedupe_keeps_first_delivery(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "climate_messages.parquet")).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault(r["value"], (r["partition"], r["offset"]))
    got = {(r.partition, r.offset) for r in streams.dedupe_redelivered_messages(spark, sf001).collect()}
    assert got == set(first.values())


def test_first_delivery_wins_whatever_file_brings_it(spark, sf0001, tmp_path):
    messages = read_message_table(spark, sf0001)
    feed = str(tmp_path / "feed")
    messages.repartition(12, F.xxhash64("offset")).write.parquet(feed)
    stream = read_messages(spark, Transport.files(feed), files_per_trigger=5)
    ingest.dedupe_redelivered(stream, str(tmp_path / "kept"), str(tmp_path / "checkpoint"))
    got = ingest.first_deliveries(spark, str(tmp_path / "kept"))
    first = messages.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("m"))
    want = first.select("m.partition", "m.offset", "m.timestamp", "value")
    assert sorted(map(tuple, got.select("partition", "offset").collect())) == sorted(map(tuple, want.select("partition", "offset").collect()))


def test_late_messages_of_one_busy_minute(spark, sf0001):
    """A backlog that arrives within one minute is spread over tasks and gives the same rows as one pass."""
    messages = read_message_table(spark, sf0001).withColumn("timestamp", F.lit("2025-03-01 10:00:00").cast("timestamp"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.partition, r.offset) for r in late_messages(messages).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = precipitation_observations(messages).select("partition", "offset", F.col("FechaObservacion").alias("time")).collect()
    want, latest = set(), None
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        end = r.time.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
        if latest and end <= latest - timedelta(minutes=10):
            want.add((r.partition, r.offset))
        latest = max(latest or r.time, r.time)
    assert got == want and got


def test_archive_holds_each_message_once(spark, sf001):
    archived = streams.raw_message_archive(spark, sf001)
    total = pq.read_metadata(os.path.join(sf001, "climate_messages.parquet")).num_rows
    assert archived.count() == total
    assert archived.select("topic", "partition", "offset").distinct().count() == total
    assert archived.filter(F.col("arrival_date") != F.to_date("timestamp")).count() == 0
