"""Batch jobs over the message topic table (``climate_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators import messages as ops
from sensorflow.plans.batch import clean_table
from sensorflow.sources.tables import read_message_table
from sensorflow.workspace import new_run_dir, use_utc

L = DEFAULT_LAYOUT


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_message_table(spark, folder)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.decode_messages(_messages(spark, folder))


def event_hour_windows(spark: SparkSession, folder: str) -> DataFrame:
    return ops.event_hour_windows(_messages(spark, folder), L)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.late_messages(_messages(spark, folder), L)


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unusable messages, with their reason, to a quarantine folder and return them."""
    path = new_run_dir(spark, "message-quarantine")
    ops.message_quarantine(_messages(spark, folder), L).write.parquet(path)
    return spark.read.parquet(path)


def message_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    return ops.message_schema_check(_messages(spark, folder))


def arrival_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ops.arrival_delay_stats(_messages(spark, folder), L)


def offset_continuity(spark: SparkSession, folder: str) -> DataFrame:
    return ops.offset_continuity(_messages(spark, folder))


def hourly_precipitation_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hourly_precipitation_backfill(_messages(spark, folder), L)


def export_topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and departments for which the export and the topic hold different precipitation."""
    return ops.export_topic_reconciliation(clean_table(spark, folder), _messages(spark, folder), L)
