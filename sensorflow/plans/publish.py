"""Publishing jobs: export rows and reports as keyless JSON messages on a topic.

Each job builds the messages as one projection, writes them with one distributed job
(Kafka, or JSON lines in a folder), and returns once the write has completed; a failed
write fails the job. The returned DataFrame is what was published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators.cleaning import clean_observations
from sensorflow.operators.messages import report_messages, wire_messages
from sensorflow.operators.reports import daily_stats
from sensorflow.plans.exports import export_rows
from sensorflow.sources.tables import read_readings
from sensorflow.sources.topic import Transport, publish_messages, read_published
from sensorflow.workspace import new_run_dir, use_utc

L = DEFAULT_LAYOUT


def _publish(spark: SparkSession, messages: DataFrame, transport: Transport | None, name: str) -> DataFrame:
    transport = transport or Transport.files(new_run_dir(spark, name))
    publish_messages(messages, transport)
    if transport.kind == "files":
        return read_published(spark, transport)
    return messages


def publish_observations(spark: SparkSession, folder: str, transport: Transport | None = None) -> DataFrame:
    """Every raw export row, invalid and repeated ones included, as one message."""
    use_utc(spark)
    return _publish(spark, wire_messages(read_readings(spark, folder), L), transport, "published-observations")


def publish_csv_export(spark: SparkSession, folder: str, transport: Transport | None = None) -> DataFrame:
    """Every data row of the CSV export files as one message."""
    return _publish(spark, wire_messages(export_rows(spark, folder), L), transport, "published-csv-export")


def publish_report_messages(spark: SparkSession, folder: str, transport: Transport | None = None) -> DataFrame:
    """The daily sensor statistics report, one message per row."""
    use_utc(spark)
    report = daily_stats(clean_observations(read_readings(spark, folder), L), L)
    return _publish(spark, report_messages(report), transport, "published-daily-stats")
