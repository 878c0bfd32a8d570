"""Streaming jobs over a folder of message files (or, with a transport, a Kafka topic).

Each job streams ``climate_messages`` from the folder, with a checkpoint, to completion
(``availableNow``), then returns the table the stream wrote, read back. All files that wait
are one trigger, since a table's files are in no order of arrival. Running a job again with the same checkpoint and
sink resumes where the previous run stopped.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators import messages as message_ops
from sensorflow.operators.stations import station_registry
from sensorflow.plans.batch import clean_table, write_table
from sensorflow.sources.tables import read_message_table, read_readings, table_path
from sensorflow.sources.topic import Transport, publish_messages, read_messages
from sensorflow.streaming import hourly, ingest
from sensorflow.workspace import new_run_dir, use_utc

L = DEFAULT_LAYOUT
_log = logging.getLogger(__name__)

HOURLY_PRECIPITATION_SCHEMA = (
    "window_start timestamp, window_end timestamp, Departamento string, mean double, readings bigint"
)
HOURLY_SENSOR_SCHEMA = (
    "window_start timestamp, window_end timestamp, DescripcionSensor string, mean double, readings bigint"
)


@dataclass(frozen=True)
class StreamPaths:
    """Sink and checkpoint of one streaming job; reuse them to resume the job."""

    sink: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        base = new_run_dir(spark, name)
        return StreamPaths(sink=f"{base}/sink", checkpoint=f"{base}/checkpoint")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def message_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None, transport: Transport | None = None) -> DataFrame:
    """The ``climate_messages`` table of ``folder`` as a stream.

    The table is either a folder of message files or a single file, read from its folder by
    name. Set ``files_per_trigger`` only for files whose modification order is their order of
    arrival. With a ``transport``, such as a Kafka topic, that is read instead.
    """
    use_utc(spark)
    if transport:
        return read_messages(spark, transport, files_per_trigger=files_per_trigger)
    path = table_path(folder, "climate_messages")
    if _is_directory(spark, path):
        transport = Transport.files(path)
    else:
        transport = Transport.files(folder.rstrip("/"), pathGlobFilter="climate_messages.parquet")
    return read_messages(spark, transport, files_per_trigger=files_per_trigger)


def run_hourly_precipitation(
    spark: SparkSession, folder: str, paths: StreamPaths, transport: Transport | None = None
) -> hourly.StreamRun:
    """Consume the available messages into the hourly precipitation state and sink."""
    agg = hourly.hourly_stream(message_stream(spark, folder, transport=transport), L.region, L, precipitation_only=True)
    return hourly.run_update_stream(agg, paths.sink, paths.checkpoint)


def hourly_precipitation_result(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current mean and count of every (hour window, department) group."""
    return hourly.latest_state(spark, paths.sink, ["window_start", "window_end", L.region], HOURLY_PRECIPITATION_SCHEMA).select(
        "window_start", "window_end", L.region, "mean", "readings"
    )


def hourly_precipitation_stream(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "hourly-precipitation")
    run = run_hourly_precipitation(spark, folder, paths)
    _log.warning("hourly precipitation: %d of %d rows dropped as late", run.rows_dropped_by_watermark, run.input_rows)
    return hourly_precipitation_result(spark, paths)


def hourly_precipitation_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly precipitation of messages that come in two deliveries, with a stop between.

    The earlier half by time of arrival is consumed first; when the rest has been delivered, the
    job starts again from its checkpoint with its windows and watermark.
    """
    use_utc(spark)
    messages = read_message_table(spark, folder)
    half = messages.agg(F.percentile_approx("timestamp", 0.5)).first()[0]
    base, paths = new_run_dir(spark, "deliveries"), StreamPaths.fresh(spark, "hourly-precipitation-restart")
    early = F.coalesce(F.col("timestamp") < F.lit(half), F.lit(True))
    for delivery in (messages.filter(early), messages.filter(~early)):
        delivery.write.mode("append").parquet(table_path(base, "climate_messages"))
        run_hourly_precipitation(spark, base, paths)
    return hourly_precipitation_result(spark, paths)


def hourly_sensor_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "hourly-sensor-stats")
    agg = hourly.hourly_stream(message_stream(spark, folder), L.sensor, L, precipitation_only=False)
    hourly.run_update_stream(agg, paths.sink, paths.checkpoint)
    return hourly.latest_state(spark, paths.sink, ["window_start", "window_end", L.sensor], HOURLY_SENSOR_SCHEMA).select(
        "window_start", "window_end", L.sensor, "mean", "readings"
    )


def stream_clean_to_table(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream-clean")
    ingest.stream_clean_to_table(message_stream(spark, folder), paths.sink, paths.checkpoint, L)
    return spark.read.parquet(paths.sink)


def raw_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "message-archive")
    ingest.archive_messages(message_stream(spark, folder), paths.sink, paths.checkpoint)
    return spark.read.parquet(paths.sink).select("topic", "partition", "offset", "timestamp", "value", "arrival_date")


def dedupe_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "deduped-messages")
    ingest.dedupe_redelivered(message_stream(spark, folder), paths.sink, paths.checkpoint)
    return ingest.first_deliveries(spark, paths.sink)


def export_to_hourly_precipitation(spark: SparkSession, folder: str, transport: Transport | None = None, paths: StreamPaths | None = None) -> DataFrame:
    """Publish the export to a topic, stream the topic and return the hourly means per department.

    The export is history, so no reading is late. The topic is a folder, or what ``transport``
    names, such as a Kafka topic; with the ``paths`` of an earlier run the stream goes on from there.
    """
    use_utc(spark)
    transport = transport or Transport.files(new_run_dir(spark, "observations-topic"))
    paths = paths or StreamPaths.fresh(spark, "export-hourly")
    publish_messages(message_ops.wire_messages(read_readings(spark, folder), L), transport)
    hourly.run_update_stream(hourly.hourly_stream(read_messages(spark, transport), L.region, L, delay=None), paths.sink, paths.checkpoint)
    return hourly_precipitation_result(spark, paths)


def current_conditions(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """The latest reading of every station sensor, kept in a table that the message stream updates."""
    paths = paths or StreamPaths.fresh(spark, "current-conditions")
    ingest.keep_board(message_stream(spark, folder), paths.sink, paths.checkpoint, L)
    board = ingest.read_board(spark, paths.sink)
    if board is None:
        board = spark.createDataFrame([], BOARD_SCHEMA)
    return board.withColumnRenamed("timestamp", "arrived").drop("topic", "partition", "offset")


BOARD_SCHEMA = (
    "CodigoEstacion string, CodigoSensor string, FechaObservacion timestamp, ValorObservado double, DescripcionSensor string, "
    "UnidadMedida string, Departamento string, Municipio string, timestamp timestamp, topic string, partition bigint, offset bigint"
)


def enrich_messages(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Streamed observations with the missing names, places and positions of their stations filled in."""
    paths = paths or StreamPaths.fresh(spark, "enriched-messages")
    registry = write_table(station_registry(clean_table(spark, folder), L), new_run_dir(spark, "station-registry"))
    ingest.enrich_to_table(message_stream(spark, folder), registry, paths.sink, paths.checkpoint, L)
    return spark.read.parquet(paths.sink)


RAIN_ALERT_SCHEMA = "CodigoEstacion string, window_start timestamp, window_end timestamp, total double, readings bigint"


def heavy_rain_alerts(spark: SparkSession, folder: str, paths: StreamPaths | None = None) -> DataFrame:
    """Stations that collected 50 mm of rain or more within 24 hours, as the message stream reports them."""
    paths = paths or StreamPaths.fresh(spark, "heavy-rain")
    hourly.run_update_stream(hourly.rain_totals(message_stream(spark, folder), layout=L), paths.sink, paths.checkpoint)
    return hourly.latest_state(spark, paths.sink, [L.station, "window_start", "window_end"], RAIN_ALERT_SCHEMA)


def hourly_stream_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly precipitation stream and account for every message it read.

    Spark's own count of late rows is taken after rows of a group are combined. Here the kept
    messages are counted one by one in the topic; those that no hourly mean counts were dropped.
    """
    paths = StreamPaths.fresh(spark, "hourly-audit")
    run_hourly_precipitation(spark, folder, paths)
    counted = hourly_precipitation_result(spark, paths).agg(F.coalesce(F.sum("readings"), F.lit(0)).alias("counted"))
    return message_ops.message_account(read_message_table(spark, folder), L).crossJoin(counted).select(
        "messages", "unusable", "other_sensor", "counted", (F.col("precipitation") - F.col("counted")).alias("dropped_late")
    )
