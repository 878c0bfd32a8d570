"""Message topics: reading observation messages and publishing them.

A ``Transport`` names where messages live: a Kafka topic, or a folder. Both expose the
columns a Kafka source delivers (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``). A folder holds Parquet files of such messages; what is
published to it can be streamed from it like a Kafka topic. Kafka needs the ``spark-sql-kafka-0-10`` package on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import MESSAGE_SCHEMA
from sensorflow.workspace import exists


@dataclass(frozen=True)
class Transport:
    """Where messages are read from or written to."""

    kind: str  # "kafka" or "files"
    topic: str | None = None
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, **options) -> "Transport":
        return Transport("kafka", topic=topic, bootstrap_servers=bootstrap_servers, options=options)

    @staticmethod
    def files(path: str, **options) -> "Transport":
        return Transport("files", path=path, options=options)


def read_messages(
    spark: SparkSession,
    transport: Transport,
    streaming: bool = True,
    starting_offsets: str = "earliest",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages from a topic, as a stream or, with ``streaming=False``, as a batch.

    Kafka streams start at ``starting_offsets``; file streams take files in modification
    order, ``files_per_trigger`` at a time.
    """
    if transport.kind == "kafka":
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", transport.bootstrap_servers)
            .option("subscribe", transport.topic)
            .option("startingOffsets", starting_offsets)
        )
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.load()
    if transport.kind == "files":
        if not streaming:
            return spark.read.schema(MESSAGE_SCHEMA).options(**transport.options).parquet(transport.path)
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return reader.parquet(transport.path)
    raise ValueError(f"unknown transport kind: {transport.kind}")


def publish_messages(messages: DataFrame, transport: Transport) -> None:
    """Write keyless messages (``key``, ``value``) and return once all are flushed.

    The write is one distributed Spark job; it raises when any write fails. Kafka retries
    may deliver a message twice. In a folder, each writing task is a topic partition, whose
    offsets go on after those that the folder holds.
    """
    if transport.kind == "kafka":
        writer = (
            messages.select("key", F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", transport.bootstrap_servers)
            .option("topic", transport.topic)
        )
        for k, v in transport.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if transport.kind == "files":
        spark, last = messages.sparkSession, None
        if exists(spark, transport.path):
            last = spark.read.schema(MESSAGE_SCHEMA).parquet(transport.path).agg(F.max("offset")).first()[0]
        place = F.monotonically_increasing_id()
        messages.select(
            F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            F.lit(transport.topic or "observations").alias("topic"), F.shiftright(place, 33).alias("partition"),
            (place.bitwiseAND(F.lit((1 << 33) - 1)) + (0 if last is None else last + 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.mode("append").parquet(transport.path)
        return
    raise ValueError(f"unknown transport kind: {transport.kind}")


def read_published(spark: SparkSession, transport: Transport) -> DataFrame:
    """Messages published to a folder, as (key, value) with the value as text."""
    return read_messages(spark, transport, streaming=False).select("key", F.col("value").cast("string").alias("value"))
