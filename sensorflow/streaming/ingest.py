"""Streaming ingestion: typed observations, the raw archive and redelivery removal.

All three run with a checkpoint, so each message is written once across stops and
restarts: the Parquet file sink commits each micro-batch atomically, and the deduplicating
sink overwrites a micro-batch's own folder if that batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.joins import BROADCAST_ROW_LIMIT
from sensorflow.operators.messages import typed_observations
from sensorflow.operators.stations import MISSING, full_station_code
from sensorflow.streaming.hourly import latest_state, run_update_stream
from sensorflow.workspace import list_folder, remove_folder


def _run(writer, every: str | None):
    if every:
        query = writer.trigger(processingTime=every).start()
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    return query


def stream_clean_to_table(
    messages: DataFrame, table: str, checkpoint: str, layout: Layout = DEFAULT_LAYOUT, every: str | None = None
) -> None:
    """Append one typed row per usable message to the Parquet table at ``table``."""
    rows = typed_observations(messages, layout)
    _run(rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table), every)


def archive_messages(messages: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> None:
    """Archive every raw message unchanged, partitioned by UTC arrival date."""
    rows = messages.select(
        "topic", "partition", "offset", "timestamp", "value", F.to_date("timestamp").alias("arrival_date")
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_date")
        .option("checkpointLocation", checkpoint)
        .option("path", folder)
    )
    _run(writer, every)


def dedupe_redelivered(messages: DataFrame, table: str, checkpoint: str, every: str | None = None) -> None:
    """Keep the first delivery of each distinct payload, in order of timestamp, partition and offset.

    Spark's state store holds the first delivery seen so far of every payload, so the order in
    which files or triggers bring the copies does not matter and no trigger reads the table.
    Each trigger writes the payloads it met; read the result with :func:`first_deliveries`.
    The state grows with the number of distinct payloads: for long histories, set Spark's
    RocksDB state store, which keeps it on disk.
    """
    first = messages.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"))
    run_update_stream(first, table, checkpoint, every)


def first_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The messages that :func:`dedupe_redelivered` keeps: one row for each distinct payload."""
    found = latest_state(spark, table, ["value"], "value binary, first struct<timestamp: timestamp, partition: bigint, offset: bigint>")
    return found.select("first.partition", "first.offset", "first.timestamp", "value")


def enriched_observations(messages: DataFrame, registry: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Usable messages whose missing name, places and position come from the station register.

    Position columns are filled together, and only where the register has a position. Messages
    of unknown stations stay as they are. The register is a stored table, joined with every
    trigger; it is broadcast if it is small.
    """
    rows = typed_observations(messages, layout, keep=("topic", "partition", "offset"))
    columns, texts = rows.columns, [layout.station_name, layout.region, layout.municipality, layout.zone, layout.entity]
    known = registry.select(*(F.col(c).alias(f"known_{c}") for c in [layout.station, *texts, layout.latitude, layout.longitude]))
    if registry.count() <= BROADCAST_ROW_LIMIT:
        known = F.broadcast(known)
    rows = rows.withColumn(layout.station, full_station_code(F.col(layout.station)))
    joined = rows.join(known, F.col(layout.station) == F.col(f"known_{layout.station}"), "left")
    lat, lon = F.col(layout.latitude), F.col(layout.longitude)
    placed = (lat.isNull() | lon.isNull()) & F.col(f"known_{layout.latitude}").isNotNull()
    filled = {c: F.coalesce(F.col(c), F.col(f"known_{c}")) for c in texts}
    filled |= {c: F.when(placed, F.col(f"known_{c}")).otherwise(F.col(c)) for c in (layout.latitude, layout.longitude)}
    return joined.select(*(filled[c].alias(c) if c in filled else c for c in columns))


def enrich_to_table(messages: DataFrame, registry: DataFrame, table: str, checkpoint: str, layout: Layout = DEFAULT_LAYOUT, every: str | None = None) -> None:
    """Append one completed row per usable message to the Parquet table at ``table``."""
    rows = enriched_observations(messages, registry, layout)
    _run(rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table), every)


_ARRIVAL = ("timestamp", "topic", "partition", "offset")


def newest_readings(rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per station and sensor the whole row with the latest time, of equal times the last to arrive."""
    keys = [layout.station, layout.sensor_code]
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(layout.time, *_ARRIVAL)).alias("newest"))
    return newest.select(*keys, *(F.col(f"newest.{c}").alias(c) for c in values)).select(*rows.columns)


def read_board(spark: SparkSession, board: str) -> DataFrame | None:
    """The board's latest complete version, or None before the first."""
    versions = _versions(spark, board)
    return spark.read.parquet(f"{board}/{_VERSION}{versions[-1]:09d}") if versions else None


_VERSION = "version-"


def _versions(spark: SparkSession, board: str) -> list[int]:
    names = [n for n in list_folder(spark, board) if n.startswith(_VERSION)]
    return sorted(int(n.removeprefix(_VERSION)) for n in names if "_SUCCESS" in list_folder(spark, f"{board}/{n}"))


def keep_board(messages: DataFrame, board: str, checkpoint: str, layout: Layout = DEFAULT_LAYOUT, every: str | None = None) -> None:
    """Keep a table of the latest reading of every station sensor, brought up to date by each trigger.

    Every trigger merges its newest readings with the version before into a version of its own,
    and a repeated trigger writes the same one again, so nothing depends on triggers or stops.
    A late message never replaces a newer observation. The table has a row per sensor, however
    many messages arrive. Of the versions that a run wrote itself, it keeps the last two.
    """
    rows = typed_observations(messages, layout, keep=_ARRIVAL).where(F.col(layout.value) != MISSING)
    rows = rows.withColumn(layout.station, full_station_code(F.col(layout.station)))
    rows = rows.select(layout.station, layout.sensor_code, layout.time, layout.value, layout.sensor, layout.unit, layout.region, layout.municipality, *_ARRIVAL)
    written: list[str] = []

    def merge(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        before = [v for v in _versions(spark, board) if v < epoch]
        newest = newest_readings(batch, layout)
        if before:
            newest = newest_readings(newest.unionByName(spark.read.parquet(f"{board}/{_VERSION}{before[-1]:09d}")), layout)
        path = f"{board}/{_VERSION}{epoch:09d}"
        newest.write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > 2:
            remove_folder(spark, written.pop(0))

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), every)
