"""Hourly event-time aggregates over the message stream.

The stream is decoded and parsed exactly as in batch, filtered, watermarked on the
observation time (10 minutes by default) and grouped by a one-hour tumbling window and a
key. Spark keeps the per-window state in its state store, drops rows whose window closed
under the watermark, and evicts closed windows.

Each trigger emits the groups it changed (update mode). The sink is a folder with one
sub-folder per micro-batch, overwritten if that batch is replayed after a failure, so the
output is exactly-once; a group's current value is its row in the latest batch. With a
checkpoint, a stopped job restarts at the next unprocessed offset with its window state and
watermark intact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.values import finite_or_null
from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.messages import decode_messages, hourly_means, timed_observations, typed_observations
from sensorflow.operators.stations import full_station_code
from sensorflow.workspace import exists

BATCH_COLUMN = "batch_id"


def watermark(df: DataFrame, time: str, delay: str = "10 minutes") -> DataFrame:
    """One global event-time watermark: latest event time seen minus ``delay``."""
    return df.withWatermark(time, delay)


def hourly_stream(
    messages: DataFrame,
    by: str,
    layout: Layout = DEFAULT_LAYOUT,
    precipitation_only: bool = True,
    delay: str | None = "10 minutes",
) -> DataFrame:
    """Mean and count per (hour window, ``by``) over a message stream (or batch).

    The sensor filter comes before the watermark, so other sensors never advance it. Without a
    ``delay`` no row is late and windows never close, which suits a bounded history.
    """
    rows = timed_observations(decode_messages(messages, keep=()), layout)
    if precipitation_only:
        rows = rows.filter(F.col(layout.sensor).contains(layout.precipitation_token))
    return hourly_means(watermark(rows, layout.time, delay) if delay else rows, by, layout)


def rain_totals(messages: DataFrame, least: float = 50.0, delay: str = "48 hours", layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Stations that collect ``least`` mm of rain or more within 24 hours, windows starting every hour.

    Redelivered payloads count once; their digests are kept only as long as their time can still
    arrive. Rain never lowers a total, so in update mode an alert comes with the trigger in which
    the total gets there, and again when more rain falls.
    """
    digest = F.unhex(F.sha2("value", 256))
    rows = typed_observations(messages.withColumn("digest", digest), layout, keep=("digest",))
    value = F.col(layout.value)
    rain = rows.where(F.col(layout.station).isNotNull() & F.col(layout.sensor).contains(layout.precipitation_token) & (finite_or_null(value) >= 0))
    rain = rain.select(full_station_code(F.col(layout.station)).alias(layout.station), layout.time, layout.value, "digest")
    # Spark also drops what lies exactly on the watermark, hence the extra second.
    once = watermark(rain, layout.time, f"{delay} 1 second").dropDuplicates(["digest", layout.time])
    totals = once.groupBy(F.window(layout.time, "24 hours", "1 hour"), layout.station).agg(F.round(F.sum(layout.value), 2).alias("total"), F.count(layout.value).alias("readings"))
    return totals.where(F.col("total") >= least).select(layout.station, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "total", "readings")


@dataclass
class StreamRun:
    """What one run of a streaming job did.

    Spark counts the dropped rows after it has combined a task's rows of the same group.
    """

    batches: int
    input_rows: int
    rows_dropped_by_watermark: int


class _Tally:
    """Sums over all triggers of a query, of which Spark keeps only the latest."""

    def __init__(self):
        self.query, self.last, self.run = None, None, StreamRun(0, 0, 0)

    def update(self) -> StreamRun:
        for p in self.query.recentProgress if self.query else []:
            if self.last is None or (p["batchId"], p["timestamp"]) > self.last:
                self.last = (p["batchId"], p["timestamp"])
                self.run.batches += 1
                self.run.input_rows += int(p.get("numInputRows", 0) or 0)
                self.run.rows_dropped_by_watermark += sum(int(s.get("numRowsDroppedByWatermark", 0) or 0) for s in p.get("stateOperators") or [])
        return self.run


def _epoch_writer(sink: str, tally: _Tally):
    def write(batch: DataFrame, epoch_id: int) -> None:
        tally.update()
        batch.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={epoch_id}")

    return write


def run_update_stream(
    aggregate: DataFrame,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    query_name: str | None = None,
) -> StreamRun:
    """Run a streaming aggregate in update mode into ``sink`` until the input is consumed.

    With ``every`` (e.g. ``"10 seconds"``) the query instead runs on a processing-time
    trigger until stopped; this call then returns the started query's summary after it
    has processed all available input.
    """
    tally = _Tally()
    writer = (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(_epoch_writer(sink, tally))
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if every:
        query = writer.trigger(processingTime=every).start()
        tally.query = query
        query.processAllAvailable()
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        tally.query = query
        query.awaitTermination()
    return tally.update()


def latest_state(spark: SparkSession, sink: str, keys: list[str], schema: str) -> DataFrame:
    """Each group's current value: its row from the latest micro-batch that emitted it."""
    if not exists(spark, sink):
        return spark.createDataFrame([], schema)
    emitted = spark.read.parquet(sink)
    values = [c for c in emitted.columns if c not in keys and c != BATCH_COLUMN]
    latest = emitted.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
