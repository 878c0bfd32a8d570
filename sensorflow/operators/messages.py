"""Observation messages: encoding rows as JSON and decoding message payloads.

A message is one flat UTF-8 JSON object per observation. Encoding and decoding are
JVM-side expressions (``to_json``, ``from_json``); decoding uses a fixed schema, so unknown
keys are ignored, keys are case-sensitive, and a field of the wrong type is NULL while the
other fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import finite_or_null, is_usable_number, parse_coordinate, parse_number, parse_timestamp
from sensorflow.layout import DEFAULT_LAYOUT, READING_COLUMNS, WIRE_SCHEMA, Layout
from sensorflow.operators.cleaning import calendar_parts
from sensorflow.operators.joins import join_lookup, materialize

MALFORMED = "malformed"
NO_VALUE = "no_value"
BAD_TIME = "bad_time"

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def encode_rows(df: DataFrame, columns=None) -> Column:
    """A JSON object of the given columns (all by default); NULL cells are explicit nulls."""
    cols = list(columns) if columns is not None else df.columns
    return F.to_json(F.struct(*[F.col(c) for c in cols]), _JSON_OPTIONS)


def encode_messages(df: DataFrame) -> DataFrame:
    """Each row as one JSON object keyed by column name, in a ``json`` column."""
    return df.select(encode_rows(df).alias("json"))


def wire_messages(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Keyless messages for raw export rows: the value as a JSON number, the rest as text.

    The value is the export text parsed as ``parse_number`` does, or null when it is not a
    finite number; the time stays unparsed text.
    """
    value = finite_or_null(parse_number(F.col(layout.value)))
    fields = [value.alias(c) if c == layout.value else F.col(c) for c in raw.columns]
    return raw.select(
        F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("value")
    )


def report_messages(report: DataFrame) -> DataFrame:
    """Keyless messages for report rows; NaN and infinite doubles become null."""
    fields = [
        finite_or_null(F.col(f.name)).alias(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name)
        for f in report.schema.fields
    ]
    return report.select(
        F.lit(None).cast("binary").alias("key"), F.to_json(F.struct(*fields), _JSON_OPTIONS).alias("value")
    )


def payload_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def _one_object(kind: str, value: str = "value") -> Column:
    """The payload read as ``kind``, NULL unless it is one complete JSON object.

    Read as the only element of an array, since the parser ignores what follows an object.
    """
    wrapped = F.concat(F.lit("["), payload_text(value), F.lit("]"))
    found = F.array(F.from_json(wrapped, f"array<{kind}>", {"allowSingleQuotes": "false"}))
    # The function's argument stands for the parsed payload, which is otherwise parsed at each mention.
    only = F.transform(found, lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]
    return F.when(payload_text(value).rlike(r"^\s*\{[\s\S]*\}\s*\z"), only)


def json_object(value: str = "value") -> Column:
    """The payload as a map of its top-level keys, NULL unless it is one complete JSON object."""
    return _one_object("map<string,string>", value)


def decode_payload(value: str = "value") -> Column:
    """The payload parsed against the 13-field wire schema: a struct, NULL unless it is one complete JSON object."""
    return _one_object(WIRE_SCHEMA.simpleString(), value)


def decoded_value(decoded: Column, layout: Layout = DEFAULT_LAYOUT, value: str = "value") -> Column:
    """The measured value of a decoded payload.

    The parser takes more spellings of infinity than the exact ones; only such values, which
    are rare, are looked up again as text.
    """
    number = decoded[layout.value]
    text = F.from_json(payload_text(value), f"{layout.value} string")[layout.value]
    exact = F.when(F.trim(text, F.lit('"')).isin("Infinity", "-Infinity"), number)
    # A branch is only evaluated when it is taken, unlike the second half of an "or".
    return F.when(number.isin(float("inf"), float("-inf")), exact).otherwise(number)


def decode_messages(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """One row per message: the kept message columns and the 13 decoded fields.

    A payload that is not one complete JSON object gives NULL in every field.
    """
    staged = messages.select(*keep, "value", decode_payload().alias("_m"))
    value = DEFAULT_LAYOUT.value
    return staged.select(*keep, *((decoded_value(F.col("_m")) if c == value else F.col("_m")[c]).alias(c) for c in READING_COLUMNS))


def timed_observations(decoded: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Decoded messages with the time parsed; rows without a usable value or time dropped."""
    parsed = decoded.withColumn(layout.time, parse_timestamp(F.col(layout.time), layout.time_pattern))
    return parsed.filter(is_usable_number(F.col(layout.value)) & F.col(layout.time).isNotNull())


def typed_observations(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT, keep=("partition", "offset")) -> DataFrame:
    """Usable messages as typed observations, one row per message (no deduplication), with the columns ``keep``."""
    rows = timed_observations(decode_messages(messages, keep), layout)
    rows = rows.withColumns({c: parse_coordinate(F.col(c)) for c in (layout.latitude, layout.longitude)})
    rows = calendar_parts(rows, layout.time)
    return rows.select(*READING_COLUMNS, "year", "month", "day", "hour", *keep)


def event_hour_windows(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each timed message with its half-open, UTC-aligned one-hour window."""
    decoded = decode_messages(messages)
    time = parse_timestamp(F.col(layout.time), layout.time_pattern)
    timed = decoded.select("partition", "offset", time.alias("time")).filter(F.col("time").isNotNull())
    w = F.window("time", "1 hour")
    return timed.select("partition", "offset", "time", w.start.alias("window_start"), w.end.alias("window_end"))


def quarantine_reason(decoded: Column, layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Of messages with their decoded payload: 'malformed', else 'no_value', else 'bad_time', else NULL (usable)."""
    value = decoded_value(decoded, layout)
    time = parse_timestamp(decoded[layout.time], layout.time_pattern)
    return (
        F.when(decoded.isNull(), F.lit(MALFORMED))
        .when(value.isNull() | F.isnan(value), F.lit(NO_VALUE))
        .when(time.isNull(), F.lit(BAD_TIME))
    )


def message_quarantine(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Messages without a usable reading, with their payload text and the reason."""
    staged = messages.select("partition", "offset", "value", decode_payload().alias("_m"))
    return staged.select(
        "partition", "offset", payload_text().alias("value"), quarantine_reason(F.col("_m"), layout).alias("reason")
    ).filter(F.col("reason").isNotNull())


def message_schema_check(messages: DataFrame, expected=READING_COLUMNS) -> DataFrame:
    """Top-level keys found in the payloads, how many messages hold each, and if expected.

    Messages that are not one complete JSON object are counted under a NULL key. Expected
    keys that no message holds are listed with 0 messages.
    """
    keys = F.array_distinct(F.map_keys(json_object()))
    exploded = messages.select(F.explode_outer(keys).alias("key_name"), keys.isNull().alias("_bad"))
    # An object with no keys yields one NULL row from explode_outer; only malformed payloads count.
    found = exploded.filter(F.col("key_name").isNotNull() | F.col("_bad")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages")
    )
    spark = messages.sparkSession
    names = spark.createDataFrame([(n,) for n in expected], "key_name string")
    missing = names.join(found.filter(F.col("key_name").isNotNull()), "key_name", "left_anti").withColumn(
        "messages", F.lit(0).cast("bigint")
    )
    result = found.unionByName(missing)
    return result.withColumn("expected", F.coalesce(F.col("key_name").isin(list(expected)), F.lit(False)))


def arrival_delay_stats(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per UTC arrival date: messages, timed messages, and their arrival delay in seconds."""
    decoded = decode_messages(messages, keep=("timestamp",))
    time = parse_timestamp(F.col(layout.time), layout.time_pattern)
    delay = (F.unix_micros(F.col("timestamp")) - F.unix_micros(time)) / F.lit(1_000_000.0)
    rows = decoded.select(F.to_date("timestamp").alias("arrival_date"), delay.alias("delay"))
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("delay").alias("timed"),
        F.avg("delay").alias("mean_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("delayed_over_hour"),
    )


def offset_continuity(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, rows, distinct offsets and missing offsets.

    Distinct offsets are counted by a first aggregation on (topic, partition, offset), which
    spreads a hot partition over many tasks, then a per-partition aggregation.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    out = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_offsets"),
    )
    return out.withColumn(
        "missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")
    )


def precipitation_observations(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Usable precipitation messages: decoded, timed, value neither NULL nor NaN."""
    rows = timed_observations(decode_messages(messages, keep=keep), layout)
    return rows.filter(F.col(layout.sensor).contains(layout.precipitation_token))


def message_account(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row: all messages, those without a usable reading, of other sensors and of precipitation."""
    decoded = decode_messages(messages, keep=())
    value, time = F.col(layout.value), parse_timestamp(F.col(layout.time), layout.time_pattern)
    usable = is_usable_number(value) & time.isNotNull()
    rain = F.coalesce(F.col(layout.sensor).contains(layout.precipitation_token), F.lit(False))
    return decoded.select(usable.alias("usable"), rain.alias("rain")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("usable")).alias("unusable"),
        F.count_if(F.col("usable") & ~F.col("rain")).alias("other_sensor"), F.count_if(F.col("usable") & F.col("rain")).alias("precipitation"),
    )


def export_topic_reconciliation(clean: DataFrame, messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Hourly precipitation per department from the export beside that from the topic.

    Redelivered messages count once. Each source becomes one row per hour and department first;
    grouping both again matches them, NULL departments too, and keeps what only one source has.
    """
    rain = F.col(layout.sensor).contains(layout.precipitation_token)
    once = typed_observations(messages.dropDuplicates(["value"]), layout)
    both = None
    for name, rows in (("export", clean), ("topic", once)):
        hours = rows.where(rain).groupBy(F.date_trunc("hour", layout.time).alias("window_start"), layout.region).agg(
            F.count(F.lit(1)).alias(f"{name}_readings"), F.avg(layout.value).alias(f"{name}_mean")
        )
        both = hours if both is None else both.unionByName(hours, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("export_readings", "topic_readings")]
    return both.groupBy("window_start", layout.region).agg(*counts, F.max("export_mean").alias("export_mean"), F.max("topic_mean").alias("topic_mean"))


def hourly_means(rows: DataFrame, by: str, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Mean and count of the value per (UTC hour window, ``by``), windows flattened."""
    w = F.window(layout.time, "1 hour")
    agg = rows.groupBy(w.alias("window"), F.col(by)).agg(
        F.avg(layout.value).alias("mean"), F.count(layout.value).alias("readings")
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), by, "mean", "readings"
    )


def hourly_precipitation_backfill(messages: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Hourly precipitation mean per department over the whole history; nothing is late."""
    return hourly_means(precipitation_observations(messages, layout), layout.region, layout)


def late_messages(
    messages: DataFrame, layout: Layout = DEFAULT_LAYOUT, delay_seconds: int = 600
) -> DataFrame:
    """Precipitation messages that arrive after their hour window closed under the watermark.

    In arrival order (timestamp, partition, offset), a row's watermark is the latest event
    time among earlier kept rows minus the delay. Rows are range-partitioned by arrival order,
    so that even a backlog delivered within one minute is spread over tasks: each range has a
    maximum, a running maximum over the few ranges, and a running maximum inside it. The
    ranges are stored, since Spark may draw them differently when it computes them again.
    """
    rows = precipitation_observations(messages, layout).select(
        "partition", "offset", "timestamp", F.col(layout.time).alias("time")
    )
    ranges = rows.repartitionByRange("timestamp", "partition", "offset")
    rows = materialize(ranges.withColumn("_bucket", F.spark_partition_id()))
    per_bucket = rows.groupBy("_bucket").agg(F.max("time").alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bucket_max").over(before).alias("_prefix_max"))
    with_prefix = join_lookup(rows, prefix, ["_bucket"], how="left")
    inside = Window.partitionBy("_bucket").orderBy("timestamp", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    latest = F.greatest(F.col("_prefix_max"), F.max("time").over(inside))
    watermark = latest - F.make_dt_interval(secs=F.lit(delay_seconds))
    window_start = F.date_trunc("hour", "time")
    window_end = window_start + F.expr("INTERVAL 1 HOUR")
    out = with_prefix.select(
        "partition", "offset", "time", "timestamp", window_start.alias("window_start"), watermark.alias("watermark"),
        window_end.alias("_end"),
    )
    return out.filter(F.col("_end") <= F.col("watermark")).drop("_end")
