"""Data-quality checks over raw exports and the clean table.

They explain what the cleaning removed and why (rejection reasons, quarantined rows,
per-station summaries) and find inconsistencies the cleaning keeps (conflicting values,
drifting station attributes, unusable coordinates, sensor spelling variants).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.labels import sensor_label
from sensorflow.functions.values import parse_coordinate, parse_number, parse_timestamp, percentage
from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.cleaning import cast_coordinates, parse_readings

NO_VALUE = "no_value"
BAD_TIME = "bad_time"
REPEAT = "repeat"
KEPT = "kept"


def rejection_reason(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """On raw text rows: 'no_value', else 'bad_time', else NULL for a valid row."""
    value = parse_number(F.col(layout.value))
    time = parse_timestamp(F.col(layout.time), layout.time_pattern)
    return F.when(value.isNull() | F.isnan(value), F.lit(NO_VALUE)).when(time.isNull(), F.lit(BAD_TIME))


def rejected_rows(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw rows the cleaning drops as invalid, unchanged, with their reason."""
    return raw.withColumn("reason", rejection_reason(layout)).filter(F.col("reason").isNotNull())


def rejection_reasons(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Raw rows counted by reason: 'no_value', 'bad_time', 'repeat' or 'kept'.

    Valid rows equal in every column after parsing form sets; one row of each set is
    'kept' (these are the clean table's rows) and the others are 'repeat'. The repeat sets
    are found by one aggregation over all parsed columns, pre-aggregated in each task.
    """
    reasoned = raw.withColumn("reason", rejection_reason(layout))
    invalid = reasoned.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    valid = cast_coordinates(parse_readings(reasoned.filter(F.col("reason").isNull()).drop("reason"), layout), layout)
    sets = valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = sets.agg(
        F.count(F.lit(1)).alias(KEPT), F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(REPEAT)
    ).select(F.expr(f"stack(2, '{KEPT}', {KEPT}, '{REPEAT}', {REPEAT}) as (reason, rows)"))
    counts = invalid.unionByName(repeats).filter(F.col("rows") > 0)
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("pct", percentage(F.col("rows"), total))


def station_quality(raw: DataFrame, clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per station: raw rows, rows without value, rows with a bad time, clean rows, % removed.

    Raw and clean counts are each aggregated per station first; only the two per-station
    results are joined (NULL-safe, NULL station a group).
    """
    st = layout.station
    reason = rejection_reason(layout)
    raw_counts = raw.select(st, reason.alias("reason")).groupBy(st).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("reason") == NO_VALUE, 1)).alias("no_value"),
        F.count(F.when(F.col("reason") == BAD_TIME, 1)).alias("bad_time"),
    )
    clean_counts = clean.groupBy(st).agg(F.count(F.lit(1)).alias("clean_rows")).withColumnRenamed(st, "_st")
    joined = raw_counts.join(clean_counts, raw_counts[st].eqNullSafe(clean_counts["_st"]), "left")
    clean_rows = F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        st,
        "raw_rows",
        "no_value",
        "bad_time",
        clean_rows.alias("clean_rows"),
        percentage(F.col("raw_rows") - clean_rows, F.col("raw_rows")).alias("removed_pct"),
    )


def conflicting_readings(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Station sensors with two or more different values for the same time."""
    keys = [layout.station, layout.sensor_code, layout.time]
    per_value = clean.groupBy(*keys, layout.value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("distinct_values"),
            F.min(layout.value).alias("min_value"),
            F.max(layout.value).alias("max_value"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def station_attribute_drift(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Stations whose name, department, municipality or coordinate texts vary across rows."""
    st = layout.station
    counts = raw.filter(F.col(st).isNotNull()).groupBy(st).agg(
        F.countDistinct(layout.station_name).alias("names"),
        F.countDistinct(layout.region).alias("departments"),
        F.countDistinct(layout.municipality).alias("municipalities"),
        F.countDistinct(layout.latitude, layout.longitude).alias("coordinate_pairs"),
    )
    measures = ["names", "departments", "municipalities", "coordinate_pairs"]
    drifting = F.greatest(*[F.col(m) for m in measures]) > 1
    return counts.filter(drifting)


def coordinate_issue(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """True when a coordinate text is present but not a number, or out of range."""
    lat_text, lon_text = F.col(layout.latitude), F.col(layout.longitude)
    lat, lon = parse_coordinate(lat_text), parse_coordinate(lon_text)
    bad_lat = lat_text.isNotNull() & (lat.isNull() | (F.abs(lat) > 90))
    bad_lon = lon_text.isNotNull() & (lon.isNull() | (F.abs(lon) > 180))
    return F.coalesce(bad_lat, F.lit(False)) | F.coalesce(bad_lon, F.lit(False))


def coordinate_issues(raw: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows with unusable coordinates counted per (station, latitude text, longitude text)."""
    return (
        raw.filter(coordinate_issue(layout))
        .groupBy(layout.station, layout.latitude, layout.longitude)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def sensor_label_variants(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Spellings of sensor types that share a normalised label, with their row counts.

    The window that counts spellings per label runs over the aggregated (label, spelling)
    rows, not over readings.
    """
    s = layout.sensor
    pairs = clean.groupBy(s).agg(F.count(F.lit(1)).alias("readings")).withColumn("label", sensor_label(F.col(s)))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("label"))
    return pairs.select("label", s, "readings", spellings.alias("spellings"))
