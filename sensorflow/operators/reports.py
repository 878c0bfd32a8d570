"""Reports over the clean table: statistics per calendar unit, rankings and top lists.

Every report is one aggregation that Spark splits into a partial (map-side) and a final
step, so a hot key such as a station holding a large share of the rows is pre-aggregated
inside each task before anything is shuffled. Ordered reports put a global sort on the
small aggregated result; top lists keep sort and limit adjacent so Spark plans a top-k
(``TakeOrderedAndProject``) instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import percentage
from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.joins import materialize


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on the group keys, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def sort_by_metric(df: DataFrame, metric: str, ties: Sequence[str]) -> DataFrame:
    """Descending sort on one measure (NULLs last), ties broken by keys ascending, NULLs first."""
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in ties])


def top_k(df: DataFrame, metric: str, ties: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows of ``sort_by_metric``; planned as a top-k, not a full sort."""
    return sort_by_metric(df, metric, ties).limit(n)


def _value_stats(value: str, with_stddev: bool) -> list[Column]:
    v = F.col(value)
    stats = [F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max")]
    if with_stddev:
        stats.append(F.stddev_samp(v).alias("stddev"))
    stats.append(F.count(v).alias("readings"))
    return stats


def group_stats(
    df: DataFrame, by: Sequence[str], value: str, with_stddev: bool = False, ordered: bool = True
) -> DataFrame:
    """Mean, min, max (and sample deviation) and count of ``value`` per group."""
    out = df.groupBy(*by).agg(*_value_stats(value, with_stddev))
    return sort_by_keys(out, by) if ordered else out


def preview(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, n: int = 10) -> DataFrame:
    """Time, value, sensor, department and municipality of ``n`` clean rows.

    The rows are the first ``n`` in the order of those five columns, so the preview is
    stable from run to run; Spark plans it as a top-k.
    """
    cols = [layout.time, layout.value, layout.sensor, layout.region, layout.municipality]
    return clean.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def daily_stats(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (year, month, day, sensor): mean, min, max, sample deviation and count."""
    return group_stats(clean, ["year", "month", "day", layout.sensor], layout.value, with_stddev=True)


def monthly_stats(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, by: Sequence[str] | None = None) -> DataFrame:
    """Per (year, month, department), pooling all sensors: mean, min, max and count."""
    keys = list(by) if by is not None else ["year", "month", layout.region]
    return group_stats(clean, keys, layout.value)


def monthly_sensor_stats(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (year, month, department, sensor), so different sensors are not pooled."""
    return group_stats(clean, ["year", "month", layout.region, layout.sensor], layout.value)


def hourly_stats(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (year, month, day, hour, sensor): mean, min, max and count."""
    return group_stats(clean, ["year", "month", "day", "hour", layout.sensor], layout.value)


def precipitation_rows(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    return df.filter(F.col(layout.sensor).contains(layout.precipitation_token))


def precipitation_ranking(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Mean precipitation reading per department, highest first (a mean, not a total)."""
    out = precipitation_rows(clean, layout).groupBy(layout.region).agg(F.avg(layout.value).alias("mean"))
    return sort_by_metric(out, "mean", [layout.region])


def monthly_precipitation_ranking(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Mean precipitation reading per (month, department), ranked within the month.

    Equal means share a rank and the next rank skips. The window runs over the aggregated
    rows (one per department and month), never over readings.
    """
    monthly = (
        precipitation_rows(clean, layout)
        .groupBy("year", "month", layout.region)
        .agg(F.avg(layout.value).alias("mean"), F.count(layout.value).alias("readings"))
    )
    by_month = Window.partitionBy("year", "month").orderBy(F.col("mean").desc_nulls_last())
    return monthly.withColumn("rank", F.rank().over(by_month).cast("int"))


def daily_station_precipitation_totals(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (station, year, month, day): sum and count of precipitation readings."""
    return (
        precipitation_rows(clean, layout)
        .groupBy(layout.station, "year", "month", "day")
        .agg(F.sum(layout.value).alias("total"), F.count(layout.value).alias("readings"))
    )


#: Value that stations report when a reading is missing.
MISSING_READING = -9999.0


def daily_department_precipitation(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per (department, year, month, day): reporting stations and their precipitation.

    Readings are summed per station first, then pooled per department: ``stations``
    counts the stations with a precipitation reading that day (NULL station a station),
    ``total`` sums their daily totals, and ``mean_station_total`` is the rainfall a typical
    station saw, which the mean-of-readings ranking does not give. Both steps are partial
    aggregations, so a hot station is reduced to one row per day inside each task. The value
    that stands for a missing reading is left out.
    """
    day_keys = ["year", "month", "day"]
    per_station = (
        precipitation_rows(clean, layout)
        .filter(F.col(layout.value) != MISSING_READING)
        .groupBy(layout.region, layout.station, *day_keys)
        .agg(F.sum(layout.value).alias("station_total"))
    )
    return per_station.groupBy(layout.region, *day_keys).agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("station_total").alias("total"),
        F.avg("station_total").alias("mean_station_total"),
    )


def top_sensors(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, n: int = 10) -> DataFrame:
    """The ``n`` sensors with most clean rows; ties by sensor ascending, NULL first."""
    counts = clean.groupBy(layout.sensor).agg(F.count(F.lit(1)).alias("readings"))
    return top_k(counts, "readings", [layout.sensor], n)


def sensor_unit_distribution(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, n: int = 10) -> DataFrame:
    """The ``n`` (sensor, unit) pairs with most clean rows; counts, not shares."""
    counts = clean.groupBy(layout.sensor, layout.unit).agg(F.count(F.lit(1)).alias("readings"))
    return top_k(counts, "readings", [layout.sensor, layout.unit], n)


def sensor_unit_conflicts(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Sensor types reported in two or more units, with the clean rows of each unit.

    Texts are compared exactly and NULL counts as a unit, so ``units`` tells how many spellings
    a statistic over the sensor type would pool. Units are counted on the aggregated pairs.
    """
    pairs = clean.groupBy(layout.sensor, layout.unit).agg(F.count(F.lit(1)).alias("readings"))
    units = F.count(F.lit(1)).over(Window.partitionBy(layout.sensor))
    return pairs.withColumn("units", units).filter(F.col("units") > 1)


def station_outages(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Periods of more than 24 hours in which a station, whatever its sensors, reported nothing.

    An outage that still lasts has no ``next_reading``; its ``hours`` run to the latest time in
    the table. Such a gap always lies between two days, so each station is first reduced to the
    first and last time of its days, which keeps a busy station's share small.
    """
    days = materialize(
        clean.groupBy(layout.station, F.to_date(layout.time).alias("day")).agg(
            F.min(layout.time).alias("first"), F.max(layout.time).alias("last_reading")
        )
    )
    latest = days.agg(F.max("last_reading")).first()[0]
    following = F.lead("first").over(Window.partitionBy(layout.station).orderBy("day"))
    gaps = days.filter(F.col(layout.station).isNotNull()).withColumn("next_reading", following)
    end = F.coalesce("next_reading", F.lit(latest).cast("timestamp"))
    hours = (F.unix_micros(end) - F.unix_micros("last_reading")) / F.lit(3.6e9)
    return gaps.select(layout.station, "last_reading", "next_reading", hours.alias("hours")).filter(F.col("hours") > 24)


def approx_station_counts(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct stations (HyperLogLog++) and exact row count per department-month."""
    return clean.groupBy("year", "month", layout.region).agg(
        F.approx_count_distinct(layout.station, rsd).alias("stations"),
        F.count(F.lit(1)).alias("readings"),
    )


def station_daily_coverage(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Per station sensor and day: distinct hours with a reading, and the reading count.

    The distinct count runs as two aggregations (per hour, then per day), both partial, so a
    hot station is reduced to at most 24 rows per day inside each task.
    """
    keys = [layout.station, layout.sensor, "year", "month", "day"]
    per_hour = clean.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("hours"), F.sum("n").alias("readings")
    )


def cleaning_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: raw, clean and removed row counts and the removed percentage.

    The two counts are computed as one-row aggregates and combined by a union and a final
    aggregate, so no join is needed.
    """
    null = F.lit(None).cast("bigint")
    counts = raw.agg(F.count(F.lit(1)).alias("raw_rows"), null.alias("clean_rows")).unionByName(
        clean.agg(null.alias("raw_rows"), F.count(F.lit(1)).alias("clean_rows"))
    )
    totals = counts.agg(
        F.coalesce(F.max("raw_rows"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.max("clean_rows"), F.lit(0)).alias("clean_rows"),
    )
    removed = F.col("raw_rows") - F.col("clean_rows")
    return totals.select(
        "raw_rows", "clean_rows", removed.alias("removed_rows"), percentage(removed, F.col("raw_rows")).alias("removed_pct")
    )
