"""Batch jobs over the observation export (``readings``) and its clean table.

Each job takes a session and the folder that holds the input tables, and returns a lazy
DataFrame unless its purpose is to write a table; then it writes, and returns the table as
read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorflow.functions.values import lenient_text, parse_coordinate, parse_number, parse_timestamp
from sensorflow.layout import DEFAULT_LAYOUT, NARROW_COLUMNS, READING_COLUMNS
from sensorflow.operators import cleaning, outliers, quality, reports
from sensorflow.operators.messages import encode_messages
from sensorflow.sources.tables import read_narrow_readings, read_readings
from sensorflow.workspace import new_run_dir, use_utc

log = logging.getLogger(__name__)

L = DEFAULT_LAYOUT


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_readings(spark, folder)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of the export in ``folder`` (lazy)."""
    return cleaning.clean_observations(_raw(spark, folder), L)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, a new folder, and return it read back (lineage cut)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_clean_table(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The clean table, or some of its columns, written once for jobs that read it several times."""
    clean = clean_table(spark, folder)
    return write_table(clean.select(*columns) if columns else clean, new_run_dir(spark, "clean"))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean table of the export, report raw and clean row counts, and return it.

    The rows are counted while they are written, so the export is read once.
    """
    read, kept, rows = Observation(), Observation(), F.count(F.lit(1)).alias("rows")
    clean = cleaning.clean_observations(_raw(spark, folder).observe(read, rows), L).observe(kept, rows)
    table = write_table(clean, new_run_dir(spark, "clean"))
    log.warning("clean_observations: %d raw rows, %d clean rows", read.get["rows"], kept.get["rows"])
    return table


def clean_narrow_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the narrow export (no station codes or coordinates) and write the clean table."""
    use_utc(spark)
    layout = L.without_coordinates()
    clean = cleaning.clean_observations(read_narrow_readings(spark, folder), layout)
    return write_table(clean.select(*NARROW_COLUMNS, "year", "month", "day", "hour"), new_run_dir(spark, "clean-narrow"))


def parse_values(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select(L.value, parse_number(F.col(L.value)).alias("value"))


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select(L.time, parse_timestamp(F.col(L.time), L.time_pattern).alias("time"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    timed = raw.select(parse_timestamp(F.col(L.time), L.time_pattern).alias("time")).filter(F.col("time").isNotNull())
    return cleaning.calendar_parts(timed, "time")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_incomplete_raw(_raw(spark, folder), L)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_rows(_raw(spark, folder))


def cast_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return raw.select(
        L.latitude, L.longitude,
        parse_coordinate(F.col(L.latitude)).alias("lat"), parse_coordinate(F.col(L.longitude)).alias("lon"),
    )


def precipitation_filter(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_sensor(_raw(spark, folder), L.sensor, L.precipitation_token)


def lenient_values(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.lenient_values(_raw(spark, folder), L)


def nullify_missing(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.nullify_missing(_raw(spark, folder))


def encode_rows(spark: SparkSession, folder: str) -> DataFrame:
    return encode_messages(_raw(spark, folder))


def clean_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview(clean_table(spark, folder), L)


def daily_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_stats(clean_table(spark, folder), L)


def monthly_department_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_stats(clean_table(spark, folder), L)


def monthly_department_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_sensor_stats(clean_table(spark, folder), L)


def hourly_sensor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_stats(clean_table(spark, folder), L)


def precipitation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.precipitation_ranking(clean_table(spark, folder), L)


def monthly_precipitation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_precipitation_ranking(clean_table(spark, folder), L)


def daily_station_precipitation_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_station_precipitation_totals(clean_table(spark, folder), L)


def daily_department_precipitation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_department_precipitation(clean_table(spark, folder), L)


def top_sensors(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sensors(clean_table(spark, folder), L)


def sensor_unit_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_unit_distribution(clean_table(spark, folder), L)


def sensor_unit_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sensor_unit_conflicts(clean_table(spark, folder), L)


def station_outages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_outages(clean_table(spark, folder), L)


def approx_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_station_counts(clean_table(spark, folder), L)


def station_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.station_daily_coverage(clean_table(spark, folder), L)


def cleaning_summary(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return reports.cleaning_summary(raw, cleaning.clean_observations(raw, L))


def percentile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.percentile_thresholds(clean_table(spark, folder), L)


def exact_percentile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.exact_percentile_thresholds(stored_clean_table(spark, folder, L.sensor, L.value), L)


def outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_flags(stored_clean_table(spark, folder), L)


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_rows(stored_clean_table(spark, folder), L)


def outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_rates(stored_clean_table(spark, folder, L.sensor, L.value), L)


def station_outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.station_outlier_rates(stored_clean_table(spark, folder, L.station, L.sensor, L.value), L)


def outlier_rates_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return outliers.outlier_rates_by_department(stored_clean_table(spark, folder, L.region, L.sensor, L.value), L)


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejection_reasons(_raw(spark, folder), L)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows the cleaning rejects to a quarantine folder and return them."""
    return write_table(quality.rejected_rows(_raw(spark, folder), L), new_run_dir(spark, "rejected"))


def station_quality(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return quality.station_quality(raw, cleaning.clean_observations(raw, L), L)


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_readings(clean_table(spark, folder), L)


def station_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    return quality.station_attribute_drift(_raw(spark, folder), L)


def coordinate_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.coordinate_issues(_raw(spark, folder), L)


def sensor_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sensor_label_variants(clean_table(spark, folder), L)
