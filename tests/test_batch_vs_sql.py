"""Batch jobs over the observation export agree with their equivalent SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from sensorflow.plans import batch, batch_sql
from tests.compare import duck, same_rows

CASES = [
    ("clean_observations", batch_sql.CLEAN_OBSERVATIONS_SQL, False),
    ("parse_values", batch_sql.PARSE_VALUES_SQL, False),
    ("parse_times", batch_sql.PARSE_TIMES_SQL, False),
    ("calendar_parts", batch_sql.CALENDAR_PARTS_SQL, False),
    ("drop_incomplete", batch_sql.DROP_INCOMPLETE_SQL, False),
    ("dedupe_rows", batch_sql.DEDUPE_ROWS_SQL, False),
    ("cast_coordinates", batch_sql.CAST_COORDINATES_SQL, False),
    ("precipitation_filter", batch_sql.PRECIPITATION_FILTER_SQL, False),
    ("lenient_values", batch_sql.LENIENT_VALUES_SQL, False),
    ("nullify_missing", batch_sql.NULLIFY_MISSING_SQL, False),
    ("clean_preview", batch_sql.CLEAN_PREVIEW_SQL, True),
    ("daily_sensor_stats", batch_sql.DAILY_SENSOR_STATS_SQL, True),
    ("monthly_department_stats", batch_sql.MONTHLY_DEPARTMENT_STATS_SQL, True),
    ("monthly_department_sensor_stats", batch_sql.MONTHLY_DEPARTMENT_SENSOR_STATS_SQL, True),
    ("hourly_sensor_stats", batch_sql.HOURLY_SENSOR_STATS_SQL, True),
    ("precipitation_ranking", batch_sql.PRECIPITATION_RANKING_SQL, True),
    ("monthly_precipitation_ranking", batch_sql.MONTHLY_PRECIPITATION_RANKING_SQL, False),
    ("daily_station_precipitation_totals", batch_sql.DAILY_STATION_PRECIPITATION_TOTALS_SQL, False),
    ("daily_department_precipitation", batch_sql.DAILY_DEPARTMENT_PRECIPITATION_SQL, False),
    ("sensor_unit_conflicts", batch_sql.SENSOR_UNIT_CONFLICTS_SQL, False),
    ("station_outages", batch_sql.STATION_OUTAGES_SQL, False),
    ("top_sensors", batch_sql.TOP_SENSORS_SQL, True),
    ("sensor_unit_distribution", batch_sql.SENSOR_UNIT_DISTRIBUTION_SQL, True),
    ("station_daily_coverage", batch_sql.STATION_DAILY_COVERAGE_SQL, False),
    ("cleaning_summary", batch_sql.CLEANING_SUMMARY_SQL, False),
    ("exact_percentile_thresholds", batch_sql.EXACT_PERCENTILE_THRESHOLDS_SQL, False),
    ("rejected_rows", batch_sql.REJECTED_ROWS_SQL, False),
    ("rejection_reasons", batch_sql.REJECTION_REASONS_SQL, False),
    ("station_quality", batch_sql.STATION_QUALITY_SQL, False),
    ("conflicting_readings", batch_sql.CONFLICTING_READINGS_SQL, False),
    ("station_attribute_drift", batch_sql.STATION_ATTRIBUTE_DRIFT_SQL, False),
    ("coordinate_issues", batch_sql.COORDINATE_ISSUES_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, scale, name, sql, ordered):
    folder = os.path.join(data_root, scale)
    got = getattr(batch, name)(spark, folder).collect()
    want = duck(sql, {"readings": os.path.join(folder, "readings.parquet")})
    ok, why = same_rows(got, want, ordered=ordered)
    assert ok, why
