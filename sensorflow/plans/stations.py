"""Jobs about stations: their register, rainfall and hourly readings, from the observation export."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import DEFAULT_LAYOUT as L
from sensorflow.operators import stations, temperatures
from sensorflow.plans.batch import clean_table, stored_clean_table, write_table
from sensorflow.workspace import new_run_dir


def station_registry(spark: SparkSession, folder: str) -> DataFrame:
    """One agreed name, place and position per station, with its reporting period."""
    return stations.station_registry(clean_table(spark, folder))


def neighbour_rainfall_check(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rainfall of each station beside that of the stations within 50 km, to expose faulty gauges."""
    clean = stored_clean_table(spark, folder)
    totals = write_table(stations.daily_rainfall(clean), new_run_dir(spark, "daily-rainfall"))
    return stations.neighbour_rainfall(stations.nearby_stations(stations.station_registry(clean), totals=totals))


def rainfall_map(spark: SparkSession, folder: str) -> DataFrame:
    """The rainfall of every date on a grid of quarter degrees, from the stations within 50 km of each point."""
    clean = stored_clean_table(spark, folder)
    return stations.rainfall_map(stations.daily_rainfall(clean), stations.nearby_grid_points(stations.station_registry(clean)))


def rain_river_response(spark: SparkSession, folder: str) -> DataFrame:
    """How closely river levels follow the rain of each hydrographic zone after 0 to 48 hours."""
    return stations.river_response(stored_clean_table(spark, folder, L.station, L.sensor_code, L.time, L.value, L.zone, L.sensor))


def rainfall_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals, wet days, heaviest day and five days, and longest spells per station."""
    return stations.rainfall_indices(stations.daily_rainfall(clean_table(spark, folder)))


def station_hour_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station and hour with a column per sensor, for analysis across sensors."""
    return stations.station_hours(clean_table(spark, folder))


def temperature_forecast(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Hourly air temperatures of the last seven dates beside what was forecast for them the day before.

    The model is saved as the new folder ``model_path``, else in a folder of this run. It also covers the day
    after the latest temperature: ``temperatures.coming_day`` reads that day's forecasts from it.
    """
    clean = clean_table(spark, folder).select(L.station, L.sensor_code, L.time, L.value)
    hours = write_table(temperatures.hourly_temperatures(clean), new_run_dir(spark, "hourly-temperatures"))
    latest = hours.agg(F.max(F.to_date("hour_start"))).first()[0]
    if latest is None:
        return hours.withColumn("forecast", F.lit(None).cast("double"))
    first = latest - timedelta(days=6)
    model = write_table(temperatures.learn_temperatures(hours, first, latest + timedelta(days=1)), model_path or new_run_dir(spark, "temperature-model"))
    return temperatures.with_forecast(hours.where(F.to_date("hour_start") >= F.lit(first)), model)
