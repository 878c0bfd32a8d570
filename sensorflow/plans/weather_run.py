"""The whole batch run: clean the export once and write the eight reports from it.

The clean table is written once and read back, so every report starts from stored
Parquet instead of re-reading and re-cleaning the export (lineage is cut, and a lost
executor never forces the cleaning to be redone). The reports are independent Spark jobs
and are submitted concurrently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators import cleaning, outliers, reports
from sensorflow.sources.tables import read_readings
from sensorflow.workspace import new_run_dir, use_utc

REPORT_NAMES = (
    "clean_preview",
    "daily_sensor_stats",
    "monthly_department_stats",
    "precipitation_ranking",
    "outlier_rates",
    "cleaning_summary",
    "top_sensors",
    "sensor_unit_distribution",
)


def build_reports(raw: DataFrame, clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """The eight reports of a batch run, all derived from one clean table."""
    return {
        "clean_preview": reports.preview(clean, layout),
        "daily_sensor_stats": reports.daily_stats(clean, layout),
        "monthly_department_stats": reports.monthly_stats(clean, layout),
        "precipitation_ranking": reports.precipitation_ranking(clean, layout),
        "outlier_rates": outliers.outlier_rates(clean, layout),
        "cleaning_summary": reports.cleaning_summary(raw, clean),
        "top_sensors": reports.top_sensors(clean, layout),
        "sensor_unit_distribution": reports.sensor_unit_distribution(clean, layout),
    }


def run_reports(
    spark: SparkSession, raw: DataFrame, output: str, layout: Layout = DEFAULT_LAYOUT, workers: int = 4
) -> dict[str, str]:
    """Clean ``raw`` once, write the clean table and every report under ``output``.

    Returns the path of each written table. Tables of an earlier run are never replaced: the run
    fails if ``output`` holds any.
    """
    clean_path = f"{output}/clean"
    cleaning.clean_observations(raw, layout).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    paths = {name: f"{output}/{name}" for name in REPORT_NAMES}
    built = build_reports(raw, clean, layout)

    def write(name: str) -> None:
        built[name].write.parquet(paths[name])

    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(write, REPORT_NAMES))
    paths["clean"] = clean_path
    return paths


def weather_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch over the export in ``folder``; return the cleaning summary."""
    use_utc(spark)
    paths = run_reports(spark, read_readings(spark, folder), new_run_dir(spark, "weather-report"))
    return spark.read.parquet(paths["cleaning_summary"])
