"""Jobs over raw CSV export files and the incremental merge into the clean table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import DEFAULT_LAYOUT
from sensorflow.operators.cleaning import clean_observations, recovered_observations
from sensorflow.operators.reports import daily_stats
from sensorflow.sources.csv_export import csv_file_checks as file_checks
from sensorflow.sources.csv_export import read_csv_export, scan_csv, write_csv
from sensorflow.sources.tables import read_csv_lines, read_readings
from sensorflow.workspace import exists, new_run_dir, use_utc

L = DEFAULT_LAYOUT


def csv_file_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Header, blank-line and field-count checks per export file."""
    return file_checks(read_csv_lines(spark, folder))


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the CSV export files as text, read with the declared schema."""
    use_utc(spark)
    return read_csv_export(spark, read_csv_lines(spark, folder), new_run_dir(spark, "csv-files"))


def clean_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the export files, read them as CSV, clean them and write the clean table."""
    clean = clean_observations(export_rows(spark, folder), L)
    path = new_run_dir(spark, "clean-csv")
    clean.write.parquet(path)
    return spark.read.parquet(path)


MERGE_PARTITIONS = ("year", "month")


def write_clean_table(clean: DataFrame, table: str) -> None:
    """Write a new clean table partitioned by year and month, the layout merges expect."""
    clean.write.partitionBy(*MERGE_PARTITIONS).parquet(table)


def read_clean_table(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table).select(*columns)


def merge_clean_rows(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Merge as :func:`add_clean_rows` does and return the number of rows added."""
    return add_clean_rows(spark, table, batch).count()


def add_clean_rows(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Append to the clean table at ``table`` the distinct batch rows it does not hold yet.

    Rows already in the table are never changed or removed, so merging the same batch
    again adds nothing. Rows are matched on every column, NULL equal to NULL. The batch is
    computed once and stored; of the table, only the months that the batch holds are read.
    Returns the rows added.
    """
    columns = batch.columns
    staged = new_run_dir(spark, "merge-batch")
    batch.dropDuplicates().write.parquet(staged)
    incoming = spark.read.parquet(staged)
    new_rows = incoming.join(
        same_months(read_clean_table(spark, table, columns), incoming).withColumnsRenamed({c: f"_{c}" for c in columns}),
        reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]),
        "left_anti",
    )
    added = new_run_dir(spark, "merge-added")
    new_rows.write.parquet(added)
    rows = spark.read.parquet(added)
    rows.write.mode("append").partitionBy(*MERGE_PARTITIONS).parquet(table)
    return rows


def same_months(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a table partitioned by year and month whose month occurs in the batch."""
    month = F.col("year") * 12 + F.col("month")
    return table.filter(month.isin([r[0] for r in batch.select(month).distinct().collect()]))


def incremental_clean_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Start the clean table from the export, merge the CSV files into it and return it."""
    use_utc(spark)
    table = new_run_dir(spark, "clean-merged")
    initial = clean_observations(read_readings(spark, folder), L)
    columns = initial.columns
    write_clean_table(initial, table)
    batch = clean_observations(export_rows(spark, folder), L)
    merge_clean_rows(spark, table, batch)
    return read_clean_table(spark, table, columns)


def recovered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Add the readings with Spanish or ISO times to the clean table and return those it didn't hold yet."""
    use_utc(spark)
    table, raw = new_run_dir(spark, "clean-recovered"), read_readings(spark, folder)
    write_clean_table(clean_observations(raw, L), table)
    return add_clean_rows(spark, table, recovered_observations(raw, L))


REPORT_DAY = ["year", "month", "day"]


def update_daily_report(spark: SparkSession, table: str, report: str, batch: DataFrame) -> int:
    """Bring the daily report at ``report`` in line with the clean table, in the months of a batch.

    A day is out of date when the report counts another number of readings than the table, which
    only ever grows. So a run that stopped between merging and reporting is made up for by the
    next one. Other days are not written. Returns the number of days rewritten.
    """
    clean = same_months(read_clean_table(spark, table, batch.columns), batch)
    held = clean.groupBy(*REPORT_DAY).agg(F.count(F.lit(1)).alias("held"))
    if exists(spark, report):
        reported = same_months(spark.read.parquet(report), batch).groupBy(*REPORT_DAY).agg(F.sum("readings").alias("reported"))
        held = held.join(reported, REPORT_DAY, "left").where(~F.col("held").eqNullSafe(F.col("reported")))
    days, fresh = new_run_dir(spark, "report-days"), new_run_dir(spark, "report-rows")
    held.select(*REPORT_DAY).write.parquet(days)
    stale = spark.read.parquet(days)
    daily_stats(clean.join(stale, REPORT_DAY, "left_semi"), L).write.parquet(fresh)
    rows = spark.read.parquet(fresh).repartition(*REPORT_DAY)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*REPORT_DAY).parquet(report)
    return stale.count()


def take_in_export(spark: SparkSession, table: str, report: str, batch: DataFrame) -> int:
    """Merge new clean rows into the table and update the report; repeating it changes nothing."""
    merge_clean_rows(spark, table, batch)
    return update_daily_report(spark, table, report, batch)


def daily_report_update(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run: take new CSV files into the clean table and its daily report, and return the report."""
    use_utc(spark)
    base = new_run_dir(spark, "nightly")
    table, report = f"{base}/clean", f"{base}/daily-sensor-stats"
    write_clean_table(clean_observations(read_readings(spark, folder), L), table)
    before = spark.read.parquet(table)
    update_daily_report(spark, table, report, before)
    staged = new_run_dir(spark, "nightly-batch")
    clean_observations(export_rows(spark, folder), L).write.parquet(staged)
    take_in_export(spark, table, report, spark.read.parquet(staged))
    return spark.read.parquet(report).select(*REPORT_DAY, L.sensor, "mean", "min", "max", "stddev", "readings")


def release_csv(clean: DataFrame, folder: str) -> DataFrame:
    """Write a table as headed CSV files and return it read back; fails if the row counts differ."""
    spark, rows = clean.sparkSession, Observation()
    write_csv(clean.observe(rows, F.count(F.lit(1)).alias("rows")), folder)
    released = scan_csv(spark, folder, clean.schema)
    found = released.count()
    if found != rows.get["rows"]:
        raise RuntimeError(f"{folder} holds {found} rows, but {rows.get['rows']} were written")
    return released


def clean_csv_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release the clean table as CSV files for other tools, checked by reading them back."""
    use_utc(spark)
    return release_csv(clean_observations(read_readings(spark, folder), L), new_run_dir(spark, "csv-release"))
