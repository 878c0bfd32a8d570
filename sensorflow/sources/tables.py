"""Reading observation and message tables stored as Parquet.

Every reader declares its schema, so codes keep their leading zeros and no pass is spent
inferring types; Parquet gives column pruning and filter pushdown to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.layout import NARROW_SCHEMA, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one file with one row group is scanned by a single task; the
    round-robin repartition lets every core parse it. A scan of eight or more partitions is
    about a gigabyte or more and is returned untouched, however many cores there are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(cores, 8):
        return df.repartition(cores)
    return df


def read_readings(spark: SparkSession, folder: str, name: str = "readings") -> DataFrame:
    """The full observation export: 13 text columns."""
    return spread(spark.read.schema(RAW_SCHEMA).parquet(table_path(folder, name)))


def read_narrow_readings(spark: SparkSession, folder: str, name: str = "readings_narrow") -> DataFrame:
    """The narrow export: six text columns, no station codes or coordinates."""
    return spread(spark.read.schema(NARROW_SCHEMA).parquet(table_path(folder, name)))


def read_csv_lines(spark: SparkSession, folder: str, name: str = "readings_csv") -> DataFrame:
    """Lines of CSV export files: (file_name, line_no, line)."""
    return spread(spark.read.schema("file_name string, line_no bigint, line string").parquet(table_path(folder, name)))


def read_message_table(spark: SparkSession, folder: str, name: str = "climate_messages") -> DataFrame:
    """Messages as a Kafka source delivers them, stored as a table (batch read)."""
    return spread(spark.read.parquet(table_path(folder, name)))
