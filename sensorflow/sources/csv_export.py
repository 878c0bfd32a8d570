"""CSV export files: checks on their lines and reading them with a declared schema.

Export files arrive as lines (file name, line number, text). Reading rebuilds the files -
the lines of each file, in order, without the byte-order mark, carriage returns, blank
lines and repeated headers - in a folder partitioned by file name, and reads that folder
with Spark's CSV reader and the all-text schema, so quoted commas and doubled quotes are
handled by the reader and codes keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.layout import READING_COLUMNS, RAW_SCHEMA
from sensorflow.operators.joins import join_lookup
from sensorflow.workspace import new_run_dir

# The header line that names the 13 export columns.
EXPORT_HEADER = ",".join(READING_COLUMNS)

_BOM = "\ufeff"


_CSV = {
    "header": True, "encoding": "UTF-8", "quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, folder: str, rows_per_file: int = 1_000_000) -> None:
    """Write headed, comma-separated UTF-8 files.

    Fields with a comma, a double quote or a line break stand in double quotes, inner quotes are
    doubled and a backslash is an ordinary character. NULL and empty text are empty fields. A
    file whose fields hold line breaks is read by one task, so files are kept small.
    """
    df.write.options(**_CSV, maxRecordsPerFile=rows_per_file).csv(folder)


def scan_csv(spark: SparkSession, path: str, schema=RAW_SCHEMA) -> DataFrame:
    """Read headed CSV files with a declared schema (all text by default); the header has to match it.

    Quoted fields may hold commas and line breaks, and a doubled quote inside stands for one
    quote. An empty field is NULL. Text that a declared type can't hold fails the job.
    """
    reader = spark.read.schema(schema).options(**_CSV, multiLine=True, enforceSchema=False, mode="FAILFAST", positiveInf="Infinity", negativeInf="-Infinity")
    return reader.csv(path)


def _empty_to_null(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in columns})


def normalized_line(line_no: Column, line: Column) -> Column:
    """A line's text without its trailing carriage return and, on line 1, the byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, f"^{_BOM}", "")).otherwise(no_cr)


def field_count(line: Column) -> Column:
    """Number of fields by CSV rules: commas inside double quotes do not split."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _with_headers(lines: DataFrame) -> DataFrame:
    text = lines.withColumn("text", normalized_line(F.col("line_no"), F.col("line")))
    headers = text.filter(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))
    return join_lookup(text, headers, ["file_name"], how="left")


def csv_file_checks(lines: DataFrame) -> DataFrame:
    """Per export file: header check and counts of blank, header, data, short and long lines."""
    text = _with_headers(lines)
    blank = F.col("text") == ""
    header = F.col("text").eqNullSafe(F.col("header"))
    data = ~blank & ~header
    fields = field_count(F.col("text"))
    n = len(READING_COLUMNS)
    return text.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("text") == F.lit(EXPORT_HEADER))).alias("header_ok"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank_lines"),
        F.count(F.when(header, 1)).alias("header_lines"),
        F.count(F.when(data, 1)).alias("data_lines"),
        F.count(F.when(data & (fields < n), 1)).alias("short_lines"),
        F.count(F.when(data & (fields > n), 1)).alias("long_lines"),
    )


def rebuild_files(lines: DataFrame, folder: str) -> str:
    """Write the data lines of each export file, in order, under ``folder/file_name=...``.

    Empty lines and lines equal to the file's header are left out, so the folder reads as
    headerless CSV. A file whose first line is missing keeps all its lines.
    """
    text = _with_headers(lines)
    data = text.filter((F.col("text") != "") & ~F.col("text").eqNullSafe(F.col("header")))
    # The CSV reader skips lines of white space unless they are quoted.
    value = F.when(F.col("text").rlike(r"^[\x00-\x20]+\z"), F.concat(F.lit('"'), "text", F.lit('"'))).otherwise(F.col("text"))
    (
        data.select("file_name", "line_no", value.alias("value"))
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name")
        .option("lineSep", "\n")
        .text(folder)
    )
    return folder


def read_rebuilt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder written by ``rebuild_files`` as headerless CSV with the text schema."""
    df = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("lineSep", "\n")
        .csv(folder)
    )
    return _empty_to_null(df.select(*READING_COLUMNS), READING_COLUMNS)


def read_csv_export(spark: SparkSession, lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Export rows, as text, from the lines of CSV export files."""
    folder = folder or new_run_dir(spark, "csv-export")
    return read_rebuilt_files(spark, rebuild_files(lines, folder))
