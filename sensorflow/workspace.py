"""Where jobs write intermediate and result tables.

Jobs that must persist a table (the clean table, quarantines, stream sinks and their
checkpoints) write under the shared folder that the cluster names in
``spark.checkpoint.dir``. A local session without that setting (tests, a laptop) gets a
fresh folder of its own; a cluster session without it is refused rather than writing to a
machine-local disk that other executors cannot see.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local sessions."""
    configured = spark.conf.get(_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; jobs need a shared folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="sensorflow-")
    spark.conf.set(_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of one job, unique so that runs never overwrite each other."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path of any file system that Spark reads."""
    system, place = _file_system(spark, path)
    return system.exists(place)


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if there is no such folder."""
    system, place = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(place)) if system.exists(place) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written itself."""
    system, place = _file_system(spark, path)
    system.delete(place, True)


def use_utc(spark: SparkSession) -> None:
    """Observation times carry no zone and are read, and split into calendar parts, in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
