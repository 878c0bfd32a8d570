"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.workspace import new_run_dir

#: ASCII white space, the separators of plain words.
BLANKS = " \t\n\x0b\f\r"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps read the files instead of repeating the work, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str) -> F.Column:
    """Hash that, beside the document's id, tells rows apart whose ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


class Memo(dict):
    """Results by key for one task; emptied when full, so that memory stays bounded."""

    def __init__(self, make, most: int = 1_000_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value
