"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, lines that many documents repeat stay once, one document of each group of near
copies stays, sources are mixed to their weights, and the mix is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import line_dedup, minhash, mixing, packing, toxicity
from sensorflow.llm.common import store
from sensorflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model learnt from the table ``labels`` finds toxic."""
    model = toxicity.fit_labelled(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return toxicity.with_severity(docs, model, name="__found").where("not __found.toxic").drop("__found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, except where they first occur.

    Of a text with many copies the first copy stays whole. Documents stay, even if nothing is
    left of them.
    """
    return line_dedup.without_lines(docs, line_dedup.dropped_lines(docs, min_docs=10, keep_first=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id.

    Repeated rows are copies too. Rows without words are in no group and stay.
    """
    rows = store(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    found = minhash.near_duplicates(rows, id_col="__row").select(F.col("id").alias("__row"), "component")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    kept = found.join(rows.select("__row", "doc_id"), "__row").groupBy("component").agg(F.min(order).alias("first")).select("first.__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources needs it, in the order of the mix."""
    return mixing.mixed(docs, mixing.mixing_plan(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens, one row per piece."""
    return packing.packed(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each result before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
