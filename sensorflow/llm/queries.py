"""Jobs over the tables documents, embeddings, pages and labels of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import collocations, exact_index, licenses, line_dedup, minhash, mixing, neighbours, packing, personal_data, token_counts, toxicity, warc
from sensorflow.sources.tables import table_path


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to others, and which of each group to keep."""
    found = neighbours.near_vectors(_read(spark, folder, "embeddings"), least=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 80 % of their four-word shingles, and which of each group to keep."""
    found = minhash.near_duplicates(_read(spark, folder, "documents"), width=4, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and license wording in each document; the score is the share of its words in them."""
    found = licenses.license_spans(_read(spark, folder, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    # Spans are sorted by start: a word is counted with the first span that reaches it.
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")))["n"]
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda s: s["start"])).alias("first_word"), F.array_max(F.transform(phrases, lambda s: s["start"])).alias("last_word"),
        joined(phrases).alias("base_labels"), joined(F.col("spans")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with identical texts; the one with the largest id stays."""
    return exact_index.exact_duplicates(_read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    plan = mixing.mixing_plan(_read(spark, folder, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under the 32k piece model, and whether they exceed a 4,096 context."""
    found = token_counts.token_counts(_read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > 4096)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document, learnt from the labelled ones."""
    docs = _read(spark, folder, "documents")
    model = toxicity.fit_labelled(docs, _read(spark, folder, "labels"))
    return toxicity.with_severity(docs.select("doc_id", "text"), model, name="found").select("doc_id", "found.severity", "found.toxic")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as pieces of training sequences of 2,048 tokens, with a checksum of each piece's ids."""
    found = packing.packed(_read(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and a digest of the rest."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_lines", (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long"))
    kept = line_dedup.without_lines(docs, line_dedup.dropped_lines(docs, min_docs=10), dropped="n_dropped")
    return kept.select("doc_id", F.coalesce("n_lines", F.lit(1)).alias("n_lines"), "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC files and read back: payload sizes, digests and revisits."""
    found = warc.archived(_read(spark, folder, "pages"))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how many of each certain kind, and where all of it stands."""
    found = personal_data.personal_data(_read(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["kind"].isin(*personal_data.CERTAIN))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counted = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"), *map(counted, personal_data.CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together more than their parts suggest."""
    return collocations.collocations(_read(spark, folder, "documents"))
