"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in shuffled order. Each gets a virtual finish time: the source's
words up to and including it, divided by the source's target. The mix is all queues sorted by
finish time. The targets add up to the total budget, so the budget is spent at virtual time 1,
and the mix ends there: a document is taken when at least half of it is served by then. A
source smaller than its target queues again, as a whole, until the target is reached.

Running totals are taken in two levels: rows are cut into about as many blocks as a block has
rows, the blocks' sums are added up, and each block adds its own rows. No task holds a whole
source, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.common import store, text_key

#: Targets end at this many times a source's size.
MOST_REPEATS = 3
_BLANK = r"[\x20\x09-\x0D]"


def word_count(text: F.Column) -> F.Column:
    """Number of words between ASCII white space; 0 for NULL."""
    pieces = F.size(F.split(text, _BLANK + "+"))
    edges = text.rlike("^" + _BLANK).cast("int") + text.rlike(_BLANK + r"\z").cast("int")
    return F.when(text.isNull() | (text == "") | text.rlike("^" + _BLANK + r"+\z"), 0).otherwise(pieces - edges).cast("long")


def running_total(df: DataFrame, group: list[str], block: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` up to each row, in the order of (block, *order) within a group."""
    sums = df.groupBy(*group, block).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*(F.col(c).alias(f"_{c}") for c in [*group, block]), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, block]]
    return df.withColumn(name, F.sum(value).over(inside)).join(starts, match).withColumn(name, F.col(name) + F.col("_start")).drop("_start", *(f"_{c}" for c in [*group, block]))


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for (source, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3 and so on in turn and share the total
    size by weight. A target above three times its source's size is cut to that, and the rest
    is shared again by weight until none is above.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = store(sizes.withColumn("weight", (place - 1) % 3 + 1).withColumn("most", F.col("source_size") * MOST_REPEATS), "source-sizes")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level = -1.0
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(level)
        row = weighted.agg(F.sum(F.when(full, F.col("most")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not row[1] or (total - row[0]) / row[1] <= level:
            break
        level = (total - row[0]) / row[1]
    return weighted.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17) -> DataFrame:
    """One row per document: id, key, source, size, source_size, target, copies, finish.

    ``copies`` says how often the mix takes the document, 0 to 3 times, and ``finish`` is its
    first finish time. The order is a hash of the seed, id and text, so reruns agree.
    ``key`` is :func:`text_key`. Documents without words are taken like their neighbours in
    the queue and count nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_key(text_col).alias("key"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = store(rows.withColumn("shuffled", F.xxhash64(F.lit(seed), "key", "id")), "sizes")
    targets = store(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
    blocks = max(1, int(rows.count() ** 0.5))
    span = 2.0**64 / blocks
    blocked = rows.withColumn("block", F.floor((F.col("shuffled").cast("double") + 2.0**63) / span))
    queued = running_total(blocked, ["source"], "block", ["shuffled", "id"], "size", "served")
    joined = queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    def taken(n: int) -> F.Column:
        middle = F.lit(n) * F.col("source_size") + F.col("served") - F.col("size") / 2
        return ((F.col("target") > 0) & (middle <= F.col("target"))).cast("int")

    return joined.select(
        "id", "key", "source", "size", "source_size", "target",
        sum((taken(n) for n in range(1, MOST_REPEATS)), taken(0)).alias("copies"),
        F.when(F.col("target") > 0, F.col("served") / F.col("target")).alias("finish"),
    )


def mixed(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents that the plan takes, each as often as it says, in order of finish time.

    Rows that repeat id, text and source follow the same decision.
    """
    keys = plan.where("copies > 0").groupBy(*(F.col(c).alias(f"__{c}") for c in ("id", "key", "source"))).agg(F.max("copies").alias("__copies"), F.min("finish").alias("__finish"), F.first(F.col("source_size") / F.col("target")).alias("__turn"))
    match = docs[id_col].cast("long").eqNullSafe(keys["__id"]) & (text_key(text_col) == keys["__key"]) & docs[source_col].eqNullSafe(keys["__source"])
    joined = docs.join(keys, match)
    turns = joined.select(*(docs[c] for c in docs.columns), "__finish", "__turn", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)).alias("__n"))
    timed = turns.withColumn("__at", F.col("__finish") + F.col("__n") * F.col("__turn"))
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return timed.repartitionByRange(width, "__at").sortWithinPartitions("__at").drop("__finish", "__turn", "__n", "__at")
