"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.common import store


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node around it.

    The large star ties the neighbours above the node, the small star those below it. Minima are
    found inside the tasks first, and Spark's adaptive join splits a node with very many links. The
    links are read twice only, which keeps plans small on the driver.
    """
    directed = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        directed = directed.select(F.explode(ends).alias("link")).select("link.*")
    tied = directed.join(directed.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "a")
    if both_ways:
        out = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is its smallest node.

    Links from a node to itself or to NULL are ignored; repeated links count once. Each step
    keeps at most as many links as it was given, and the tables between steps are written to
    the shared folder, so the plan stays short however many steps are needed.
    """
    now = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        now = store(_star(_star(now, True), False), "links")
        row = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
