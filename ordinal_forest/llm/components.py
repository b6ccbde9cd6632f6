"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordinal_forest.llm.scratch import write_once


def _towards_least(pairs: DataFrame, smaller_only: bool) -> DataFrame:
    """Hang every node's neighbours on the least node in reach: all of them, or only the smaller ones."""
    if smaller_only:
        sides = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    else:
        sides = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = sides.join(least, "a")
    if smaller_only:
        hung = hung.select("b", "least").unionByName(least.select(F.col("a").alias("b"), "least"))
    else:
        hung = hung.where(F.col("b") > F.col("a")).select("b", "least")
    return hung.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node: ``node``, ``component``.

    ``edges`` has two columns of node numbers; nodes without an edge to another
    node are left out. Large and small stars alternate until nothing moves,
    which takes a number of passes logarithmic in the number of nodes, with a
    table written between passes.
    """
    a, b = edges.columns
    pairs = write_once(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "stars")
    mark = None
    while True:
        pairs = write_once(_towards_least(_towards_least(pairs, False), True), "stars")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        mark = now
