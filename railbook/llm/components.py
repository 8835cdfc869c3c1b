"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbook.session import shared_dir


def _stars(edges: DataFrame) -> DataFrame:
    """One round: tie every node's neighbours to the smallest of them, first the larger ones, then the smaller ones."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("least"))
    large = both.join(lowest, "node").where("other > node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
    lowest = large.groupBy("node").agg(F.min("other").alias("least"))
    ends = F.explode(F.array("node", "other")).alias("high")
    return large.join(lowest, "node").select(ends, F.col("least").alias("low")).where("high <> low").distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for all nodes of ``links`` but the smallest ones.

    Links may repeat and may join a node to itself. Every round is checkpointed in the
    shared folder, so a lost executor costs one round. The number of rounds grows with the
    logarithm of the longest path; no round gathers a component.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    edges = edges.checkpoint()
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now[0] == 0 or now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
        edges = _stars(edges).checkpoint()
