"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlytics.llm.shared import cut_lineage


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours hang on the least of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours hang on the least of those."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node reachable from it.

    ``edges`` has the long columns a and b; direction, repeats and self-links don't matter. Returns node and
    component, one row for each node with a link to another node. Links live in Spark tables throughout; each
    round is checkpointed, and the number of rounds grows with the logarithm of the longest chain.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = cut_lineage(edges), None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select("b", "b").toDF("node", "component").distinct()
            )
        before = after
        edges = cut_lineage(_hang_smaller(_hang_larger(edges).distinct()).distinct())
