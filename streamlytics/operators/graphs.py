"""Groups of linked nodes, however long the chains that link them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlytics.operators.transforms import iterate


def _draw(node: str) -> Column:
    """A node's place in this turn's random order."""
    return F.struct(F.xxhash64(node, "turn").alias("place"), F.col(node).alias("node"))


def _merge_neighbours(links: DataFrame) -> DataFrame:
    """Merge each node into the first of itself and its neighbours, and link the merged nodes.

    Returns the merges (``a`` went into ``b``) and the links that are left.
    """
    both = links.select("a", "b", "turn").union(links.select("b", "a", "turn"))
    merges = both.groupBy("a", "turn").agg(F.least(F.min(_draw("b")), F.min(_draw("a"))).alias("_first")).select(
        "a", F.col("_first.node").alias("b"), "turn", F.lit(False).alias("is_link"))
    into_a, into_b = (merges.select(F.col("a").alias(end), F.col("b").alias(f"_{end}")) for end in "ab")
    left = links.join(into_a, "a").join(into_b, "b").where("_a != _b").select(
        F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"), (F.col("turn") + 1).alias("turn"), F.lit(True).alias("is_link"))
    return merges.unionByName(left.distinct())


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, leader`` for every node in the long columns ``a`` and ``b`` of ``links``; a group shares its leader.

    Direction, repeats and self-links don't matter; rows with a null end are ignored. Neighbours merge in a
    random order that changes every round, so the number of rounds grows with the logarithm of the number of
    nodes, also for a single long chain.
    """
    links = links.where("a is not null and b is not null").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("turn"), F.lit(True).alias("is_link")).distinct()
    merges = iterate(links, _merge_neighbours, lambda rows: F.col("is_link")).where("not is_link").select("a", "b", "round")
    last = merges.agg(F.max("round")).first()[0] or 1
    groups = merges.where(F.col("round") == last).select(F.col("a").alias("node"), F.col("b").alias("leader"))
    for number in range(last - 1, 0, -1):
        later = groups.toDF("b", "_leader")
        groups = merges.where(F.col("round") == number).join(later, "b", "left").select(
            F.col("a").alias("node"), F.coalesce("_leader", "b").alias("leader"))
    return groups
