"""Connected components by alternating star steps.

Each step hangs nodes onto the smallest neighbour they know, first the
larger neighbours, then the smaller ones.  The links shrink to one star per
component in a number of rounds that grows with the logarithm of the
longest chain; every round is two joins and is stored before the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.session import stored


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of ``links`` (columns a, b)."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = stored(links)
        seen = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _smaller_to_smallest(_larger_to_smallest(links))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
