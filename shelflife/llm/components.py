"""Connected components of a graph given by its links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Each round maps every node to the smallest node next to it, follows that one once more, and
    replaces the links by links between the nodes mapped to, so that few rounds remain even for
    long chains. All steps are joins and grouped minima; no component is gathered in one place.
    """
    mapped = []
    ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    left = stored(links.where("a <> b").select(*ends).distinct(), "links", most_rows=links.count())
    n = left.count()
    most_nodes = 2 * n
    while n:
        both = left.union(left.select("b", "a"))
        nearest = stored(both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("b")), "nearest-nodes", most_rows=2 * n)
        further = nearest.select(F.col("a").alias("b"), F.col("b").alias("c"))
        step = stored(nearest.join(further, "b").select("a", F.col("c").alias("b")), "node-steps", most_rows=2 * n)
        mapped.append(step)
        start, end = step.select("a", F.col("b").alias("c")), step.select(F.col("a").alias("b"), F.col("b").alias("d"))
        moved = left.join(start, "a").join(end, "b").where("c <> d")
        left = stored(moved.select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links", most_rows=n)
        n = left.count()

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        after = step.select(F.col("a").alias("b"), F.col("b").alias("c"))
        return found.join(after, "b", "left").select("a", F.coalesce("c", "b").alias("b"))

    found = reduce(follow, mapped) if mapped else left
    return stored(found.select(F.col("a").alias("node"), F.col("b").alias("component")), "components", most_rows=most_nodes)
