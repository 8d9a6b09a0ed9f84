"""Connected components by alternating stars, for graphs with very large hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) but the roots; the root is a component's smallest node.

    Each step links neighbours to the smallest node known around them, larger
    neighbours first, then smaller ones. Only links travel, one row each.
    """
    links = stored(_pointing_down(edges), "components")
    before = None
    while before != (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()):
        before = now
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "components")
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(_pointing_down(larger), "components")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "components")
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = stored(_pointing_down(smaller), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pointing_down(edges: DataFrame) -> DataFrame:
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.distinct()
