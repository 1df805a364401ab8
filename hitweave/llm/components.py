"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitweave.llm.text import staged


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node (a to b), or only links from larger ones."""
    lower = links.union(links.select("b", "b"))
    return lower.groupBy("a").agg(F.min("b").alias("lo"), F.max("b").alias("hi")).where("lo < hi").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: columns node, component.

    ``links`` has columns a and b. Links are turned towards the smallest
    neighbour again and again (large-star and small-star steps) until every
    component is a star around its smallest node; the number of rounds grows
    with the logarithm of the longest path. Nodes without links to others
    have no row.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = staged(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        smallest = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "smallest")
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(large.where("a <> b").distinct(), "large_star")
        smallest = staged(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")
        small = links.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = staged(small.where("a <> b").distinct(), "small_star")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
