"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvault.llm.common import settle


def _pointed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end; loops dropped."""
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a <> b").distinct()


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only the
    smaller neighbours are looked at, and they move together with the node itself.
    """
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    lowest = settle(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")), "lowest")
    moved = around.join(lowest, "a")
    if both_ways:
        return _pointed(moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
    own = lowest.select("a", F.col("low").alias("b"))
    return _pointed(moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, both long): root is the smallest node reachable.

    Alternates two star steps until the links no longer change. Every step works on
    tables of links, so no component has to fit into one task, and the number of steps
    grows with the logarithm of the longest path. Nodes without links are not returned.
    """
    now, mark = settle(_pointed(links), "links"), None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark or not found[0]:
            break
        mark = found
        now = settle(_star(settle(_star(now, both_ways=True), "links"), both_ways=False), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
