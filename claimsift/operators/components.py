"""Connected components of a link table, computed with joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.sources.storage import saved


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to a node's smallest neighbour: only those above the node, or it and those below."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    tied = both.join(least, "u").withColumn("m", F.least("m", "u"))
    if larger:
        return tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    below = tied.where("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return below.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of ``links(a, b)``; a component is named by its smallest node.

    Alternates tying larger and smaller neighbours to the smallest one until every node
    hangs directly on its component's smallest node, which takes few rounds even for long
    chains.  No task ever holds a whole component.  Nodes may be numbers or texts.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = saved(_stars(_stars(links, True), False), "links")
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
