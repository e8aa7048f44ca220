"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulpline.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """Each node of `links` (long columns a, b) with the smallest node it can reach.

    Returns (node, component).  Alternates two steps until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to its
    smallest neighbour.  A node's links are never gathered: only their minimum
    is aggregated and joined back, so a node with very many links stays cheap.
    The number of steps grows with the logarithm of the longest chain.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, state = save(pairs, "links"), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (pairs.select(F.col("a").alias("v"), F.col("b").alias("a")).join(least, "a")
                 .select(F.col("v").alias("a"), F.col("m").alias("b")))
        # The link from a node that is not the smallest itself must survive.
        large = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = (small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).distinct())
        pairs = save(small, "links")
        now = pairs.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
