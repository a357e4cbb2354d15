"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brindle.llm.corpus import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph ``links`` (a, b), two columns of one
    type: one row (node, component) per node with a link, the component being
    its smallest node.

    Each turn points every neighbour of a node to the smallest one around
    (first the larger neighbours, then the smaller ones), until all nodes of a
    component point to one.  The number of turns grows with the logarithm of
    the longest path.  No neighbourhood is gathered: minima are aggregated and
    joined back, so a node may have any number of links."""
    def both(df: DataFrame) -> DataFrame:
        return df.union(df.select("b", "a"))

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # Larger neighbours of each node point to the smallest node around it.
        around = both(links)
        least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .distinct())
        # Then smaller neighbours, and the node itself, point to the smallest.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select("a", F.col("least").alias("b"))).distinct())
        links = saved(smaller, "components")
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
