"""Connected components of a large graph, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dtslens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, its smallest member, for the nodes of ``links`` (a, b).

    Each round merges every node into its smallest neighbour and keeps the links
    between what is left.  Nodes without a smaller neighbour stay; links vanish
    in a number of rounds that grows with the logarithm of the longest chain.
    NULL ends and links of a node with itself are ignored.
    """
    links = cut_lineage(links.select("a", "b").filter("a <> b").distinct())
    nodes = cut_lineage(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smaller = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("into")))
        nodes = cut_lineage(nodes.join(smaller.withColumnRenamed("a", "component"), "component", "left").select(
            "node", F.coalesce("into", "component").alias("component")))
        links = cut_lineage(
            links.join(smaller, "a").select("b", F.col("into").alias("left"))
            .join(smaller.withColumnRenamed("a", "b"), "b").select(F.col("left").alias("a"), F.col("into").alias("b"))
            .filter("a <> b").distinct())
    return nodes
