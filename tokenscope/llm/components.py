"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tokenscope.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one ordered type, the ends of each link; their direction,
    repeated links and links from a node to itself don't matter. Returns ``node`` and
    ``component``, one row per node that has a link to another node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node it knows, until nothing changes; a chain of n nodes takes about log n rounds. All
    rounds run on tables in the shared work folder, so lost executors cost one round at most.
    """
    one, other = links.columns
    links, before = _written(links.select(F.least(one, other).alias("low"), F.greatest(one, other).alias("high")))
    while True:
        either = links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = either.groupBy("low").agg(F.least("low", F.min("high")).alias("least"))
        links = either.join(least, "low").where("high > low").select(F.col("least").alias("low"), "high")
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        down = links.join(least, "high").select(F.col("least").alias("low"), F.col("low").alias("high"))
        links, now = _written(down.unionByName(least.select(F.col("least").alias("low"), "high")))
        if now == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now


def _written(links: DataFrame) -> tuple[DataFrame, dict]:
    """The different links between two nodes, written down, and figures that change when they do."""
    seen = Observation()
    links = links.where("low < high").distinct().observe(
        seen, F.count(F.lit(1)).alias("links"), F.expr("bit_xor(xxhash64(low, high))").alias("content"))
    return materialize(links, "links"), seen.get
