"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundhum.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node reachable) for every node of ``links`` (a, b).

    Each round hangs every node's neighbours under the smallest of them, first
    the larger neighbours and then the smaller, until only stars remain.  No
    round gathers a component in one task: all groupings are pre-aggregated
    minima, and the number of links never grows.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    while True:
        edges = stored(edges, "links")
        ends = edges.select("u", F.explode(F.array("u", "v")).alias("node"))
        above = F.sum((F.col("node") == F.col("u")).cast("int"))
        tangled = ends.groupBy("node").agg(above.alias("above"), F.count(F.lit(1)).alias("n")).where(
            "above > 1 or above = 1 and n > 1")
        if tangled.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = (both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.where("m < u").select("u", F.col("m").alias("v"))).where("u > v").distinct())
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
