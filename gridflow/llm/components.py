"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected ``(a, b)`` edges;
    a component is named by its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest neighbour, until the edges are stars. A hub costs no more than
    its edges, as only minimums are grouped. Rounds grow with the logarithm of
    the longest path; each is written to the shared folder.
    """
    edges = stage(edges.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest)
        edges = stage(small.where("a <> b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
