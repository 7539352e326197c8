"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a, b): node, component (its smallest node).

    Each step links the larger neighbours of a node to the smallest node it knows, then
    its smaller neighbours and itself to the smallest of them. The edges become stars
    around the smallest nodes after a number of steps that grows with the logarithm of
    the longest path; their number never grows. Nodes with no edge to another node
    are not listed.
    """
    pairs = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs = stored(pairs.where("high != low").distinct(), "edges")
    state = None
    while True:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other"))
        both = both.unionAll(pairs.select("low", "high"))
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("root").alias("low"))
        large = large.distinct()
        least = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(least, "high")
        pairs = small.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = stored(pairs.unionAll(least.select("high", "root")).distinct(), "edges")
        before, state = state, pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
    members = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionAll(pairs.select("low", "low").distinct())
