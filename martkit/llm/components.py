"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach: columns node, component.

    ``links`` holds the columns a and b. Each turn hangs a node's larger neighbours, then the
    node's smaller ones, below the smallest neighbour, until every component is a star.
    This takes about the logarithm of the longest path in turns, and a node's neighbours are
    only ever aggregated or joined, never gathered in one row.
    """
    edges = staged(links.where("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    state = None
    while True:
        both = edges.unionAll(edges.selectExpr("b a", "a b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").selectExpr("b a", "m b").where("a != b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        lowered = edges.join(least, "a")
        edges = staged(lowered.selectExpr("b a", "m b").where("a != b").unionAll(least.selectExpr("a", "m b")).distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    tips = edges.selectExpr("a node", "b component")
    return tips.unionAll(tips.selectExpr("component node", "component").distinct())
