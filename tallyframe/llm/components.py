"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them; links run from large to small."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    rest = links.join(low, "a").where("b <> low").select(F.col("b").alias("a"), "low")
    return low.union(rest).distinct().toDF("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; a component is named by its smallest node.

    ``links`` has two columns of node ids, in either order; links of a node to itself count for
    nothing.  Large and small stars alternate (Kiveris et al., 2014), which needs a number of
    rounds that grows with the logarithm of the graph's size.  Each round aggregates and joins
    by node, so no component meets in one task, and is checkpointed.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where("a <> b").distinct().transform(checkpointed))
    seen = None
    while True:
        links = links.transform(_large_star).transform(_small_star).transform(checkpointed)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
