"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank.sources.files import cut_lineage


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    ``larger`` moves the neighbours above the node, otherwise the node and
    its neighbours below it move.
    """
    down = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    around = down.union(links.select(F.col("b"), F.col("a"))) if larger else down
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    if larger:
        moved = around.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = (down.join(least, "node").where("near > least")
                 .select(F.col("near").alias("a"), F.col("least").alias("b"))
                 .union(least.select("node", "least")))
    return moved.where("a > b").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one link, to a smaller node, or only links to larger ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component's name is its smallest node.

    Alternates two star steps until each component is one star, which takes a
    number of steps that grows with the logarithm of the graph's size.  Links
    stay in Spark; each step is written to the shared folder, so lost
    executors never replay earlier steps.  Null ends and self-links are ignored.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    while not _all_stars(stars):
        stars = cut_lineage(_hook(_hook(stars, larger=True), larger=False))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
