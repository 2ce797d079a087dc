"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.storage import keep


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one integer type; order and
    repeats do not matter, and an empty table gives an empty result.  Returns
    ``node`` and ``component`` for each node with a link to another node that
    is not itself the smallest of its component.

    Each pass hangs a node's neighbours under the smallest of them, first those
    above the node and then those below, until every component is one star
    around its smallest node.  Paths shrink geometrically, all state stays in
    tables, and each pass is kept in shared storage.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        links = keep(_hang_lower(_hang_higher(links)), "links")
        nodes = links.select(F.col("a").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            links.select("b", F.lit(0), F.lit(1))
        )
        state = nodes.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if state.where("below > 1 or (below = 1 and above = 1)").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _hang_higher(links: DataFrame) -> DataFrame:
    """Link the neighbours above each node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_lower(links: DataFrame) -> DataFrame:
    """Link each node, and its neighbours below, to the smallest of those neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
