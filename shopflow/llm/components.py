"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest one, itself included (large star)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.join(least, "a").where("b > a").select("b", "least").toDF("a", "b")


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (small star)."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    joined = down.join(least, "a")
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that is not the smallest of its component, from links (a, b) of numbers.

    The component is its smallest node. Links are replaced until each node
    hangs directly on the smallest one it can reach, which takes a number of
    steps that grows with the logarithm of the graph, whatever its shape. No
    task needs all neighbours of a node at once.
    """
    links, before = links.select("a", "b").where("a <> b").distinct(), None
    while True:
        links = stored(_smaller_to_smallest(_to_smallest(links)), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "component")
        before = state
