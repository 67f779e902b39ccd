"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.shared import written


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, component`` for a table of links ``a, b``.

    Alternates two steps until nothing changes. Every node hands its larger
    neighbours its smallest neighbour, then its smaller ones; each link thereby
    moves towards the smallest node of its component, which takes a number of
    steps logarithmic in the size of the component. A node's neighbours are only
    ever reduced to their minimum and joined back, never gathered. Each step is
    written to the shared folder. Links of a node with itself are allowed.
    """
    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (
            large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b"))).where("a != b").distinct()
        )
        current = written(small, "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
