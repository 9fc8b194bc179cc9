"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.session import materialize


def _star(links: DataFrame, chosen: Column) -> DataFrame:
    """Link the chosen neighbours of every node, and the node, to the smallest of them all."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    joined = links.join(lowest, links["a"] == lowest["node"])
    return joined.where(chosen).select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable (``root``) for each ``node`` that has a link to another one.

    ``links`` has columns ``a`` and ``b``. Each round replaces links by ones to smaller nodes, in turn
    for the larger and for the smaller neighbours of every node, until only stars are left. The rounds
    grow with the logarithm of the longest chain. Links stay in tables; each round is written out, so
    that a lost executor costs one round at most.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _star(both, F.col("b") > F.col("a")).where("a != b").distinct()
        smaller = _star(links, F.lit(True)).unionByName(links.groupBy("a").agg(F.min("b").alias("b")))
        links = materialize(smaller.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
