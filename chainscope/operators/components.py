"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.session import stored


def _state(links: DataFrame) -> tuple:
    """Tells two sets of links apart without comparing them row by row."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint); root is the smallest node reachable.

    Each round first ties the larger neighbours of a node to the smallest one,
    then the smaller ones.  Links never grow in number, chains shorten by a
    constant factor, and in the end each node is linked with its root alone.
    Minima combine map-side and are stored, so that adaptive execution can split
    the join of a node with very many links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low")), "lowest")
        tied = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        tied = stored(tied, "links")
        lowest = stored(tied.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        links = stored(tied.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
