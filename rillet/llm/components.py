"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.session import materialize


def components(pairs: DataFrame) -> DataFrame:
    """The least node that each node of ``pairs`` (low, high) is linked to over any path.

    That least node itself has no row.

    Alternates the large-star and small-star steps: each node hands its least
    neighbour to its larger ones, then to its smaller ones, until every
    component is a star around its least node.  Only links move, the number of
    steps grows with the logarithm of the graph's size, and each step's links
    are written to the shared checkpoint folder.  Links compress so well that
    Spark would take large tables of them for small ones and broadcast them, so
    the joins ask for a merge.
    """
    links = materialize(pairs.select(F.col("high").alias("node"), F.col("low").alias("to")))
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.join(least.hint("merge"), "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(least.hint("merge"), "node").where(F.col("to") != F.col("least"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")))
        links = materialize(small.union(least).distinct())
    return links.select("node", F.col("to").alias("component"))


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum over them, equal for equal sets."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
