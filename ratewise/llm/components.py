"""Connected components of a graph of links, by alternating star steps.

Each step hangs neighbours under the smallest node around them, so a chain shrinks by a
constant factor a step.  The links of one node stream through one task of a join, but are
never held in memory together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for linked nodes.

    ``links`` has two columns of one orderable type; nulls and self-links link nothing.
    """
    links = links.toDF("a", "b")
    links = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while (now := _checksum(links)) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "components")
    return (links.toDF("node", "component")
            .union(links.select("b", "b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Larger neighbours of each node go under the smallest node around it."""
    around = links.union(links.select("b", "a"))
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (around.join(least, "a").where("b > a and b != least")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Smaller neighbours of each node, and the node, go under the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (links.join(least, "a").where("b != least").select("b", "least")
            .union(least).toDF("a", "b").distinct())


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
