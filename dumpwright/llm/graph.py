"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dumpwright.llm.common import staged


def both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("low", "high")).toDF("u", "v")


def to_smallest(near: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node u to the smallest node among them and u.

    The smallest neighbour is an aggregate that combines before its shuffle,
    so a node with very many links is never gathered in one task.
    """
    least = near.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    joined = near.join(least, F.col("u") == F.col("w"))
    if only_larger:
        made = joined.where("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
    else:
        made = joined.select(F.col("v").alias("high"), F.col("m").alias("low")).union(
            least.select(F.col("w").alias("high"), F.col("m").alias("low")))
    return made.where("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    ``links`` has two columns of one orderable type. Links alternately move to
    the smallest neighbour of their larger and of their smaller ends, until
    every component is a star around its smallest node. The number of rounds
    grows with the logarithm of the longest path. Each round is written to the
    shared folder.
    """
    a, b = links.columns
    stars = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high != low").distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.toDF("node", "component").union(stars.select("low", "low").distinct())
        before = state
        large = to_smallest(both_ways(stars), only_larger=True)
        stars = staged(to_smallest(large.toDF("u", "v"), only_larger=False), "links")
