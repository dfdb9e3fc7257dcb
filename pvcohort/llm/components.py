"""Connected components of a link table, by alternating large and small stars.

Every round replaces links by links to the smallest neighbour, first for larger neighbours and
then for smaller ones, until each node points at the smallest node it can reach.  A round is
two aggregates and two equi-joins, so a hub with very many links is split like any skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvcohort.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest reachable node) of each node that is not itself a root.

    ``links`` has two bigint columns; null ends and links of a node to itself are ignored.
    """
    a, b = links.columns
    now = stored(links.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    mark = _mark(now)
    while mark[0]:
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x"))
                 .select("x.*").where("node != root").distinct())
        now, before = stored(small, "links"), mark
        mark = _mark(now)
        if mark == before:
            break
    return now


def _mark(links: DataFrame) -> tuple:
    """Number and checksum of the links: equal marks mean that a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
