"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adwarehouse.sources.checkpoints import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two integer columns; NULLs and self links are ignored, and
    nodes without links do not appear. Alternates large-star and small-star
    steps, which replace each node's links by links to its smallest neighbour
    until every component is a star around its smallest id. A hub's links are
    joined, never gathered, so adaptive execution can split them. Each step
    is checkpointed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    known = _content(edges)
    while known[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
                 .select(F.col("w").alias("u"), F.col("m").alias("v")).distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").union(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = materialize(small)
        now = _content(edges)
        if now == known:
            break
        known = now
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))


def _content(edges: DataFrame) -> tuple:
    """Number of links and a checksum over them, to see whether a step changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
