"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipster.session import ensure_checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the least node among u and its neighbours, as ``least``."""
    least = edges.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's least neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the least of them."""
    near = _with_least(edges)
    moved = near.where("v > least").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(near.select("u", F.col("least").alias("v"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of the edges.

    ``edges`` has two long columns, ``a`` and ``b``; loops and repeats are ignored and
    no edges give no rows.  Rounds of large-star and small-star steps shrink every
    component to a star.  A round's edges are at most as many as the last one's, and
    are checkpointed, so a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        sign = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("sign")
        now = edges.agg(F.count("*").alias("edges"), sign).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = now
        edges = _small_star(_large_star(edges)).checkpoint()
