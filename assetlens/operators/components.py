"""Connected components of a graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Every node hangs under one smaller node at most, and none of those hangs under another."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")),
    )))
    counts = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return counts.filter("above + below > 1 and above > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, from edges ``a``, ``b``.

    Nodes may be numbers or strings, which compare by code points. Alternating
    large-star and small-star steps hang every node under smaller ones until
    only stars remain. Each step is a minimum per node, combined before the
    shuffle, and a join; no task ever holds a whole neighbourhood. A node whose
    only edge is a loop is its own root.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    )
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = materialize(large.filter("a != b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.filter("a != b").distinct())
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
