"""Connected components of a graph given as an edge table, by repeated star contraction.

Each round links every node to the smallest node it sees, first with its larger neighbours, then
with its smaller ones.  Rounds are joins and partial minimums, so a node with very many edges is
never gathered in one task, and nothing but two numbers a round reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (columns ``a`` and ``b``) with the smallest node of its component.

    Returns ``node`` and ``component``, one row for each node that has an edge to another node.
    Repeated edges, loops and null ends are harmless; no edges give no rows.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = now
        if not now[0]:
            break
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = cut_lineage(small.union(lowest).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
