"""Connected components of a graph of any size, as a few rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.text import durable


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a and b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _gather_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them (edges run from larger to smaller)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    siblings = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return siblings.union(least).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b; non-null longs) can reach: columns node, root.

    Alternates two star operations until every node points straight at its
    root, which takes a number of rounds in the order of the logarithm of the
    graph's size. Each round works on single edges, so no neighbourhood is
    ever gathered in one task. Nodes without an edge to another are left out."""
    now = durable(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.toDF("node", "root")
        seen = state
        now = durable(_gather_smaller(_toward_smaller(now)))
