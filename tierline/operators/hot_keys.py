"""Joins in which one key may hold a large share of all rows.

Adaptive execution splits an oversized join partition only where both inputs
come straight from a shuffle. Here the other side is usually an aggregate, so
the rows of a hot key are spread before the join: a bounded sketch names the
keys that hold more than a small share of the rows, their rows are dealt to
several partitions by a hash of the row, and their partners are copied to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than one in so many rows; there can be no more hot keys than that.
HOT_SHARE = 200
#: Partitions that the rows of a hot key are dealt to.
SPREAD = 64


def hot_keys(df: DataFrame, key: str) -> Column:
    """Hashes of the keys with more than 1/HOT_SHARE of all rows, as one array that Spark computes when the query runs.

    The sketch keeps a fixed number of keys and never misses one that frequent.
    It may name others too, which are then spread without need."""
    counted = df.select(F.xxhash64(key).alias("h")).agg(F.expr(f"approx_top_k(h, {HOT_SHARE}, {100 * HOT_SHARE}) as top"), F.count(F.lit(1)).alias("n"))
    return counted.select(F.transform(F.filter("top", lambda t: t["count"] * HOT_SHARE > F.col("n")), lambda t: t["item"])).scalar()


def spread_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """`left.join(right, key, how)` for an inner or left join, with the rows of hot keys spread over many partitions."""
    if how not in ("inner", "left"):
        raise ValueError(f"cannot spread a join of type {how}")
    hot = F.array_contains(F.coalesce(hot_keys(left, key), F.array().cast("array<bigint>")), F.xxhash64(key))
    # Dealt by the row's content, so that a repeated task sends every row the same way.
    deal = F.pmod(F.xxhash64(*[left[f"`{c}`"] for c in left.columns]), F.lit(SPREAD))
    dealt = left.withColumn("_part", F.when(hot, deal).otherwise(0).cast("int"))
    copies = F.when(hot, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(right.withColumn("_part", F.explode(copies)), [key, "_part"], how).drop("_part")
