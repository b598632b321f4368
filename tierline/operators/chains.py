"""Positions along parent -> child chains (commit histories) by pointer jumping.

Every node starts pointing at its parent; each round replaces a node's
pointer by its pointer's pointer and adds up the distance, so a chain of
length L is ranked in about log2(L) equi-joins, with no ordering of all nodes
in one task.  Each round is checkpointed to the session's shared checkpoint
folder so the plan does not grow with the number of rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.session import shared_root


def chain_positions(nodes: DataFrame, node: str, parent: str, group: list[str]) -> DataFrame:
    """Add ``position`` (1 for a root) to every node reachable from a root.

    ``nodes`` must hold one row per ``node`` id within ``group``; a root has a
    NULL ``parent``.  Nodes whose parent is missing from ``nodes`` (or whose
    ancestor's is) are not reachable from a root and are left out.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    keys = [*group, node]
    parents = nodes.select(*group, F.col(node).alias("_pid"))
    # Link each node to its parent; a non-NULL parent that is not a node breaks the chain.
    linked = nodes.select(*keys, F.col(parent).alias("_next")).alias("n").join(
        parents.alias("p"),
        [F.col(f"n.{g}") == F.col(f"p.{g}") for g in group] + [F.col("n._next") == F.col("p._pid")],
        "left",
    )
    state = linked.select(
        *[F.col(f"n.{k}").alias(k) for k in keys],
        F.col("n._next").alias("_next"),
        F.when(F.col("n._next").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("_dist"),
        (F.col("n._next").isNotNull() & F.col("p._pid").isNull()).alias("_broken"),
    ).checkpoint()

    # After r rounds every chain of up to 2**r links is ranked, so
    # ceil(log2(nodes)) + 1 rounds suffice; nodes still linked then lie on a cycle.
    total = state.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for _ in range(rounds):
        if state.where(F.col("_next").isNotNull() & ~F.col("_broken")).limit(1).count() == 0:
            break
        hop = state.select(
            *[F.col(g).alias(f"_h_{g}") for g in group],
            F.col(node).alias("_h_id"),
            F.col("_next").alias("_h_next"),
            F.col("_dist").alias("_h_dist"),
            F.col("_broken").alias("_h_broken"),
        )
        cond = [F.col(g) == F.col(f"_h_{g}") for g in group] + [F.col("_next") == F.col("_h_id")]
        state = (
            state.join(hop, cond, "left")
            .select(
                *keys,
                F.when(F.col("_next").isNull(), F.lit(None)).otherwise(F.col("_h_next")).alias("_next"),
                (F.col("_dist") + F.coalesce(F.col("_h_dist"), F.lit(0))).alias("_dist"),
                (F.col("_broken") | F.coalesce(F.col("_h_broken"), F.lit(False))).alias("_broken"),
            )
            .checkpoint()
        )

    ranked = state.where(~F.col("_broken") & F.col("_next").isNull()).select(*keys, (F.col("_dist") + 1).alias("position"))
    return nodes.join(ranked, keys)
