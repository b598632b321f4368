"""Versions of a state that changes over time, computed in time buckets.

A plain window over each key sorts all rows of a key in one task, which a key
with a large share of the rows does not survive. Here a window sees one bucket
of one key, and only a summary row of each bucket is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def state_versions(rows: DataFrame, key: str, order: list[str], state: list[str], at: Column, bucket: Column) -> DataFrame:
    """One row per longest run of a key's rows, sorted by ``order``, that are equal in ``state``.

    Returns the key, ``version`` (from 1), the state, ``valid_from`` (``at`` of the
    run's first row) and ``valid_to`` (that of the next run, NULL for the last).
    ``order`` must hold all columns of ``state`` and be unique for a key; ``at``
    and ``bucket`` must never decrease along it."""
    part = [key, "_bucket"]
    keyed = rows.select(key, *order, at.alias("valid_from"), bucket.alias("_bucket"))
    across, inside = Window.partitionBy(key).orderBy("_bucket"), Window.partitionBy(*part).orderBy(*order)

    last = keyed.groupBy(*part).agg(F.max(F.struct(*order)).alias("_last"))
    carried = last.select(*part, F.lag(F.struct(*[F.col(f"_last.{c}") for c in state])).over(across).alias("_carried"))
    before = keyed.withColumn("_before", F.lag(F.struct(*state)).over(inside)).join(carried, part)
    starts = before.where(~F.coalesce("_before", "_carried").eqNullSafe(F.struct(*state))).drop("_before", "_carried")

    totals = starts.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("valid_from").alias("_first"))
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"), F.lead("_first").over(across).alias("_next"))
    numbered = starts.withColumn("_place", F.row_number().over(inside)).withColumn("valid_to", F.lead("valid_from").over(inside))
    return numbered.join(offsets, part).select(
        key, (F.col("_offset") + F.col("_place")).alias("version"), *state, "valid_from", F.coalesce("valid_to", "_next").alias("valid_to")
    )
