"""Dense row numbering in a total order, without funnelling rows into one task.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single partition.  Here rows are first numbered inside coarse buckets that
follow the order (for files: the day they were modified), and each bucket is
then shifted by the number of rows in all earlier buckets.  Only the small
per-bucket count table is ordered globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame,
    order: list[str],
    bucket: Column,
    name: str,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``name``: 1-based position of each row when sorted by ``order``
    (plus ``start - 1``).

    ``bucket`` must never decrease along ``order`` (for example the day of a
    leading timestamp column), and ``order`` must be unique per row.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (
        keyed.withColumn("_local", local)
        .join(offsets, "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_local") + start_col - F.lit(1)).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
