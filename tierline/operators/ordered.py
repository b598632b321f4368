"""Running aggregates along a total order, computed bucket by bucket.

Like :mod:`tierline.operators.sequence`, the order is split into coarse
buckets that never decrease along it (e.g. the day of a leading timestamp);
each (partition, bucket) is handled by its own window task, and only one
summary row per (partition, bucket) is ordered across buckets.  A hot
partition key (one service, one table) is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    order: list[str],
    bucket: Column,
    value: Column | str,
    name: str,
    partition: list[str] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over the rows of the same
    ``partition`` up to this row in ``order`` (strictly earlier rows unless
    ``inclusive``); NULL when there is none or all are NULL."""
    partition = partition or []
    val = F.col(value) if isinstance(value, str) else value
    keyed = df.withColumn("_bucket", bucket).withColumn("_value", val)
    per_bucket = keyed.groupBy(*partition, "_bucket").agg(F.max("_value").alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*partition, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_carried"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    return (
        keyed.withColumn("_inside", F.max("_value").over(inside))
        .join(carried, [*partition, "_bucket"])
        .withColumn(name, F.greatest("_inside", "_carried"))
        .drop("_bucket", "_value", "_inside", "_carried")
    )


def running_sum(
    df: DataFrame,
    order: list[str | Column],
    bucket: Column,
    value: Column | str,
    name: str,
    partition: list[str] | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same
    ``partition`` up to and including this row in ``order``."""
    partition = partition or []
    val = F.col(value) if isinstance(value, str) else value
    keyed = df.withColumn("_bucket", bucket).withColumn("_value", val)
    per_bucket = keyed.groupBy(*partition, "_bucket").agg(F.sum("_value").alias("_bucket_sum"))
    earlier_buckets = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *partition, "_bucket", F.coalesce(F.sum("_bucket_sum").over(earlier_buckets), F.lit(0)).alias("_carried")
    )
    inside = Window.partitionBy(*partition, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.withColumn("_inside", F.sum("_value").over(inside))
        .join(carried, [*partition, "_bucket"])
        .withColumn(name, F.col("_inside") + F.col("_carried"))
        .drop("_bucket", "_value", "_inside", "_carried")
    )
