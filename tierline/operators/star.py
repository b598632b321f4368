"""Star-schema operators: the fact projection and insert-only dimensions.

A dimension member is represented by one silver row: the one from the first
batch that holds the key, and within it the earliest by date, time and
transaction id, then every other source column ascending (text compares by
code point, which is how Spark orders UTF-8 strings).  The choice is an
aggregate (``min`` over a struct), so it is deterministic under any
partitioning and a hot key is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline import schemas


def project_fact(silver: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One fact per silver row: ids, date, time, descriptors and measures."""
    return silver.select(*schemas.FACT_COLUMNS, *(extra or []))


def first_members(
    silver: DataFrame,
    key: str,
    attributes: list[str],
    batch_order: list[str],
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key with the attributes of its representative row.

    ``batch_order`` are the columns ordering batches (e.g. ``batch_id`` or
    ``modified_at, file_path``); ``keep`` are extra columns of the chosen row
    to return (e.g. the batch it came from).
    """
    keep = keep or []
    order = list(dict.fromkeys(batch_order + schemas.FIRST_ROW_ORDER))
    # Rows that agree up to the last wanted column give the same member, so the columns after it need not be read.
    wanted = {c for c in attributes + keep if c != key}
    fields = list(dict.fromkeys(order[: max((at + 1 for at, c in enumerate(order) if c in wanted), default=1)] + attributes + keep))
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_first")
    return (
        silver.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col(f"_first.{c}").alias(c) for c in attributes + keep if c != key])
    )


def customer_members(silver: DataFrame, batch_order: list[str], keep: list[str] | None = None) -> DataFrame:
    return first_members(silver, schemas.CUSTOMER_KEY, schemas.CUSTOMER_COLUMNS, batch_order, keep)


def product_members(silver: DataFrame, batch_order: list[str], keep: list[str] | None = None) -> DataFrame:
    return first_members(silver, schemas.PRODUCT_KEY, schemas.PRODUCT_COLUMNS, batch_order, keep)


def unseen(members: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Members whose key has no row in the dimension (exact key match)."""
    known = dimension.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull())
    return members.join(known, members[key] == known["_known"], "left_anti")


def with_attributes(facts: DataFrame, members: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Attach dimension attributes to facts by key.

    One customer, such as the account for walk-in sales, can hold a large part
    of all facts. Adaptive execution splits the rows of such a key, but only if
    both sides are shuffled for the join; members summed up by their key would
    not be. The key's hash as a second condition has them shuffled again,
    which costs little, as there is one row per member."""
    side = members.select(F.col(key).alias("_key"), *[c for c in attributes if c != key])
    same = (F.col(key) == F.col("_key")) & (F.xxhash64(key) == F.xxhash64("_key"))
    return facts.join(side, same, "left").drop("_key")
