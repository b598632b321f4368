"""Ranges of a numeric key that hold about equally many rows.

The bounds come from a quantile sketch, so nobody has to know the keys. They
split a table for a parallel read or write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, key: str, ranges: int) -> list[int]:
    """Ascending keys at which a new range begins; the first range lies below the first of them.

    Makes at most ``ranges`` ranges, none of them empty. A range holds its share
    of the rows, give or take a hundredth of it, and at most the rows of one key
    more. Reads only the key column, twice."""
    if ranges < 1:
        raise ValueError("at least one range is needed")
    if ranges == 1:
        return []
    shares = [k / ranges for k in range(1, ranges)]
    marks = df.agg(F.percentile_approx(key, shares, max(10_000, 200 * ranges))).first()[0] or []
    # The sketch keeps keys as doubles, which large ones do not fit: begin each range at its least actual key.
    found = df.where(F.col(key).isNotNull()).groupBy(range_number(key, sorted(set(marks)))).agg(F.min(key).alias("least"))
    return sorted(r.least for r in found.collect())[1:]


def range_number(key: str, bounds: list[int]) -> Column:
    """Number of the range that a key falls in, from 1; 0 for NULL."""
    passed = F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>"), lambda b: b <= F.col(key))
    return F.when(F.col(key).isNull(), 0).otherwise(F.size(passed) + 1)


def range_predicates(key: str, bounds: list[int]) -> list[str]:
    """SQL conditions, one for each range and one for NULL keys; every row meets exactly one."""
    if not bounds:
        return [f"{key} IS NOT NULL", f"{key} IS NULL"]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in zip(bounds, bounds[1:])]
    return [f"{key} < {bounds[0]}", *inner, f"{key} >= {bounds[-1]}", f"{key} IS NULL"]
