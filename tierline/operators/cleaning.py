"""Silver cleaning rules.

A row is kept when none of its source columns is NULL, its price and total
are not NaN, and its total is strictly positive; then exact copies (equal in
every source column) inside one load batch collapse to one row.  Copies that
arrive in different batches both stay, as do rows that share a transaction
id but differ elsewhere.  Empty strings and +Infinity are values, not gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline import schemas
from tierline.functions import all_present

FLOAT_COLUMNS = [n for n, t in schemas.SOURCE_FIELDS if isinstance(t, (T.DoubleType, T.FloatType))]


def complete(columns: list[str] | None = None) -> Column:
    """No NULL in any column and no NaN in a floating-point one."""
    cols = columns or schemas.SOURCE_COLUMNS
    return all_present(cols, [c for c in FLOAT_COLUMNS if c in cols])


def positive(column: str = schemas.TOTAL) -> Column:
    """Strictly positive amount.  Guards NaN explicitly: Spark orders NaN above
    every number, so ``NaN > 0`` alone would be true."""
    return (F.col(column) > 0) & ~F.isnan(F.col(column))


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.where(complete(columns))


def keep_positive(df: DataFrame, column: str = schemas.TOTAL) -> DataFrame:
    return df.where(positive(column))


def distinct_rows(df: DataFrame, columns: list[str], within: list[str]) -> DataFrame:
    """One row per group equal in ``columns`` inside each ``within`` group.
    Planned as a partial (map-side) plus final hash aggregate, so a hot group
    of copies is collapsed before the shuffle."""
    return df.dropDuplicates(within + columns)


def clean(df: DataFrame, batch: list[str]) -> DataFrame:
    """The silver rules applied per batch (``batch`` names the batch columns)."""
    kept = keep_positive(drop_incomplete(df))
    return distinct_rows(kept, schemas.SOURCE_COLUMNS, batch)
