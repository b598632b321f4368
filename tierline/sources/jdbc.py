"""The operational source over JDBC.

Only rows newer than the mark are read: the cursor predicate is a column
filter, so Spark sends it to the database as a WHERE clause instead of
pasting the mark into SQL text.  With partition bounds, the read is split
into ``num_partitions`` range queries on a numeric column and runs in
parallel on the executors; without them it is a single query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.ranges import range_bounds, range_predicates
from tierline.plans.extract import newer_than


def read_source(
    spark: SparkSession,
    url: str,
    table: str,
    cursor: str,
    mark: str | None,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """All columns of the source rows whose ``cursor`` is after ``mark``."""
    props = dict(properties or {})
    if partition_column:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return newer_than(df, cursor, mark)


def read_in_ranges(spark: SparkSession, url: str, table: str, key: str, ranges: int = 16, properties: dict[str, str] | None = None) -> DataFrame:
    """The whole table, read in parallel by ranges of a numeric key that hold about equally many rows.

    A first query reads the key column alone to find the ranges. Rows without a key are read apart."""
    props = dict(properties or {})
    bounds = range_bounds(spark.read.jdbc(url, table, properties=props).select(key), key, ranges)
    return spark.read.jdbc(url, table, predicates=range_predicates(key, bounds), properties=props)
