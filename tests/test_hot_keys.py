"""Joins with half of all rows on one key."""

import pytest
from pyspark.sql import functions as F

from tierline.operators.hot_keys import spread_join
from tierline.operators.star import with_attributes


@pytest.fixture
def large_tables(spark):
    """Treat small tables as if they were too large to broadcast, and partitions above 20 kB as oversized."""
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def rows(spark):
    id = F.col("id")
    return spark.range(100_000).select(F.when(id % 2 == 0, 1).when(id % 1001 == 0, None).otherwise(id % 5000).cast("long").alias("k"), id.alias("ma_giao_dich"))


def sizes(joined):
    """Rows that each task puts out. Reads the joined column too, without which Spark would leave out the join."""
    tasks = joined.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("n"), F.max(joined.columns[-1]))
    return sorted(r.n for r in tasks.collect())


def test_star_join_splits_a_hot_customer(spark, large_tables):
    facts = rows(spark)
    members = facts.where("k is not null").groupBy("k").agg((F.min("k") * 2).alias("name"))
    joined = with_attributes(facts, members, "k", ["name"])
    assert joined.where("name is distinct from k * 2").count() == 0 and joined.count() == 100_000
    tasks = sizes(joined)
    plain = sizes(facts.join(members, "k", "left"))
    assert len(tasks) > 4 and max(tasks) <= 4 * tasks[len(tasks) // 2] and max(tasks) < max(plain) / 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_a_plain_join(spark, large_tables, how):
    left = rows(spark)
    right = left.where("k % 3 <> 0 or k is null").groupBy("k").agg(F.count("*").alias("n"))
    found, plain = spread_join(left, right, "k", how), left.join(right, "k", how)
    assert found.columns == plain.columns and found.exceptAll(plain).isEmpty() and found.count() == plain.count()
    tasks = sizes(found)
    assert len(tasks) > 4 and max(tasks) < 30_000
    assert spread_join(left.limit(0), right, "k", how).count() == 0


def test_other_joins_are_refused(spark):
    with pytest.raises(ValueError):
        spread_join(rows(spark), rows(spark), "k", "right")
