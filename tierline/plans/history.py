"""Commit history of the layered tables: the current chain of each table, the
last two commits an incremental read spans, the commits between two
snapshots, and how many bronze increments each downstream table has not
consumed yet.  Only current-ancestor commits count; the chain order comes
from parent links, never from commit times (which can tie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import utc_day
from tierline.operators.chains import chain_positions
from tierline.operators.ordered import running_sum
from tierline.sources.tables import read_table

BRONZE_TABLE = "bronze.giao_dich"


def current_commits(spark: SparkSession, folder: str) -> DataFrame:
    return (
        read_table(spark, folder, "snapshot_history")
        .where(F.col("is_current_ancestor"))
        .select("table_name", "snapshot_id", "parent_id", "made_current_at")
    )


def table_commit_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's current commit chain from its first snapshot, with position."""
    return chain_positions(current_commits(spark, folder), "snapshot_id", "parent_id", ["table_name"]).select(
        "table_name", "snapshot_id", "parent_id", "made_current_at", "position"
    )


TABLE_COMMIT_LINEAGE_SQL = """
WITH RECURSIVE cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor),
chain AS (
  SELECT table_name, snapshot_id, parent_id, made_current_at, 1::BIGINT AS position FROM cur WHERE parent_id IS NULL
  UNION ALL
  SELECT c.table_name, c.snapshot_id, c.parent_id, c.made_current_at, chain.position + 1
  FROM cur c JOIN chain ON c.parent_id = chain.snapshot_id AND c.table_name = chain.table_name
)
SELECT * FROM chain
"""


def heads(commits: DataFrame) -> DataFrame:
    """Commits that are no other commit's parent (within the same table)."""
    parents = commits.select("table_name", F.col("parent_id").alias("snapshot_id")).where(F.col("snapshot_id").isNotNull())
    return commits.join(parents, ["table_name", "snapshot_id"], "left_anti")


def latest_two_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Each table's head commit (rank 1) and the head's parent (rank 2)."""
    commits = current_commits(spark, folder)
    head = heads(commits)
    parent = commits.join(
        head.select("table_name", F.col("parent_id").alias("snapshot_id")), ["table_name", "snapshot_id"], "left_semi"
    )
    cols = ["table_name", "rank", "snapshot_id", "parent_id", "made_current_at"]
    return head.withColumn("rank", F.lit(1)).select(*cols).unionByName(parent.withColumn("rank", F.lit(2)).select(*cols))


LATEST_TWO_COMMITS_SQL = """
WITH cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor),
head AS (SELECT * FROM cur c WHERE NOT EXISTS (SELECT 1 FROM cur d WHERE d.table_name = c.table_name AND d.parent_id = c.snapshot_id))
SELECT table_name, 1 AS rank, snapshot_id, parent_id, made_current_at FROM head
UNION ALL
SELECT c.table_name, 2 AS rank, c.snapshot_id, c.parent_id, c.made_current_at
FROM cur c JOIN head h ON h.table_name = c.table_name AND h.parent_id = c.snapshot_id
"""


def commits_between(
    spark: SparkSession,
    folder: str,
    table_name: str = BRONZE_TABLE,
    after_id: int | None = None,
    through_id: int | None = None,
) -> DataFrame:
    """Commits of one table after ``after_id`` (exclusive) through
    ``through_id`` (inclusive) along its chain, with their distance from
    ``after_id``.  Defaults: the table's first snapshot and its head."""
    commits = current_commits(spark, folder).where(F.col("table_name") == table_name)
    ranked = chain_positions(commits, "snapshot_id", "parent_id", ["table_name"]).cache()
    lo_expr = F.min("position") if after_id is None else F.min(F.when(F.col("snapshot_id") == after_id, F.col("position")))
    hi_expr = F.max("position") if through_id is None else F.max(F.when(F.col("snapshot_id") == through_id, F.col("position")))
    # Two chain positions (scalars) are all that reach the driver.
    lo, hi = ranked.agg(lo_expr, hi_expr).first()
    keep = F.lit(False) if lo is None or hi is None else (F.col("position") > lo) & (F.col("position") <= hi)
    return ranked.where(keep).select(
        "snapshot_id", "made_current_at", (F.col("position") - F.lit(lo if lo is not None else 0)).cast("bigint").alias("steps")
    )


COMMITS_BETWEEN_SQL = """
WITH RECURSIVE cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor AND table_name = 'bronze.giao_dich'),
chain AS (
  SELECT snapshot_id, made_current_at, 0::BIGINT AS steps FROM cur WHERE parent_id IS NULL
  UNION ALL
  SELECT c.snapshot_id, c.made_current_at, chain.steps + 1 FROM cur c JOIN chain ON c.parent_id = chain.snapshot_id
)
SELECT * FROM chain WHERE steps > 0
"""


def layer_commit_lag(spark: SparkSession, folder: str) -> DataFrame:
    """For each downstream table: its last commit time and how many bronze
    commits came strictly after it (increments waiting to be consumed).

    Bronze commits and each table's last-commit marker are merged into one
    stream in descending time order (markers first among equal times), and a
    running count of bronze commits gives the answer at each marker."""
    commits = current_commits(spark, folder).where(F.col("parent_id").isNotNull())
    last = (
        commits.where(F.col("table_name") != BRONZE_TABLE)
        .groupBy("table_name")
        .agg(F.max("made_current_at").alias("last_commit_at"))
    )
    bronze = commits.where(F.col("table_name") == BRONZE_TABLE).select(
        F.lit(None).cast("string").alias("table_name"),
        F.col("made_current_at").alias("_t"),
        F.lit(1).alias("_bronze"),
        F.col("snapshot_id").alias("_tie"),
    )
    markers = last.select(
        "table_name", F.col("last_commit_at").alias("_t"), F.lit(0).alias("_bronze"), F.lit(None).cast("bigint").alias("_tie")
    )
    merged = bronze.unionByName(markers)
    counted = running_sum(
        merged,
        [F.desc("_t"), F.asc("_bronze"), F.asc("table_name"), F.asc("_tie")],
        -F.unix_date(utc_day("_t")),
        "_bronze",
        "_after",
    )
    return counted.where(F.col("_bronze") == 0).select(
        "table_name", F.col("_t").alias("last_commit_at"), F.col("_after").cast("bigint").alias("waiting")
    )


LAYER_COMMIT_LAG_SQL = """
WITH cur AS (SELECT * FROM snapshot_history WHERE is_current_ancestor AND parent_id IS NOT NULL),
last AS (SELECT table_name, max(made_current_at) AS last_commit_at FROM cur WHERE table_name <> 'bronze.giao_dich' GROUP BY 1)
SELECT l.table_name, l.last_commit_at,
       (SELECT count(*) FROM cur b WHERE b.table_name = 'bronze.giao_dich' AND b.made_current_at > l.last_commit_at)::BIGINT AS waiting
FROM last l
"""


# ------------------------------------------------------------- load run history

#: Column of the report for each loaded table.
_LOADED = {"bronze.giao_dich": "bronze_rows", "silver.giao_dich": "silver_rows", "gold.fact_giao_dich": "fact_rows", "gold.dim_khach_hang": "customer_rows", "gold.dim_san_pham": "product_rows"}


def load_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per load run: start, end, batches, rows added to each table, and how it ended.

    A run with an unfinished row has no end. It is failed if any of its writes
    failed, with the error of the first, and unfinished if one never ended."""
    log = read_table(spark, folder, "load_log").dropDuplicates(["log_id"])
    ended = F.when(F.count("finished_at") == F.count(F.lit(1)), F.max("finished_at"))
    added = [F.coalesce(F.sum(F.when((F.col("outcome") == "ok") & (F.col("table_name") == table), F.col("rows_added"))), F.lit(0)).cast("long").alias(name) for table, name in _LOADED.items()]
    failed = F.min(F.when(F.col("outcome") == "failed", F.struct("log_id", "error")))
    outcome = F.when(failed.isNotNull(), "failed").when(F.count("outcome") < F.count(F.lit(1)), "unfinished").otherwise("ok")
    return log.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"), ended.alias("ended_at"), F.countDistinct("batch_id").alias("batches"), *added, outcome.alias("outcome"), failed["error"].alias("error")
    )


LOAD_RUN_HISTORY_SQL = f"""
WITH log AS (SELECT DISTINCT ON (log_id) * FROM load_log)
SELECT run_id, min(started_at) AS started_at, CASE WHEN bool_and(finished_at IS NOT NULL) THEN max(finished_at) END AS ended_at,
       count(DISTINCT batch_id)::BIGINT AS batches,
       {", ".join(f"COALESCE(sum(rows_added) FILTER (WHERE outcome = 'ok' AND table_name = '{t}'), 0)::BIGINT AS {n}" for t, n in _LOADED.items())},
       CASE WHEN bool_or(outcome = 'failed') THEN 'failed' WHEN bool_or(outcome IS NULL) THEN 'unfinished' ELSE 'ok' END AS outcome,
       arg_min(error, log_id) FILTER (WHERE outcome = 'failed' AND error IS NOT NULL) AS error
FROM log GROUP BY run_id
"""
