"""Incremental loads: landing zone -> bronze -> silver -> gold.

One run does, in order:

1. **Plan.**  Loadable landed files that are not in the ledger are numbered as
   new batches (after the highest batch id so far, in order of modified_at,
   then path) and written to the ledger *before* any of their data.  Data
   objects that are not loadable are reported and never recorded, so they
   stay pending.
2. **Load every pending batch of every table**, each table in one job over all
   its pending batches: bronze (rows of the batch's file), silver (cleaned per
   batch), the two dimensions (new keys only), then the fact table.  A table's
   pending batches are the recorded batches it has not logged.
3. After each table's data write, one load-log row per (table, batch), all in one file.

Each data write replaces exactly the part that an earlier attempt of the same load
wrote, and the dimensions compare only with earlier loads, so a run stopped after
any write and started again ends with the same tables as an uninterrupted
run.  A second run with nothing new adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.layers import InjectedFailure, Layers
from tierline.operators.cleaning import clean
from tierline.operators.files import data_files, loadable_files, loadable_flag, number_batches, unrecorded
from tierline.operators.star import customer_members, product_members, project_fact, unseen
from tierline.plans.monitoring import append_status
from tierline.session import new_work_folder, shared_root
from tierline.sources.landing import Landing, TableLanding
from tierline.sources.tables import file_ledger, landed_rows, landing_objects, read_table

BID = schemas.BATCH_ID
STAGES = [L.BRONZE, L.SILVER, L.CUSTOMERS, L.PRODUCTS, L.FACT]
SUMMARY_SCHEMA = "table_name string, batches bigint, rows_added bigint"
# Batch id under which rows loaded before this lakehouse's own history are kept.
PRIOR_BATCH = 0


@dataclass
class LoadReport:
    """What one run did: per-table batches and rows added, and the landed
    data objects it rejected (they stay pending for the next run)."""

    summary: DataFrame
    rejected: DataFrame
    added: dict[str, tuple[int, int]]


def sorted_for_write(df: DataFrame, key: str) -> DataFrame:
    """Range-partition by (key, batch) and sort inside each task, so every file
    written is in ascending key order, whatever number of batches it holds."""
    return df.repartitionByRange(key, BID).sortWithinPartitions(key, BID)


def pending_by_table(layers: Layers, tables: list[str]) -> dict[str, tuple[int, int] | None]:
    """For each table, the first and last recorded batch that it has not logged yet; None if it has all.

    Every load takes in all batches that are due and logs them at once, so the
    pending ones are always those after the last logged. Tables run in order within
    a run, so whatever a table's upstream has not finished yet, it finishes first."""
    last = layers.read(L.LEDGER).agg(F.max(BID)).first()[0] or PRIOR_BATCH
    log = layers.read(L.LOAD_LOG).where((F.col("status") == "ok") & F.col("table_name").isin(tables))
    done = {r.table_name: r.done for r in log.groupBy("table_name").agg(F.max(BID).alias("done")).collect()}
    firsts = {t: done.get(t, PRIOR_BATCH) + 1 for t in tables}
    return {t: (first, last) if first <= last else None for t, first in firsts.items()}


def _in(batches: tuple[int, int]):
    return F.col(BID).between(*batches)


def load_history(layers: Layers, table: str) -> DataFrame:
    """A table's completed loads: batch, parent (the batch loaded before it),
    load time and rows; the window runs over one table's log only."""
    log = (
        layers.read(L.LOAD_LOG)
        .where((F.col("table_name") == table) & (F.col("status") == "ok"))
        .groupBy("table_name", BID)
        .agg(F.min("loaded_at").alias("loaded_at"), F.max("row_count").alias("row_count"))
    )
    parent = F.lag(BID).over(Window.partitionBy("table_name").orderBy(BID))
    return log.withColumn("parent_batch", parent)


def latest_loads(layers: Layers, table: str, k: int = 2) -> DataFrame:
    """The ``k`` newest loads of a table (a distributed take-ordered)."""
    return load_history(layers, table).orderBy(F.desc("loaded_at"), F.desc(BID)).limit(k)


def read_increment(df: DataFrame, after: int, through: int) -> DataFrame:
    """Rows of batches in (after, through]; files of other loads hold no such
    ``batch_id``, so only their footers are read."""
    return df.where((F.col(BID) > after) & (F.col(BID) <= through))


def build_bronze(layers: Layers, landing: Landing, batches: tuple[int, int]) -> DataFrame:
    files = layers.read(L.LEDGER).where(_in(batches)).select("path", BID)
    # Spark cannot tell how many rows the files hold, and might else send these to every task instead of the list.
    rows = landing.rows(files).join(F.broadcast(files.withColumnRenamed("path", schemas.FILE_PATH)), schemas.FILE_PATH)
    return sorted_for_write(rows, schemas.TRANSACTION_ID)


def build_silver(layers: Layers, batches: tuple[int, int]) -> DataFrame:
    bronze = layers.read(L.BRONZE).where(_in(batches)).select(*schemas.SOURCE_COLUMNS, BID)
    # Copies agree in transaction and batch, so each range holds all copies of its rows and one shuffle does for both steps.
    ranges = bronze.repartitionByRange(schemas.TRANSACTION_ID, BID)
    return clean(ranges, [BID]).sortWithinPartitions(schemas.TRANSACTION_ID, BID)


def build_dimension(layers: Layers, table: str, batches: tuple[int, int]) -> DataFrame:
    """New members of the pending batches: each key's representative row from
    the first pending batch holding it, unless a dimension row of an earlier
    load already has the key (a retry never sees its own output)."""
    silver = layers.read(L.SILVER).where(_in(batches))
    members = customer_members if table == L.CUSTOMERS else product_members
    key = schemas.CUSTOMER_KEY if table == L.CUSTOMERS else schemas.PRODUCT_KEY
    new = members(silver, [BID], keep=[BID])
    earlier = layers.read_loads(table).where(F.col(L.LOAD) < batches[0])
    return sorted_for_write(unseen(new, earlier, key), key)


def build_fact(layers: Layers, batches: tuple[int, int]) -> DataFrame:
    silver = layers.read(L.SILVER).where(_in(batches))
    return sorted_for_write(project_fact(silver, [BID]), schemas.TRANSACTION_ID)


def plan_new_batches(layers: Layers, landing: Landing, run_ts: datetime) -> DataFrame:
    """Record new loadable files in the ledger as numbered batches; return the
    rejected data objects (not loadable, not recorded)."""
    ledger = layers.read(L.LEDGER)
    objects = landing.objects(ledger)
    bad_ends = unrecorded(data_files(objects).where(~loadable_flag(objects)), ledger, "path").select(
        "path", "size_bytes", "modified_at", F.lit("not a complete Parquet file").alias("problem")
    )
    candidates = landing.screen(unrecorded(loadable_files(objects), ledger, "path").select("path", "size_bytes", "modified_at"))
    # Not cached: a later run would be given this run's listing, since Spark takes both for the same plan.
    shared_root(layers.spark)
    candidates = candidates.checkpoint()
    rejected = bad_ends.unionByName(candidates.where(F.col("problem").isNotNull()))
    last = layers.read(L.LEDGER).agg(F.max(BID)).first()[0]
    start = (last if last is not None else PRIOR_BATCH) + 1
    new = number_batches(candidates.where(F.col("problem").isNull()).select("path", "modified_at"), start)
    if new.limit(1).count() > 0:
        layers.write(L.LEDGER, new.select("path", BID, F.lit(run_ts).cast("timestamp").alias("loaded_at")))
    return rejected


def load_table(layers: Layers, table: str, df: DataFrame, batches: tuple[int, int], run_ts: datetime) -> tuple[int, int]:
    """Write one table's rows for ``batches``, then its load-log rows, counted in
    the files written; returns (batches, rows added)."""
    layers.write(table, df, batches[0])
    counts = layers.read_loads(table).where(F.col(L.LOAD) == batches[0]).groupBy(BID).agg(F.count(F.lit(1)).alias("n"))
    due = layers.read(L.LEDGER).where(_in(batches)).select(BID).distinct()
    log = due.join(counts, BID, "left").select(
        F.lit(table).alias("table_name"), BID, F.lit(run_ts).cast("timestamp").alias("loaded_at"), F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"), F.lit("ok").alias("status")
    )
    layers.write(L.LOAD_LOG, log.coalesce(1))  # one file, so all batches count as loaded at once
    logged = layers.read(L.LOAD_LOG).where((F.col("table_name") == table) & (F.col("status") == "ok") & _in(batches))
    return tuple(logged.agg(F.count(F.lit(1)), F.sum("row_count")).first())


def load_run(
    layers: Layers,
    landing: Landing,
    run_ts: datetime | None = None,
    stages: list[str] | None = None,
    probes: DataFrame | None = None,
) -> LoadReport:
    """One incremental run.  Stops at the first error and re-raises it; the
    outcome (success, or the error that stopped it) is a row of the run log."""
    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
    layers.create()
    added: dict[str, tuple[int, int]] = {}
    try:
        report = _run_stages(layers, landing, run_ts, stages, probes, added)
    except Exception as error:
        record_run(layers, run_ts, "failed", f"{type(error).__name__}: {error}", added)
        raise
    record_run(layers, run_ts, "ok", None, added)
    return report


def record_run(layers: Layers, run_ts: datetime, status: str, error: str | None, added: dict[str, tuple[int, int]]) -> None:
    """Append the run's outcome.  A failure to record a failed run never hides
    the error that stopped it."""
    row = [(run_ts, status, error, added.get(L.BRONZE, (0, 0))[0], sum(n for _, n in added.values()))]
    frame = layers.spark.createDataFrame(row, L.SCHEMAS[L.RUN_LOG])
    if status == "ok":
        layers.write(L.RUN_LOG, frame)
        return
    stop, layers.fail_after = layers.fail_after, None
    try:
        layers.write(L.RUN_LOG, frame)
    except Exception:
        pass
    finally:
        layers.fail_after = stop


def _run_stages(
    layers: Layers,
    landing: Landing,
    run_ts: datetime,
    stages: list[str] | None,
    probes: DataFrame | None,
    added: dict[str, tuple[int, int]],
) -> LoadReport:
    spark = layers.spark
    rejected = plan_new_batches(layers, landing, run_ts)
    todo = [t for t in STAGES if stages is None or t in stages]
    pending = pending_by_table(layers, todo)
    for table in todo:
        batches = pending[table]
        if batches is None:
            added[table] = (0, 0)
            continue
        if table == L.BRONZE:
            df = build_bronze(layers, landing, batches)
        elif table == L.SILVER:
            df = build_silver(layers, batches)
        elif table == L.FACT:
            df = build_fact(layers, batches)
        else:
            df = build_dimension(layers, table, batches)
        added[table] = load_table(layers, table, df, batches, run_ts)
    if probes is not None:
        append_status(layers, probes, run_ts)
    summary = spark.createDataFrame(
        [(t, added.get(t, (0, 0))[0], added.get(t, (0, 0))[1]) for t in STAGES], SUMMARY_SCHEMA
    )
    return LoadReport(summary=summary, rejected=rejected, added=added)


# ------------------------------------------------ seeding an existing history


def seed_ledger(layers: Layers, ledger: DataFrame) -> None:
    """Record files loaded before this lakehouse's history (batch 0)."""
    layers.create()
    rows = ledger.select(
        F.col("ten_file").alias("path"), F.lit(PRIOR_BATCH).cast("bigint").alias(BID), F.col("thoi_gian").alias("loaded_at")
    )
    layers.write(L.LEDGER, rows)


def seed_dimension(layers: Layers, table: str, dimension: DataFrame) -> None:
    """Keep an existing dimension's rows as batch 0, so later batches only add keys it lacks."""
    layers.create()
    layers.write(table, dimension.withColumn(BID, F.lit(PRIOR_BATCH).cast("bigint")))


# ----------------------------------------------------------- jobs by folder


def fixture_landing(spark: SparkSession, folder: str) -> TableLanding:
    return TableLanding(landing_objects(spark, folder), landed_rows(spark, folder))


def fresh_layers(spark: SparkSession, fail_after: int | None = None) -> Layers:
    layers = Layers(spark, new_work_folder(spark, "lakehouse"), fail_after=fail_after)
    layers.create()
    return layers


def seeded_layers(spark: SparkSession, folder: str) -> Layers:
    """A new lakehouse that already knows the folder's ledger and dimensions."""
    layers = fresh_layers(spark)
    seed_ledger(layers, file_ledger(spark, folder))
    seed_dimension(layers, L.CUSTOMERS, read_table(spark, folder, "dim_khach_hang"))
    seed_dimension(layers, L.PRODUCTS, read_table(spark, folder, "dim_san_pham"))
    return layers


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load each pending landed file once into bronze; returns the rows added."""
    layers = seeded_layers(spark, folder)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE])
    return layers.read(L.BRONZE).where(F.col(BID) > PRIOR_BATCH)


def load_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Clean every pending batch into silver; returns the silver rows added."""
    layers = seeded_layers(spark, folder)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER])
    return layers.read(L.SILVER).where(F.col(BID) > PRIOR_BATCH)


def load_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Append the fact rows of every pending batch; returns the facts added."""
    layers = seeded_layers(spark, folder)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER, L.FACT])
    return layers.read(L.FACT).where(F.col(BID) > PRIOR_BATCH)


def load_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert customers first seen in the pending batches; returns the rows added."""
    layers = seeded_layers(spark, folder)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER, L.CUSTOMERS])
    return layers.read(L.CUSTOMERS).where(F.col(BID) > PRIOR_BATCH)


def load_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Insert products first seen in the pending batches; returns the rows added."""
    layers = seeded_layers(spark, folder)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER, L.PRODUCTS])
    return layers.read(L.PRODUCTS).where(F.col(BID) > PRIOR_BATCH)


def run_lakehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """One full incremental run on top of the folder's ledger and dimensions;
    returns batches and rows added per table."""
    layers = seeded_layers(spark, folder)
    probes = read_table(spark, folder, "health_probes")
    return load_run(layers, fixture_landing(spark, folder), probes=probes).summary


def rerun_without_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run twice on the same landing zone; returns what the second run added."""
    layers = seeded_layers(spark, folder)
    landing = fixture_landing(spark, folder)
    load_run(layers, landing)
    return load_run(layers, landing).summary


def rows_added(layers: Layers) -> DataFrame:
    """Rows each data table holds beyond the prior history, one row per table."""
    parts = [
        layers.read(t).where(F.col(BID) > PRIOR_BATCH).agg(F.count(F.lit(1)).alias("rows_added")).select(
            F.lit(t).alias("table_name"), "rows_added"
        )
        for t in STAGES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retry_after_failure(spark: SparkSession, folder: str, stop_after: int = 6) -> DataFrame:
    """Stop a run right after its ``stop_after``-th write, start it again, and
    report the rows each table gained over both runs together."""
    layers = seeded_layers(spark, folder)
    landing = fixture_landing(spark, folder)
    layers.fail_after, layers.writes = stop_after, 0
    try:
        load_run(layers, landing)
    except InjectedFailure:
        pass
    layers.fail_after = None
    load_run(layers, landing)
    return rows_added(layers)


def initial_report(layers: Layers) -> DataFrame:
    """Per batch: file, bronze rows, silver rows, new customers and products."""
    log = layers.read(L.LOAD_LOG).where(F.col("status") == "ok")
    per_table = log.groupBy(BID).pivot("table_name", [L.BRONZE, L.SILVER, L.CUSTOMERS, L.PRODUCTS]).agg(
        F.max("row_count")
    )
    files = layers.read(L.LEDGER).where(F.col(BID) > PRIOR_BATCH).select(BID, F.col("path").alias("file_path"))
    zero = F.lit(0).cast("bigint")
    return files.join(per_table, BID, "left").select(
        BID,
        "file_path",
        F.coalesce(F.col(f"`{L.BRONZE}`"), zero).alias("bronze_rows"),
        F.coalesce(F.col(f"`{L.SILVER}`"), zero).alias("silver_rows"),
        F.coalesce(F.col(f"`{L.CUSTOMERS}`"), zero).alias("new_customers"),
        F.coalesce(F.col(f"`{L.PRODUCTS}`"), zero).alias("new_products"),
    )


def initial_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """First run on empty tables: every loadable file becomes a batch."""
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    layers.register()
    return initial_report(layers)


# ---------------------------------------------------------------- reconcile

RECONCILE_SCHEMA = "check_name string, passed boolean, detail bigint"


def reconcile(layers: Layers, landed_loadable_rows: DataFrame) -> DataFrame:
    """The layer invariants after a load, one row per check (detail 0 = pass)."""
    fact = layers.read(L.FACT).where(F.col(BID) > PRIOR_BATCH)
    silver = layers.read(L.SILVER).where(F.col(BID) > PRIOR_BATCH)
    customers = layers.read(L.CUSTOMERS)
    products = layers.read(L.PRODUCTS)
    bronze = layers.read(L.BRONZE).where(F.col(BID) > PRIOR_BATCH)

    def check(name: str, detail: DataFrame) -> DataFrame:
        return detail.select(F.lit(name).alias("check_name"), (F.col("d") == 0).alias("passed"), F.col("d").alias("detail"))

    def diff(a: DataFrame, b: DataFrame) -> DataFrame:
        signed = a.select(F.lit(1).alias("s")).unionByName(b.select(F.lit(-1).alias("s")))
        return signed.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("d"))

    def dup_keys(dim: DataFrame, key: str) -> DataFrame:
        return dim.agg((F.count(F.lit(1)) - F.countDistinct(key)).cast("bigint").alias("d"))

    def orphans(key: str, dim: DataFrame) -> DataFrame:
        keys = dim.select(key).distinct()
        return fact.join(keys, key, "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("d"))

    checks = [
        check("fact_rows_equal_silver", diff(fact, silver)),
        check("customer_keys_unique", dup_keys(customers, schemas.CUSTOMER_KEY)),
        check("product_keys_unique", dup_keys(products, schemas.PRODUCT_KEY)),
        check("facts_have_customer", orphans(schemas.CUSTOMER_KEY, customers)),
        check("facts_have_product", orphans(schemas.PRODUCT_KEY, products)),
        check("bronze_rows_equal_loadable_rows", diff(bronze, landed_loadable_rows)),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


class ReconciliationError(AssertionError):
    pass


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Load every loadable file into empty tables, then check the invariants;
    raises :class:`ReconciliationError` when any check fails."""
    from tierline.plans.common import loadable_rows

    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    result = reconcile(layers, loadable_rows(spark, folder)).cache()
    failed = [r.check_name for r in result.where(~F.col("passed")).collect()]
    if failed:
        raise ReconciliationError(f"layer checks failed: {', '.join(failed)}")
    return result



# ---------------------------------------------------------------- DuckDB SQL

_SRC = ", ".join(schemas.SOURCE_COLUMNS)
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in schemas.SOURCE_COLUMNS)
_ORDER = ", ".join(schemas.FIRST_ROW_ORDER)

# Pending loadable files as numbered batches, their rows, and silver per batch.
PENDING_SILVER_SQL = f"""
loadable AS (
  SELECT path, modified_at FROM landing_objects
  WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/') AND size_bytes >= 12
    AND head = 'PAR1'::BLOB AND tail = 'PAR1'::BLOB
),
pending AS (
  SELECT path, row_number() OVER (ORDER BY modified_at, path)::BIGINT AS batch_id FROM loadable l
  WHERE NOT EXISTS (SELECT 1 FROM file_ledger f WHERE f.ten_file = l.path)
),
bronze AS (SELECT g.*, p.batch_id FROM giao_dich g JOIN pending p ON g.file_path = p.path),
silver AS (
  SELECT DISTINCT {_SRC}, batch_id FROM bronze
  WHERE {_NOT_NULL} AND NOT isnan(gia) AND NOT isnan(tong_tien) AND tong_tien > 0
)"""

LOAD_BRONZE_SQL = f"WITH {PENDING_SILVER_SQL}\nSELECT * FROM bronze"
LOAD_SILVER_SQL = f"WITH {PENDING_SILVER_SQL}\nSELECT * FROM silver"
LOAD_FACT_SQL = f"WITH {PENDING_SILVER_SQL}\nSELECT {', '.join(schemas.FACT_COLUMNS)}, batch_id FROM silver"


def _new_members_sql(dim: str, key: str, columns: list[str]) -> str:
    return f"""WITH {PENDING_SILVER_SQL},
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY batch_id, {_ORDER}) AS rn FROM silver
  WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = silver.{key})
)
SELECT {', '.join(columns)}, batch_id FROM firsts WHERE rn = 1"""


LOAD_CUSTOMER_DIMENSION_SQL = _new_members_sql("dim_khach_hang", schemas.CUSTOMER_KEY, schemas.CUSTOMER_COLUMNS)
LOAD_PRODUCT_DIMENSION_SQL = _new_members_sql("dim_san_pham", schemas.PRODUCT_KEY, schemas.PRODUCT_COLUMNS)

_COUNTS_SQL = f"""WITH {PENDING_SILVER_SQL},
cust AS (SELECT DISTINCT ma_khach_hang FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dim_khach_hang d WHERE d.ma_khach_hang = s.ma_khach_hang)),
prod AS (SELECT DISTINCT ma_san_pham FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dim_san_pham d WHERE d.ma_san_pham = s.ma_san_pham)),
n AS (SELECT count(*) AS batches FROM pending),
added AS (
  SELECT 'bronze.giao_dich' AS table_name, (SELECT count(*) FROM bronze) AS rows_added
  UNION ALL SELECT 'silver.giao_dich', (SELECT count(*) FROM silver)
  UNION ALL SELECT 'gold.fact_giao_dich', (SELECT count(*) FROM silver)
  UNION ALL SELECT 'gold.dim_khach_hang', (SELECT count(*) FROM cust)
  UNION ALL SELECT 'gold.dim_san_pham', (SELECT count(*) FROM prod)
)"""

RUN_LAKEHOUSE_LOAD_SQL = _COUNTS_SQL + "\nSELECT table_name, (SELECT batches FROM n)::BIGINT AS batches, rows_added::BIGINT AS rows_added FROM added"
RETRY_AFTER_FAILURE_SQL = _COUNTS_SQL + "\nSELECT table_name, rows_added::BIGINT AS rows_added FROM added"
RERUN_WITHOUT_NEW_FILES_SQL = _COUNTS_SQL + "\nSELECT table_name, 0::BIGINT AS batches, 0::BIGINT AS rows_added FROM added"

INITIAL_FULL_LOAD_SQL = f"""
WITH loadable AS (
  SELECT path, modified_at FROM landing_objects
  WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/') AND size_bytes >= 12
    AND head = 'PAR1'::BLOB AND tail = 'PAR1'::BLOB
),
batches AS (SELECT path, row_number() OVER (ORDER BY modified_at, path)::BIGINT AS batch_id FROM loadable),
bronze AS (SELECT g.*, b.batch_id FROM giao_dich g JOIN batches b ON g.file_path = b.path),
silver AS (
  SELECT DISTINCT {_SRC}, batch_id FROM bronze
  WHERE {_NOT_NULL} AND NOT isnan(gia) AND NOT isnan(tong_tien) AND tong_tien > 0
),
fc AS (SELECT ma_khach_hang, min(batch_id) AS b FROM silver GROUP BY 1),
fp AS (SELECT ma_san_pham, min(batch_id) AS b FROM silver GROUP BY 1)
SELECT b.batch_id, b.path AS file_path,
       (SELECT count(*) FROM bronze x WHERE x.batch_id = b.batch_id)::BIGINT AS bronze_rows,
       (SELECT count(*) FROM silver x WHERE x.batch_id = b.batch_id)::BIGINT AS silver_rows,
       (SELECT count(*) FROM fc WHERE fc.b = b.batch_id)::BIGINT AS new_customers,
       (SELECT count(*) FROM fp WHERE fp.b = b.batch_id)::BIGINT AS new_products
FROM batches b
"""

RECONCILE_LAYERS_SQL = """
SELECT * FROM (VALUES ('fact_rows_equal_silver', true, 0::BIGINT), ('customer_keys_unique', true, 0::BIGINT),
  ('product_keys_unique', true, 0::BIGINT), ('facts_have_customer', true, 0::BIGINT),
  ('facts_have_product', true, 0::BIGINT), ('bronze_rows_equal_loadable_rows', true, 0::BIGINT))
  AS t(check_name, passed, detail)
"""
