"""Tables kept current from the batches that arrive, and batches taken back.

``update_current`` keeps the newest version of every transaction,
``refresh_daily_sales`` the sales of every day. Each rewrites only the parts of
its table that new batches touch and logs them last, so a stopped update is
repeated. ``undo_repeats`` empties batches whose file had been landed before.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.functions import money_sum
from tierline.layers import Layers
from tierline.operators.cleaning import clean
from tierline.operators.files import loadable_files, number_batches, rows_of_files, unrecorded
from tierline.plans.common import HISTORY_SILVER_SQL, loadable_rows, money_sum_sql
from tierline.plans.loads import fixture_landing, fresh_layers, load_run
from tierline.plans.landing import PENDING_FILES_SQL
from tierline.sources.tables import file_ledger, landed_rows, landing_objects

BID = schemas.BATCH_ID
#: Parts of the table of current transactions; a batch rewrites those that hold one of its ids.
BUCKETS = 64


def _unused(layers: Layers, table: str) -> list[int]:
    """Silver batches that a table has not taken in yet (only their ids)."""
    log = layers.read(L.LOAD_LOG).where("status = 'ok'")
    silver, own = (log.where(F.col("table_name") == t).select(BID).distinct() for t in (L.SILVER, table))
    return sorted(r[0] for r in silver.join(own, BID, "left_anti").collect())


def _log(layers: Layers, table: str, batches: list[int], status: str = "ok") -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    layers.write(L.LOAD_LOG, layers.spark.createDataFrame([(table, b, now, None, status) for b in batches], schemas.LOAD_LOG_SCHEMA).coalesce(1))


def _of(rows: DataFrame, batches: list[int]) -> DataFrame:
    """Rows of these batches, of which there can be many thousands."""
    wanted = rows.sparkSession.createDataFrame([(b,) for b in batches], f"{BID} long")
    return rows.join(F.broadcast(wanted), BID, "left_semi")


def row_digest() -> Column:
    """128 bits that tell rows apart by all source columns; NULL, NaN and -0.0 are told apart as equality does."""
    values = [(F.col(c).isNull(), F.col(c) + F.lit(0.0) if c in (schemas.PRICE, schemas.TOTAL) else F.col(c)) for c in schemas.SOURCE_COLUMNS]
    # One struct, as Spark hashes its fields in functions of their own; all columns in one function are too much for Java to compile.
    row = F.struct(*[part.alias(f"{name}{at}") for at, pair in enumerate(values) for name, part in zip(("missing", "value"), pair)])
    return F.unhex(F.concat(F.lpad(F.hex(F.xxhash64(row)), 16, "0"), F.lpad(F.hex(F.xxhash64(F.lit("second"), row)), 16, "0")))


# -------------------------------------------------------- current transactions


def newest_versions(silver: DataFrame) -> DataFrame:
    """One row per transaction: from its last batch, the greatest by date, time and the other columns, with all versions seen."""
    order = [BID, schemas.DATE, schemas.TIME, *[c for c in schemas.SOURCE_COLUMNS if c not in (schemas.DATE, schemas.TIME)]]
    best = F.max(F.struct(*order)).alias("row")
    found = silver.groupBy(schemas.TRANSACTION_ID).agg(best, F.collect_set(row_digest()).alias("seen"))
    return found.select(*[F.col(f"row.{c}") for c in schemas.FACT_COLUMNS], f"row.{BID}", "seen")


def update_current(layers: Layers, batches: list[int] | None = None) -> None:
    """Take silver batches, by default those not used yet, into the table of current transactions.

    Only buckets with an id of these batches are read and rewritten. Taking a
    batch in again changes nothing: older versions never replace newer ones,
    and a version counts once. If an earlier update stopped between its start
    and its log row, its buckets may be incomplete; then all are rebuilt."""
    layers.create()
    log = layers.read(L.LOAD_LOG).where(F.col("table_name") == L.CURRENT)
    begun = {r[0] for r in log.groupBy(BID).agg(F.max(F.col("status") == "ok").alias("done")).where("not done").select(BID).collect()}
    unused = _unused(layers, L.CURRENT)
    wanted, new_ones = unused if batches is None else sorted({*batches, *begun}), set(unused)
    if not wanted:
        return
    _log(layers, L.CURRENT, [b for b in wanted if b in new_ones], "started")
    silver = layers.read(L.SILVER)
    if begun:
        used = log.where("status = 'ok'").select(BID).distinct()
        silver = silver.join(used.union(layers.spark.createDataFrame([(b,) for b in wanted], f"{BID} long")).distinct(), BID, "left_semi")
    else:
        silver = _of(silver, wanted)
    bucket = F.pmod(F.xxhash64(schemas.TRANSACTION_ID), F.lit(BUCKETS)).alias("bucket")
    new = newest_versions(silver).select("*", bucket)
    if not begun:
        touched = [r[0] for r in silver.select(bucket).distinct().collect()]
        both = new.unionByName(layers.read(L.CURRENT).where(F.col("bucket").isin(touched)))
        newest = F.max_by(F.struct(*schemas.FACT_COLUMNS, BID), F.col(BID)).alias("row")
        merged = both.groupBy("bucket", schemas.TRANSACTION_ID).agg(newest, F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
        new = merged.select("row.*", "seen", "bucket")
    layers.write(L.CURRENT, new.repartition("bucket"))
    _log(layers, L.CURRENT, wanted)


def current_transactions(spark: SparkSession, folder: str, at_once: int = 20) -> DataFrame:
    """The current row of every transaction of the landed history, taken in batch by batch.

    One write takes in `at_once` batches, or as many as the table has by then if
    these are more: every write touches most buckets, so the work would grow with the square of the batches."""
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER])
    batches, taken = _unused(layers, L.CURRENT), 0
    while taken < len(batches):
        portion = batches[taken : taken + max(at_once, taken)]
        update_current(layers, portion)
        taken += len(portion)
    return layers.read(L.CURRENT).select(*schemas.FACT_COLUMNS, BID, F.size("seen").cast("long").alias("versions"))


_LATER = ", ".join(f"{c} DESC" for c in [schemas.DATE, schemas.TIME, *[c for c in schemas.SOURCE_COLUMNS if c not in (schemas.DATE, schemas.TIME)]])
CURRENT_TRANSACTIONS_SQL = f"""
WITH {HISTORY_SILVER_SQL},
batches AS (SELECT path AS file_path, row_number() OVER (ORDER BY modified_at, path)::BIGINT AS batch_id FROM loadable),
ranked AS (
  SELECT s.*, b.batch_id, row_number() OVER (PARTITION BY ma_giao_dich ORDER BY b.batch_id DESC, {_LATER}) AS rn
  FROM silver s JOIN batches b USING (file_path)
),
versions AS (SELECT ma_giao_dich, count(*)::BIGINT AS versions FROM (SELECT DISTINCT {", ".join(schemas.SOURCE_COLUMNS)} FROM silver) GROUP BY 1)
SELECT {", ".join("r." + c for c in schemas.FACT_COLUMNS)}, r.batch_id, v.versions FROM ranked r JOIN versions v USING (ma_giao_dich) WHERE rn = 1
"""


# ----------------------------------------------------------------- daily sales


def sales_by_day(silver: DataFrame) -> DataFrame:
    """Facts, transactions and revenue of each day. Counts each day's transactions by hash, so a busy day is shared out."""
    per_id = silver.groupBy("ngay", schemas.TRANSACTION_ID).agg(F.count(F.lit(1)).alias("facts"), money_sum(schemas.TOTAL).alias("revenue"))
    days = per_id.groupBy("ngay").agg(F.sum("facts").alias("facts"), F.count(schemas.TRANSACTION_ID).alias("transactions"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    # A folder name cannot be empty, a date in the data can.
    return days.withColumn("part", F.concat(F.lit("day "), "ngay"))


def refresh_daily_sales(layers: Layers) -> DataFrame:
    """Bring the daily sales up to date with the silver batches that arrived since the last refresh.

    Counts the days of these batches anew, over all batches, and rewrites them
    alone. Returns the days touched, with their sales before (0 if there were none)
    and after."""
    layers.create()
    batches = _unused(layers, L.DAILY_SALES)
    silver = layers.read(L.SILVER)
    touched = _of(silver, batches).select("ngay").distinct().checkpoint()
    held, zero = layers.read(L.DAILY_SALES).drop("part"), F.lit(0)
    before = touched.join(held, "ngay", "left").select(
        "ngay", F.coalesce("facts", zero).alias("facts_before"), F.coalesce("transactions", zero).alias("transactions_before"), F.coalesce("revenue", zero).cast("decimal(22,2)").alias("revenue_before")
    ).checkpoint()
    if batches:
        used = layers.read(L.LOAD_LOG).where((F.col("table_name") == L.DAILY_SALES) & (F.col("status") == "ok")).select(BID)
        counted = silver.join(used.union(layers.spark.createDataFrame([(b,) for b in batches], f"{BID} long")).distinct(), BID, "left_semi")
        layers.write(L.DAILY_SALES, sales_by_day(counted.join(touched, "ngay", "left_semi")))
        _log(layers, L.DAILY_SALES, batches)
    after = layers.read(L.DAILY_SALES).select("ngay", *[F.col(c).alias(f"{c}_after") for c in ("facts", "transactions", "revenue")])
    return before.join(after, "ngay")


def daily_sales_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of the days that the folder's pending files touch, before and after these are loaded."""
    layers = fresh_layers(spark)
    files = loadable_files(landing_objects(spark, folder))
    pending = unrecorded(files, file_ledger(spark, folder), "ten_file").select("path").withColumn("later", F.lit(1))
    numbered = number_batches(files).select("path", BID).join(pending, "path", "left")
    rows = clean(rows_of_files(landed_rows(spark, folder), numbered, [BID, "later"]).select(*schemas.SOURCE_COLUMNS, BID, "later"), [BID, "later"])
    refreshed = None
    for load, now in enumerate((F.col("later").isNull(), F.col("later").isNotNull()), 1):
        layers.write(L.SILVER, rows.where(now).drop("later"), load)
        _log(layers, L.SILVER, [r[0] for r in numbered.where(now).select(BID).collect()])
        refreshed = refresh_daily_sales(layers)
    return refreshed


def _day_sql(rows: str, suffix: str) -> str:
    return f"SELECT ngay, count(*)::BIGINT AS facts_{suffix}, count(DISTINCT ma_giao_dich)::BIGINT AS transactions_{suffix}, {money_sum_sql('tong_tien')} AS revenue_{suffix} FROM {rows} GROUP BY 1"


REFRESH_DAILY_SALES_SQL = f"""
WITH {HISTORY_SILVER_SQL},
{PENDING_FILES_SQL.split("),", 1)[1]},
earlier AS (SELECT * FROM silver WHERE NOT EXISTS (SELECT 1 FROM pending p WHERE p.path = silver.file_path)),
touched AS (SELECT DISTINCT ngay FROM silver JOIN pending p ON p.path = silver.file_path),
before AS ({_day_sql("earlier", "before")}),
after AS ({_day_sql("silver", "after")})
SELECT ngay, COALESCE(facts_before, 0) AS facts_before, COALESCE(transactions_before, 0) AS transactions_before,
       CAST(COALESCE(revenue_before, 0) AS DECIMAL(22,2)) AS revenue_before, facts_after, transactions_after, revenue_after
FROM touched LEFT JOIN before USING (ngay) JOIN after USING (ngay)
"""


# ------------------------------------------------------------- double landings


def repeated_files(rows: DataFrame, order: list[str]) -> DataFrame:
    """Files whose rows are those of an earlier file, equally often: path, same_as (the first such file) and row_count.

    `rows` have the source columns, file_path and the columns of `order`, which
    order the files. Files are compared by sums over their rows' digests, which no order of rows
    changes, and equal sums are then verified on the digests and their counts themselves."""
    counted = lambda some: some.groupBy(schemas.FILE_PATH, *order, row_digest().alias("digest")).agg(F.count(F.lit(1)).alias("n"))
    part = lambda start: F.conv(F.hex(F.substring("digest", start, 4)), 16, 10).cast("decimal(38,0)") * F.col("n")
    files = counted(rows).groupBy(schemas.FILE_PATH, *order).agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("kinds"), *[F.sum(part(s)).alias(f"sum{s}") for s in (1, 5, 9, 13)]).checkpoint()
    same = ["row_count", "kinds", "sum1", "sum5", "sum9", "sum13"]
    first = files.groupBy(*same).agg(F.min(F.struct(*order, schemas.FILE_PATH)).alias("first"))
    pairs = files.join(first, same).where(F.col(schemas.FILE_PATH) != F.col(f"first.{schemas.FILE_PATH}"))
    pairs = pairs.select(F.col(schemas.FILE_PATH).alias("path"), F.col(f"first.{schemas.FILE_PATH}").alias("same_as"), "row_count", "kinds").checkpoint()
    # Only the rows of files with equal sums are looked at again.
    paired = pairs.select(F.explode(F.array("path", "same_as")).alias(schemas.FILE_PATH)).distinct()
    held = counted(rows.join(F.broadcast(paired), schemas.FILE_PATH, "left_semi")).select(F.col(schemas.FILE_PATH).alias("file"), "digest", "n")
    mine, theirs = (pairs.join(held, F.col(side) == F.col("file")).select("path", "digest", "n") for side in ("path", "same_as"))
    agreed = mine.join(theirs, ["path", "digest", "n"]).groupBy("path").agg(F.count(F.lit(1)).alias("agreed"))
    return pairs.join(agreed, "path").where("agreed = kinds").select("path", "same_as", "row_count")


def undo_repeats(layers: Layers) -> DataFrame:
    """Take files that were landed twice out of bronze, silver and fact; returns path, same_as and row_count.

    The first file keeps its rows. Repeats keep their ledger entry, so they are
    not loaded again. A further call finds nothing."""
    spark = layers.spark
    found = repeated_files(layers.read(L.BRONZE), [BID]).checkpoint()
    repeated = found.join(layers.read(L.LEDGER), "path").select(BID).distinct()
    for table in (L.FACT, L.SILVER, L.BRONZE):  # bronze last: as long as it has the rows, a stopped call is repeated
        layers.remove_batches(table, repeated)
    spark.catalog.refreshByPath(layers.root)
    return found


def double_landings_undone(spark: SparkSession, folder: str) -> DataFrame:
    """Load every file, take out those landed twice, and tell what they had counted twice."""
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder), stages=[L.BRONZE, L.SILVER, L.FACT])
    found = undo_repeats(layers)
    rows = loadable_rows(spark, folder).join(F.broadcast(found.select(F.col("path").alias(schemas.FILE_PATH))), schemas.FILE_PATH, "left_semi")
    counted = clean(rows, [schemas.FILE_PATH]).groupBy(F.col(schemas.FILE_PATH).alias("path")).agg(F.count(F.lit(1)).alias("silver_rows"), money_sum(schemas.TOTAL).alias("revenue"))
    return found.join(counted, "path", "left").select("path", "same_as", "row_count", F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"), F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


UNDO_DOUBLE_LANDING_SQL = f"""
WITH {HISTORY_SILVER_SQL},
kinds AS (SELECT file_path, modified_at, md5(concat_ws('|', {", ".join(f"COALESCE('v' || {c}, 'NULL')" for c in schemas.SOURCE_COLUMNS)})) AS kind, count(*) AS n FROM landed GROUP BY ALL),
files AS (SELECT file_path, modified_at, sum(n)::BIGINT AS row_count, string_agg(kind || ':' || n, ',' ORDER BY kind) AS bag FROM kinds GROUP BY ALL),
ranked AS (SELECT *, first_value(file_path) OVER (PARTITION BY bag ORDER BY modified_at, file_path) AS same_as FROM files),
counted AS (SELECT file_path, count(*)::BIGINT AS silver_rows, {money_sum_sql("tong_tien")} AS revenue FROM silver GROUP BY 1)
SELECT file_path AS path, same_as, row_count, COALESCE(silver_rows, 0) AS silver_rows, CAST(COALESCE(revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM ranked LEFT JOIN counted USING (file_path) WHERE file_path <> same_as
"""
