"""Landing-zone and ledger reports: the inventory of data files, what the
next load would take, file profiles, and traces of past loading problems.

Listings and ledgers hold one row per object or load, so they are small next
to the transaction rows; per-file row statistics are aggregated from the
rows first (map-side partial aggregation) and joined to the listing after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import is_parquet_object, top_prefix, utc_day, valid_date
from tierline.operators.files import (
    data_files,
    loadable_files,
    number_batches,
    unrecorded,
    with_file_name,
)
from tierline.operators.ordered import running_max
from tierline.plans.common import LOADABLE_FILES_SQL, valid_date_sql
from tierline.sources.parquet_files import footers_of_contents
from tierline.sources.tables import file_ledger, landed_rows, landing_objects, read_table

# ------------------------------------------------------------ list data files


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Data files under raw/ (directory markers skipped) with base name, size and time."""
    files = with_file_name(data_files(landing_objects(spark, folder)))
    return files.select("path", "file_name", "size_bytes", "modified_at")


LIST_DATA_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, size_bytes, modified_at
FROM landing_objects WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/')
"""


# ------------------------------------------------------ plan pending batches


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    ledger = file_ledger(spark, folder)
    return unrecorded(loadable_files(landing_objects(spark, folder)), ledger, "ten_file")


def plan_pending_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable files not in the ledger, numbered as batches in load order."""
    return number_batches(pending_files(spark, folder)).select("batch_id", "path", "modified_at", "size_bytes")


PENDING_FILES_SQL = (
    LOADABLE_FILES_SQL
    + """,
pending AS (
  SELECT * FROM loadable l WHERE NOT EXISTS (SELECT 1 FROM file_ledger f WHERE f.ten_file = l.path)
)"""
)

PLAN_PENDING_BATCHES_SQL = f"""
WITH {PENDING_FILES_SQL}
SELECT row_number() OVER (ORDER BY modified_at, path)::BIGINT AS batch_id, path, modified_at, size_bytes FROM pending
"""


# ------------------------------------------------------ screen landing files


def file_row_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col(schemas.FILE_PATH).alias("path")).agg(F.count(F.lit(1)).alias("_rows"))


def screen_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every unrecorded data object, loadable or rejected, with its row count
    (NULL for a rejected object, 0 for a loadable file without rows)."""
    objects = landing_objects(spark, folder)
    unloaded = unrecorded(data_files(objects), file_ledger(spark, folder), "ten_file")
    flagged = unloaded.withColumn("loadable", is_parquet_object("size_bytes", "head", "tail"))
    counts = file_row_counts(landed_rows(spark, folder))
    return flagged.join(counts, "path", "left").select(
        "path",
        "loadable",
        F.when(F.col("loadable"), F.coalesce("_rows", F.lit(0))).cast("bigint").alias("row_count"),
    )


SCREEN_LANDING_FILES_SQL = """
WITH objs AS (
  SELECT path, COALESCE(size_bytes >= 12 AND head = 'PAR1'::BLOB AND tail = 'PAR1'::BLOB, false) AS loadable
  FROM landing_objects o
  WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/')
    AND NOT EXISTS (SELECT 1 FROM file_ledger f WHERE f.ten_file = o.path)
),
counts AS (SELECT file_path AS path, count(*) AS n FROM giao_dich GROUP BY 1)
SELECT o.path, o.loadable, CASE WHEN o.loadable THEN COALESCE(c.n, 0) END::BIGINT AS row_count
FROM objs o LEFT JOIN counts c USING (path)
"""


# ------------------------------------------------------------- rows per file


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct transactions, date range and undated rows per loadable file."""
    stats = (
        landed_rows(spark, folder)
        .groupBy(F.col(schemas.FILE_PATH).alias("path"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("ma_giao_dich").alias("transactions"),
            F.min("ngay").alias("min_ngay"),
            F.max("ngay").alias("max_ngay"),
            F.count(F.when(F.col("ngay").isNull(), F.lit(1))).alias("null_dates"),
        )
    )
    files = loadable_files(landing_objects(spark, folder)).select("path")
    return files.join(stats, "path", "left").select(
        "path",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        "min_ngay",
        "max_ngay",
        F.coalesce("null_dates", F.lit(0)).cast("bigint").alias("null_dates"),
    )


ROWS_PER_FILE_SQL = f"""
WITH {LOADABLE_FILES_SQL},
stats AS (
  SELECT file_path AS path, count(*) AS n, count(DISTINCT ma_giao_dich) AS t, min(ngay) AS lo, max(ngay) AS hi,
         count(*) FILTER (WHERE ngay IS NULL) AS nd
  FROM giao_dich GROUP BY 1
)
SELECT l.path, COALESCE(n, 0)::BIGINT AS rows, COALESCE(t, 0)::BIGINT AS transactions, lo AS min_ngay, hi AS max_ngay,
       COALESCE(nd, 0)::BIGINT AS null_dates
FROM loadable l LEFT JOIN stats s USING (path)
"""


# ------------------------------------------------------ base name collisions


def base_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Base names shared by two or more data files, with their sorted paths."""
    files = with_file_name(data_files(landing_objects(spark, folder)))
    return (
        files.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("files") >= 2)
    )


BASE_NAME_COLLISIONS_SQL = """
SELECT regexp_extract(path, '[^/]*$') AS file_name, count(*)::BIGINT AS files, list_sort(list(path)) AS paths
FROM landing_objects WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/')
GROUP BY 1 HAVING count(*) >= 2
"""


# ---------------------------------------------------------- ledger reports


def ledger_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Files recorded more than once in the ledger, with first and last load time."""
    return (
        file_ledger(spark, folder)
        .groupBy("ten_file")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.min("thoi_gian").alias("first_loaded_at"),
            F.max("thoi_gian").alias("last_loaded_at"),
        )
        .where(F.col("loads") >= 2)
    )


LEDGER_DOUBLE_LOADS_SQL = """
SELECT ten_file, count(*)::BIGINT AS loads, min(thoi_gian) AS first_loaded_at, max(thoi_gian) AS last_loaded_at
FROM file_ledger GROUP BY 1 HAVING count(*) >= 2
"""


def ledger_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries whose file is no longer in the landing listing."""
    ledger = file_ledger(spark, folder)
    paths = landing_objects(spark, folder).select(F.col("path"))
    return (
        ledger.join(paths, ledger["ten_file"] == paths["path"], "left_anti")
        .groupBy("ten_file")
        .agg(F.min("thoi_gian").alias("loaded_at"))
    )


LEDGER_MISSING_FILES_SQL = """
SELECT ten_file, min(thoi_gian) AS loaded_at FROM file_ledger f
WHERE NOT EXISTS (SELECT 1 FROM landing_objects o WHERE o.path = f.ten_file)
GROUP BY 1
"""


# ------------------------------------------------------ landing usage


def landing_usage_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, bytes, data files and loadable files per top-level prefix."""
    objects = landing_objects(spark, folder)
    is_data = ~F.col("path").endswith("/")
    loadable = is_data & is_parquet_object("size_bytes", "head", "tail")
    return objects.groupBy(top_prefix("path").alias("prefix")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(is_data, F.lit(1))).alias("data_files"),
        F.count(F.when(loadable, F.lit(1))).alias("loadable"),
    )


LANDING_USAGE_BY_PREFIX_SQL = """
SELECT split_part(path, '/', 1) AS prefix, count(*)::BIGINT AS objects, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (WHERE NOT ends_with(path, '/'))::BIGINT AS data_files,
       count(*) FILTER (WHERE NOT ends_with(path, '/') AND size_bytes >= 12
                        AND head = 'PAR1'::BLOB AND tail = 'PAR1'::BLOB)::BIGINT AS loadable
FROM landing_objects GROUP BY 1
"""


# ------------------------------------------------------------ current mark


def current_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The extract high-water mark implied by the rows of already loaded files:
    the greatest date text (code-point order), plus files and rows counted."""
    ledger = file_ledger(spark, folder).select(F.col("ten_file").alias(schemas.FILE_PATH)).distinct()
    loaded = landed_rows(spark, folder).join(ledger, schemas.FILE_PATH, "left_semi")
    return loaded.agg(
        F.max("ngay").alias("mark"),
        F.countDistinct(schemas.FILE_PATH).alias("loaded_files"),
        F.count(F.lit(1)).alias("loaded_rows"),
    )


CURRENT_MARK_SQL = """
SELECT max(ngay) AS mark, count(DISTINCT file_path)::BIGINT AS loaded_files, count(*)::BIGINT AS loaded_rows
FROM giao_dich g WHERE EXISTS (SELECT 1 FROM file_ledger f WHERE f.ten_file = g.file_path)
"""


# ------------------------------------------------------ late rows per file


def late_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per file dated no later than the greatest date of all earlier files:
    rows a strict date cursor would never extract."""
    files = loadable_files(landing_objects(spark, folder)).select("path", "modified_at")
    rows = landed_rows(spark, folder).withColumn("_date", F.when(valid_date("ngay"), F.col("ngay")))
    per_file = rows.groupBy(F.col(schemas.FILE_PATH).alias("path")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_date").alias("_max_date")
    )
    marks = running_max(
        files.join(per_file, "path", "left"), ["modified_at", "path"], utc_day("modified_at"), "_max_date", "mark_before"
    )
    with_rows = marks.where(F.col("rows").isNotNull()).select("path", "mark_before", "rows")
    late = (
        rows.join(with_rows.select(F.col("path").alias(schemas.FILE_PATH), "mark_before"), schemas.FILE_PATH)
        .where(F.col("_date") <= F.col("mark_before"))
        .groupBy(F.col(schemas.FILE_PATH).alias("path"))
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )
    return with_rows.join(late, "path", "left").select(
        "path", "mark_before", "rows", F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows")
    )


LATE_ROWS_PER_FILE_SQL = f"""
WITH {LOADABLE_FILES_SQL},
per_file AS (
  SELECT l.path, l.modified_at, count(g.file_path) AS n,
         max(CASE WHEN {valid_date_sql("g.ngay")} THEN g.ngay END) AS mx
  FROM loadable l LEFT JOIN giao_dich g ON g.file_path = l.path GROUP BY 1, 2
),
marks AS (
  SELECT path, n, max(mx) OVER (ORDER BY modified_at, path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
  FROM per_file
)
SELECT m.path, m.mark_before, m.n::BIGINT AS rows,
       (SELECT count(*) FROM giao_dich g WHERE g.file_path = m.path AND {valid_date_sql("g.ngay")}
          AND g.ngay <= m.mark_before)::BIGINT AS late_rows
FROM marks m WHERE m.n > 0
"""


# ------------------------------------------------------------ files by footer


def file_screen_by_footer(spark: SparkSession, folder: str) -> DataFrame:
    """What the footer of each uploaded file says: verdict, row groups and rows.

    Finds files with lost parts or other columns before a load, without reading their data."""
    return footers_of_contents(read_table(spark, folder, "landing_uploads").select("path", "content")).select("path", "verdict", "row_groups", "row_count")


# ---------------------------------------------------- files changed after load


def files_changed_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded files whose present content differs from the content that was loaded.

    Versions of a file count in order of modified_at, then version_id. The
    loaded one is the last version up to the latest load of the file."""
    loaded = file_ledger(spark, folder).groupBy(F.col("ten_file").alias("path")).agg(F.max("thoi_gian").alias("loaded_at"))
    version = F.struct("modified_at", "version_id", "etag", "size_bytes")
    versions = read_table(spark, folder, "object_versions").join(loaded, "path")
    newest = versions.groupBy("path", "loaded_at").agg(F.max(F.when(F.col("modified_at") <= F.col("loaded_at"), version)).alias("then"), F.max(version).alias("now"))
    return newest.where("then.etag <> now.etag").select(
        "path",
        "loaded_at",
        F.col("then.etag").alias("loaded_etag"),
        F.col("now.etag").alias("current_etag"),
        F.col("now.modified_at").alias("changed_at"),
        (F.col("now.size_bytes") - F.col("then.size_bytes")).alias("size_change"),
    )


FILES_CHANGED_AFTER_LOAD_SQL = """
WITH loaded AS (SELECT ten_file AS path, max(thoi_gian) AS loaded_at FROM file_ledger GROUP BY 1),
ranked AS (
  SELECT v.*, l.loaded_at, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, version_id DESC) AS newest,
         row_number() OVER (PARTITION BY path, modified_at <= loaded_at ORDER BY modified_at DESC, version_id DESC) AS newest_of_side
  FROM object_versions v JOIN loaded l USING (path)
)
SELECT t.path, t.loaded_at, t.etag AS loaded_etag, n.etag AS current_etag, n.modified_at AS changed_at, n.size_bytes - t.size_bytes AS size_change
FROM ranked t JOIN ranked n ON t.path = n.path AND n.newest = 1
WHERE t.modified_at <= t.loaded_at AND t.newest_of_side = 1 AND t.etag <> n.etag
"""
