"""Incremental extract from the operational source into the landing zone.

Rows with a cursor value strictly greater than the saved high-water mark are
landed as one file ``raw/giao_dich_<yyyyMMdd_HHmmss>.parquet`` with the declared
column types, and only then is the new mark (the greatest cursor value
landed) saved.  An empty extract lands nothing and keeps the mark.  A retry
overwrites its own landing file, so rows never land twice.  The cursor compares
as text by code point, like the source column.

``run_from_source`` does the whole way from the source to the gold tables.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.functions import run_stamp
from tierline.layers import Layers, conform, make_dirs
from tierline.plans.loads import fresh_layers, load_run, record_run, seed_dimension
from tierline.session import new_work_folder
from tierline.sources.landing import DirectoryLanding
from tierline.sources.tables import landed_rows, read_table

DEFAULT_MARK = "2025-08-16"
SOURCE_NAME = "giao_dich"
#: Status of an extract of the whole source that has not landed all its files yet.
IN_RANGES = "landing ranges"


def newer_than(df: DataFrame, column: str, mark: str | None) -> DataFrame:
    """Rows whose cursor is strictly after the mark; a NULL cursor never
    qualifies.  Written as a column predicate, so it reaches the source scan
    (Parquet row groups or the JDBC WHERE clause)."""
    if mark is None:
        return df.where(F.col(column).isNotNull())
    return df.where(F.col(column) > F.lit(mark))


def last_mark(layers: Layers, source: str = SOURCE_NAME) -> str | None:
    """The mark saved by the latest successful extract of ``source`` (one scalar)."""
    marks = layers.read(L.MARKS).where((F.col("source") == source) & (F.col("status") == "landed"))
    row = marks.orderBy(F.desc("run_ts")).select("mark").first()
    return row[0] if row else None


def landing_key(run_ts: datetime) -> str:
    return f"raw/giao_dich_{run_stamp(run_ts)}.parquet"


def unfinished(layers: Layers, source: str = SOURCE_NAME) -> tuple[datetime, str | None, str] | None:
    """Run time and mark range of an extract that stopped before it saved its mark (one row).

    Raises an error if the whole source is only partly landed: that must be finished first, or rows would land twice."""
    if not layers.read(L.MARKS).where((F.col("source") == source) & (F.col("status") == IN_RANGES)).isEmpty():
        raise RuntimeError(f"the first extract of {source} has not landed all its files; repeat it before taking new rows")
    row = layers.read(L.MARKS).where((F.col("source") == source) & (F.col("status") == "started")).orderBy(F.desc("run_ts")).first()
    return (datetime.strptime(row.run_ts, "%Y%m%d_%H%M%S"), row.after, row.mark) if row else None


def extract(
    source: DataFrame,
    layers: Layers,
    landing_root: str,
    run_ts: datetime,
    mark: str | None = None,
    cursor: str = schemas.DATE,
) -> tuple[DataFrame | None, str | None]:
    """Land the rows of ``source`` newer than the mark (the saved one unless
    given); returns the landed rows read back (None when nothing was new) and
    the mark in force afterwards.

    The run time and the range of cursor values are noted before anything is
    written. If an earlier extract stopped half-way, this call finishes it
    first: it writes the same range to the same file, so no row lands twice and
    none is left out."""
    layers.create()
    stamp = run_stamp(run_ts)
    done = layers.read(L.MARKS).where((F.col("source") == SOURCE_NAME) & (F.col("run_ts") == stamp) & (F.col("status") == "landed"))
    finished = done.select("mark").first()
    if finished is not None:
        # This run already landed and saved its mark: a repeat changes nothing.
        return _landed(layers.spark, os.path.join(landing_root, landing_key(run_ts))), finished[0]
    begun = unfinished(layers)
    if begun:
        run_ts, after, through = begun
    else:
        after = mark if mark is not None else last_mark(layers)
        through = newer_than(source, cursor, after).agg(F.max(cursor)).first()[0]
        if through is None:
            return None, after
        note_extract(layers, run_stamp(run_ts), after, through, None, "started")
    rows = conform(newer_than(source, cursor, after).where(F.col(cursor) <= through), schemas.SOURCE_SCHEMA)
    target = os.path.join(landing_root, landing_key(run_ts))
    write_one_file(rows, target)
    layers.written(target)
    landed = _landed(layers.spark, target)
    note_extract(layers, run_stamp(run_ts), after, through, landed.count(), "landed")
    return landed, through


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SOURCE_SCHEMA).parquet(path)


def note_extract(layers: Layers, stamp: str, after: str | None, through: str | None, rows: int | None, status: str, bounds: list[int] | None = None) -> None:
    """Keep one row per extract: the later status replaces the earlier."""
    row = [(SOURCE_NAME, stamp, after, through, rows, status, bounds)]
    layers.write(L.MARKS, layers.spark.createDataFrame(row, schemas.MARK_LOG_SCHEMA))


def written_in_parts(df: DataFrame) -> DataFrame:
    """The same rows, read from a work folder that all tasks have written them to as packed columns."""
    spark = df.sparkSession
    work = new_work_folder(spark, "parts")
    df.write.option("compression", "zstd").parquet(work)
    return spark.read.schema(df.schema).parquet(work)


def join_parts(parts: DataFrame, folder: str) -> JavaObject:
    """Write rows that lie in files as the only Parquet file of a new folder; returns its path.

    One task writes the file. It reads the packed columns themselves, a small
    part of what the rows would take if they were sent to it in a shuffle."""
    parts.coalesce(1).write.parquet(folder)
    jvm, conf = parts.sparkSession.sparkContext._jvm, parts.sparkSession.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    (part,) = [f.getPath() for f in path.getFileSystem(conf).listStatus(path) if f.getPath().getName().startswith("part-")]
    return part


def write_one_file(df: DataFrame, target: str) -> None:
    """Write all rows as the single Parquet file ``target``, replacing it."""
    land_parts(written_in_parts(df), target)


def land_parts(parts: DataFrame, target: str) -> None:
    """The same for rows that lie in files already.

    The file is finished in a work folder and then moved, so a half-written one
    never appears under its key."""
    spark = parts.sparkSession
    part = join_parts(parts, new_work_folder(spark, "landing"))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    make_dirs(spark, os.path.dirname(target))
    # Copies over the old file where there is one; a plain rename would not replace it everywhere.
    jvm.org.apache.hadoop.fs.FileUtil.copy(part.getFileSystem(conf), part, path(target).getFileSystem(conf), path(target), False, True, conf)


def extract_increment(spark: SparkSession, folder: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Extract the folder's source rows dated after ``mark`` into a new
    landing zone; returns the landed rows (empty when nothing was new)."""
    source = landed_rows(spark, folder).drop(schemas.FILE_PATH)
    work = new_work_folder(spark, "extract")
    layers = Layers(spark, os.path.join(work, "lakehouse"))
    run_ts = datetime.now(timezone.utc).replace(tzinfo=None)
    landed, _ = extract(source, layers, os.path.join(work, "landing"), run_ts, mark)
    return landed if landed is not None else spark.createDataFrame([], schemas.SOURCE_SCHEMA)


def run_from_source(
    layers: Layers,
    source: DataFrame,
    landing: DirectoryLanding,
    run_ts: datetime | None = None,
    mark: str | None = None,
    probes: DataFrame | None = None,
) -> DataFrame:
    """One complete run: extract, land, load every layer, log the health checks.

    Returns target, rows_added and new_mark for the landing zone and each table.
    Stops at the first error, which becomes a row of the run log, and raises
    it. The next run finishes what this one began before it takes new rows."""
    run_ts = run_ts or datetime.now(timezone.utc).replace(tzinfo=None)
    layers.create()
    try:
        landed, new_mark = extract(source, layers, landing.root, run_ts, mark)
        count = landed.count() if landed is not None else 0
    except Exception as error:
        record_run(layers, run_ts, "failed", f"{type(error).__name__}: {error}", {})
        raise
    added = load_run(layers, landing, run_ts, probes=probes).added
    rows = [("landing", count, new_mark), *((table, added[table][1], new_mark) for table in L.DATA_TABLES)]
    return layers.spark.createDataFrame(rows, "target string, rows_added long, new_mark string")


def load_from_source(spark: SparkSession, folder: str, mark: str = DEFAULT_MARK) -> DataFrame:
    """Run from the folder's source rows to new tables that already hold its two dimensions."""
    layers = fresh_layers(spark)
    seed_dimension(layers, L.CUSTOMERS, read_table(spark, folder, "dim_khach_hang"))
    seed_dimension(layers, L.PRODUCTS, read_table(spark, folder, "dim_san_pham"))
    landing = DirectoryLanding(spark, new_work_folder(spark, "landing-zone"))
    source = landed_rows(spark, folder).drop(schemas.FILE_PATH)
    return run_from_source(layers, source, landing, mark=mark, probes=read_table(spark, folder, "health_probes"))


LOAD_FROM_SOURCE_SQL = f"""
WITH new AS (SELECT {", ".join(schemas.SOURCE_COLUMNS)} FROM giao_dich WHERE ngay > '{DEFAULT_MARK}'),
silver AS (
  SELECT DISTINCT * FROM new
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in schemas.SOURCE_COLUMNS)} AND NOT isnan(gia) AND NOT isnan(tong_tien) AND tong_tien > 0
),
added(target, n) AS (
  SELECT 'landing', count(*) FROM new UNION ALL SELECT 'bronze.giao_dich', count(*) FROM new
  UNION ALL SELECT 'silver.giao_dich', count(*) FROM silver UNION ALL SELECT 'gold.fact_giao_dich', count(*) FROM silver
  UNION ALL SELECT 'gold.dim_khach_hang', count(DISTINCT ma_khach_hang) FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dim_khach_hang d WHERE d.ma_khach_hang = s.ma_khach_hang)
  UNION ALL SELECT 'gold.dim_san_pham', count(DISTINCT ma_san_pham) FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dim_san_pham d WHERE d.ma_san_pham = s.ma_san_pham)
)
SELECT target, n::BIGINT AS rows_added, COALESCE((SELECT max(ngay) FROM new), '{DEFAULT_MARK}') AS new_mark FROM added
"""


EXTRACT_INCREMENT_SQL = f"""
SELECT {", ".join(schemas.SOURCE_COLUMNS)} FROM giao_dich WHERE ngay > '{DEFAULT_MARK}'
"""
