"""First extraction of a whole source table, landed as files of about equal size.

The ids at which the files begin are found from the table itself and noted with
the mark before anything is written. A retry keeps to them and writes only the
files that are not there yet, so no row lands twice.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.functions import run_stamp
from tierline.layers import Layers, conform, make_dirs
from tierline.operators.ranges import range_bounds, range_number
from tierline.plans.extract import IN_RANGES, SOURCE_NAME, join_parts, note_extract
from tierline.session import new_work_folder
from tierline.sources.tables import landed_rows

REPORT = "range_no long, lower long, upper long, row_count long"


def range_key(stamp: str, number: int) -> str:
    return f"raw/giao_dich_{stamp}_range{number:05}.parquet"


def land_in_ranges(source: DataFrame, layers: Layers, landing_root: str, run_ts: datetime, ranges: int = 16) -> DataFrame:
    """Land all rows of ``source`` by ranges of the transaction id, each as one file, then save the greatest date as the mark.

    Returns one row per file: range_no, lower (inclusive), upper (exclusive) and
    row_count. Rows without an id form file 0; an empty source lands nothing. If
    an earlier call stopped half-way, this one finishes it: rows dated after the
    mark noted then are left to the next extract."""
    layers.create()
    spark, stamp = layers.spark, run_stamp(run_ts)
    notes = layers.read(L.MARKS).where((F.col("source") == SOURCE_NAME) & F.col("bounds").isNotNull())
    noted = notes.where((F.col("status") == IN_RANGES) | (F.col("run_ts") == stamp)).orderBy(F.desc(F.col("status") == IN_RANGES), "run_ts").first()
    if noted:
        stamp, mark, bounds = noted.run_ts, noted.mark, noted.bounds
    else:
        if source.isEmpty():
            return spark.createDataFrame([], REPORT)
        mark, bounds = source.agg(F.max(schemas.DATE)).first()[0], range_bounds(source, schemas.TRANSACTION_ID, ranges)
        note_extract(layers, stamp, None, mark, None, IN_RANGES, bounds)
    if not noted or noted.status == IN_RANGES:
        due = source.where(F.coalesce(F.col(schemas.DATE) <= F.lit(mark), F.lit(True)))
        _land_missing_files(due, layers, landing_root, stamp, bounds)
    landed = _landed_files(spark, landing_root, stamp, len(bounds) + 1)
    rows = spark.read.schema(schemas.SOURCE_SCHEMA).parquet(*landed.values())
    counts = {r.name: r["count"] for r in rows.groupBy(F.col("_metadata.file_name").alias("name")).count().collect()}
    report = []
    for number, path in landed.items():
        lower = bounds[number - 2] if number > 1 else None
        upper = bounds[number - 1] if 0 < number <= len(bounds) else None
        report.append((number, lower, upper, counts[os.path.basename(path)]))
    if not noted or noted.status == IN_RANGES:
        note_extract(layers, stamp, None, mark, sum(counts.values()), "landed", bounds)
    return spark.createDataFrame(report, REPORT)


def _landed_files(spark: SparkSession, root: str, stamp: str, last: int) -> dict[int, str]:
    """The run's finished files by range number. Each was renamed into place, so one that is there is whole."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    store = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(conf)
    paths = {n: os.path.join(root, range_key(stamp, n)) for n in range(last + 1)}
    return {n: path for n, path in paths.items() if store.exists(jvm.org.apache.hadoop.fs.Path(path))}


def _land_missing_files(rows: DataFrame, layers: Layers, root: str, stamp: str, bounds: list[int]) -> None:
    """Write one file per range, beside the landing prefix, and move each to its key.

    All tasks write what they hold of each range; then the parts of each range
    are joined, all ranges at once."""
    spark = layers.spark
    there = list(_landed_files(spark, root, stamp, len(bounds) + 1))
    numbered = conform(rows, schemas.SOURCE_SCHEMA).withColumn("range_no", range_number(schemas.TRANSACTION_ID, bounds))
    work = os.path.join(root, f"unfinished-{uuid.uuid4().hex}")
    numbered.where(~F.col("range_no").isin(there)).write.partitionBy("range_no").option("compression", "zstd").parquet(f"{work}/parts")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    store = path(work).getFileSystem(conf)
    make_dirs(spark, os.path.join(root, "raw"))
    due = sorted(int(f.getPath().getName().split("=")[1]) for f in store.listStatus(path(f"{work}/parts")) if f.isDirectory())

    def joined(number: int) -> JavaObject:
        parts = spark.read.schema(schemas.SOURCE_SCHEMA).parquet(f"{work}/parts/range_no={number}")
        return join_parts(parts, f"{work}/range{number}")

    with ThreadPoolExecutor(len(due) or 1) as pool:
        for number, part in zip(due, pool.map(joined, due)):
            target = os.path.join(root, range_key(stamp, number))
            if not store.rename(part, path(target)):
                raise OSError(f"could not move a finished file to {target}")
            layers.written(target)
    store.delete(path(work), True)


def land_full_source(spark: SparkSession, folder: str, ranges: int = 16) -> DataFrame:
    """Land the folder's whole source table in a new landing zone; one row per file."""
    work = new_work_folder(spark, "full-extract")
    source = landed_rows(spark, folder).drop(schemas.FILE_PATH)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return land_in_ranges(source, Layers(spark, os.path.join(work, "lakehouse")), os.path.join(work, "landing"), now, ranges)
