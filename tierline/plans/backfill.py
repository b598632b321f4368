"""Rows that the date cursor of the extract has passed over for good.

The extract takes rows dated after its mark. A row that reaches the source
late, with an earlier date or none, is never taken. ``land_missed`` finds these
rows and lands them for the next load; the mark stays as it is.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import run_stamp
from tierline.layers import conform
from tierline.operators.files import rows_of_files
from tierline.plans.extract import land_parts, written_in_parts
from tierline.plans.upkeep import row_digest
from tierline.session import new_work_folder
from tierline.sources.tables import file_ledger, landed_rows


def missed_rows(source: DataFrame, loaded: DataFrame, cursor: str = schemas.DATE) -> DataFrame:
    """Source rows that no later extract takes and that equal no loaded row; copies stay.

    The mark is the greatest cursor value loaded. Later extracts take what lies
    beyond it, so only rows up to it, or without a value, can be missed."""
    mark = loaded.agg(F.max(cursor)).scalar()
    behind = source.where(F.col(cursor).isNull() | (F.col(cursor) <= mark)).withColumn("_digest", row_digest())
    return behind.join(loaded.select(row_digest().alias("_digest")).distinct(), "_digest", "left_anti").drop("_digest")


def land_missed(source: DataFrame, loaded: DataFrame, landing_root: str, run_ts: datetime) -> DataFrame | None:
    """Land the missed rows as one file and return them; None, and no file, if there are none.

    Run it after a load, with all loaded rows: rows that are landed but not
    loaded yet count as missed. A retry with the same ``run_ts`` replaces its file."""
    missed = written_in_parts(conform(missed_rows(source, loaded), schemas.SOURCE_SCHEMA))
    if missed.isEmpty():
        return None
    target = os.path.join(landing_root, f"raw/giao_dich_{run_stamp(run_ts)}_missed.parquet")
    land_parts(missed, target)
    return source.sparkSession.read.schema(schemas.SOURCE_SCHEMA).parquet(target)


def backfill_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's source rows that the files of its ledger lack and later extracts would skip."""
    rows = landed_rows(spark, folder)
    recorded = file_ledger(spark, folder).select(F.col("ten_file").alias("path")).distinct()
    loaded, source = rows_of_files(rows, recorded), rows.drop(schemas.FILE_PATH)
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    landed = land_missed(source, loaded, new_work_folder(spark, "landing"), now)
    return landed if landed is not None else spark.createDataFrame([], schemas.SOURCE_SCHEMA)


BACKFILL_MISSED_ROWS_SQL = f"""
WITH loaded AS (SELECT * FROM giao_dich WHERE file_path IN (SELECT ten_file FROM file_ledger))
SELECT {", ".join(schemas.SOURCE_COLUMNS)} FROM giao_dich g
WHERE (ngay IS NULL OR ngay <= (SELECT max(ngay) FROM loaded))
  AND NOT EXISTS (SELECT 1 FROM loaded l WHERE {" AND ".join(f"l.{c} IS NOT DISTINCT FROM g.{c}" for c in schemas.SOURCE_COLUMNS)})
"""
