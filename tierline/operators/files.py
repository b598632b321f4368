"""Landing-zone file operators: which objects are data, which can be loaded,
which are still pending, and the batch each pending file becomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import file_name, is_data_file, is_parquet_object, utc_day
from tierline.operators.sequence import number_in_order

LANDING_PREFIX = "raw/"


def data_files(objects: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Objects under the landing prefix that are not directory markers.
    No extension check: every other key under the prefix is listed."""
    return objects.where(is_data_file("path", prefix))


def with_file_name(files: DataFrame) -> DataFrame:
    return files.withColumn("file_name", file_name("path"))


def loadable_flag(objects: DataFrame) -> Column:
    return is_parquet_object(objects["size_bytes"], objects["head"], objects["tail"])


def loadable_files(objects: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Data files whose size and magic bytes make them complete Parquet files."""
    return data_files(objects, prefix).where(loadable_flag(objects))


def unrecorded(files: DataFrame, ledger_paths: DataFrame, ledger_col: str = "path") -> DataFrame:
    """Files whose whole key is not in the ledger (exact, case-sensitive).
    A nested key sharing a loaded file's base name is still unrecorded."""
    recorded = ledger_paths.select(F.col(ledger_col).alias("_recorded")).where(F.col("_recorded").isNotNull())
    return files.join(recorded, files["path"] == recorded["_recorded"], "left_anti")


def number_batches(files: DataFrame, start: int | Column = 1) -> DataFrame:
    """Number files as load batches in order of modified_at, then path."""
    return number_in_order(files, ["modified_at", "path"], utc_day("modified_at"), schemas.BATCH_ID, start)


def rows_of_files(rows: DataFrame, files: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Landed rows of the given files (matched on the whole key), with
    ``carry`` columns of the file attached (e.g. its batch id)."""
    carry = carry or []
    f = files.select(F.col("path").alias(schemas.FILE_PATH), *carry)
    return rows.join(f, schemas.FILE_PATH)
