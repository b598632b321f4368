"""Read the named Parquet tables of a folder (one `<name>.parquet` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tierline import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table lazily; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))


def landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed transaction rows (26 source columns plus file_path), typed as declared."""
    df = read_table(spark, folder, "giao_dich")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.LANDED_SCHEMA.fields])


def landing_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Object listing of the landing zone: path, size_bytes, modified_at, head, tail."""
    return read_table(spark, folder, "landing_objects")


def file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of files already loaded into bronze: ten_file, thoi_gian."""
    return read_table(spark, folder, "file_ledger")
