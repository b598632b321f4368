"""Streaming sources: landed files and health checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PROBE_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), True),
        T.StructField("finished_at", T.TimestampType(), True),
        T.StructField("http_code", T.IntegerType(), True),
    ]
)


def arrivals(spark: SparkSession, landing_root: str, prefix: str = "raw/") -> DataFrame:
    """Paths of the files that arrive under ``landing_root/prefix``, whatever
    their names and contents (nested keys included); no file is opened."""
    listing = "path string, modificationTime timestamp, length bigint, content binary"
    stream = spark.readStream.format("binaryFile").schema(listing).option("recursiveFileLookup", "true")
    return stream.load(os.path.join(landing_root, prefix)).select("path")


def probe_stream(spark: SparkSession, directory: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Health-check results arriving as Parquet files in ``directory``
    (only names matching ``file_glob``)."""
    reader = spark.readStream.schema(PROBE_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(directory)
