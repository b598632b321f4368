"""The landing zone: where extracts arrive as Parquet files.

A landing zone offers two things to the loads:

* ``objects(recorded)`` - the listing, in which files of ``recorded.path`` may be left out: ``path`` (key relative to the zone),
  ``size_bytes``, ``modified_at``, ``head`` and ``tail`` (first and last
  four bytes, NULL for an empty object);
* ``rows(files)`` - the transaction rows of the files named in ``files.path``,
  typed as declared, with ``file_path`` (the key) for lineage.

:class:`DirectoryLanding` reads a real directory (any Hadoop file system);
:class:`TableLanding` serves a listing and rows that are already tables.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline import schemas
from tierline.operators.files import unrecorded
from tierline.sources.parquet_files import damaged, footers_of_files, list_files, open_file, read_rows

OBJECT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampType(), False),
        T.StructField("head", T.BinaryType(), True),
        T.StructField("tail", T.BinaryType(), True),
    ]
)


# Functions of this module run on executors; ship them by value so workers
# need nothing but pyarrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Landing(Protocol):
    def objects(self, recorded: DataFrame | None = None) -> DataFrame: ...

    def rows(self, files: DataFrame) -> DataFrame: ...

    def screen(self, files: DataFrame) -> DataFrame: ...


@dataclass
class TableLanding:
    """A landing zone given as a listing table and a table of landed rows."""

    listing: DataFrame
    landed: DataFrame

    def objects(self, recorded: DataFrame | None = None) -> DataFrame:
        return self.listing.select(*[F.col(f.name).cast(f.dataType) for f in OBJECT_SCHEMA.fields])

    def rows(self, files: DataFrame) -> DataFrame:
        keys = files.select(F.col("path").alias(schemas.FILE_PATH)).distinct()
        return self.landed.join(keys, schemas.FILE_PATH, "left_semi")

    def screen(self, files: DataFrame) -> DataFrame:
        """Rows are already typed tables: every file with sound ends is readable."""
        return files.withColumn("problem", F.lit(None).cast("string"))


def _edge_bytes(batches: Iterator[pa.RecordBatch], storage: dict | None) -> Iterator[pa.RecordBatch]:
    """Read the first and last 4 bytes of each listed file (runs on executors); NULL for empty files."""
    for batch in batches:
        edges = []
        for uri, size in zip(batch["uri"].to_pylist(), batch["size_bytes"].to_pylist()):
            with open_file(uri, storage) as f:
                edges.append((f.read_at(min(4, size), 0), f.read_at(min(4, size), max(0, size - 4))) if size else (None, None))
        heads, tails = zip(*edges) if edges else ((), ())
        listed = [batch[c] for c in ("path", "size_bytes", "modified_at")]
        yield pa.RecordBatch.from_arrays([*listed, pa.array(heads, pa.binary()), pa.array(tails, pa.binary())], [f.name for f in OBJECT_SCHEMA.fields])


@dataclass
class DirectoryLanding:
    """A landing zone that is a directory tree of files, of any names.

    Keys are paths relative to ``root`` (e.g. ``raw/giao_dich_x.parquet``), kept
    exactly as they are. Files are listed, checked and read by the executors."""

    spark: SparkSession
    root: str
    #: For S3-compatible stores: endpoint_override, access_key, secret_key and other options of pyarrow's S3FileSystem.
    storage: dict | None = None

    def _uri_root(self) -> str:
        return self.root if ":" in self.root.split("/")[0] else "file:" + os.path.abspath(self.root)

    def _located(self, files: DataFrame) -> DataFrame:
        return files.withColumn("uri", F.concat(F.lit(self._uri_root().rstrip("/") + "/"), F.col("path")))

    def objects(self, recorded: DataFrame | None = None) -> DataFrame:
        storage, listed = self.storage, list_files(self.spark, self._uri_root(), self.storage)
        if recorded is not None:
            listed = unrecorded(listed, recorded)
        return listed.mapInArrow(lambda batches: _edge_bytes(batches, storage), OBJECT_SCHEMA)

    def screen(self, files: DataFrame) -> DataFrame:
        """Add ``problem``: NULL for a file that has exactly the declared columns
        and whose every row group decodes, else why it cannot be loaded."""
        judged = footers_of_files(self._located(files), self.storage)
        broken = damaged(judged.where("verdict = 'loadable'"), self.storage).select(F.col("path").alias("_path"), F.col("problem").alias("_damage"))
        found = judged.join(broken, F.col("path") == F.col("_path"), "left")
        return found.select(*files.columns, F.coalesce("problem", "_damage").alias("problem"))

    def rows(self, files: DataFrame) -> DataFrame:
        return read_rows(footers_of_files(self._located(files.select("path").distinct()), self.storage), self.storage)
