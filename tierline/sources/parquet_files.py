"""Parquet files whatever their names, listed, judged and read by the executors.

Spark's own file reader takes a path for a pattern and passes over names that
begin with an underscore. These functions open files by their exact location,
one row group at a time, so a large file is shared out and a damaged one does
not stop the others. Functions that run on executors need only pyarrow there.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from io import BytesIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"PAR1"
#: What writers leave beside their files; never data.
_WRITER_FILES = re.compile(r"(^|/)(_SUCCESS|_temporary/.*|\.[^/]*\.crc)$")
_ARROW_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
#: The declared source columns as Arrow fields, and how Parquet stores each of these types.
SOURCE_FIELDS = {f.name: _ARROW_TYPES[f.dataType.simpleString()] for f in schemas.SOURCE_SCHEMA.fields}
_STORED = {("INT64", "NONE"): "int64", ("DOUBLE", "NONE"): "double", ("BYTE_ARRAY", "STRING"): "string"}


def arrow_location(uri: str) -> tuple[str, str]:
    """Scheme (as pyarrow names it) and plain path of a file's location; S3 paths start with the bucket."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return scheme, "/" + path.lstrip("/")
    return ("s3" if scheme in ("s3a", "s3n") else scheme), path.removeprefix("//")


def _store(uri: str, storage: dict | None) -> tuple[pafs.FileSystem, str]:
    """The file system of a location and the path in it; ``storage`` holds the options of pyarrow's S3 file system."""
    scheme, path = arrow_location(uri)
    if scheme == "file":
        return pafs.LocalFileSystem(), path
    if scheme == "s3":
        return pafs.S3FileSystem(**(storage or {})), path
    return pafs.FileSystem.from_uri(f"{scheme}://{quote(path)}")


def open_file(uri: str, storage: dict | None = None) -> pa.NativeFile:
    store, path = _store(uri, storage)
    return store.open_input_file(path)


# ------------------------------------------------------------------- listing


def list_files(spark: SparkSession, root: str, storage: dict | None = None) -> DataFrame:
    """Every file below the folder ``root`` (a URI): uri, path (its key, relative to root), size_bytes, modified_at.

    Folders of the first two levels are listed by tasks of their own."""
    schema = "path string, size_bytes long, modified_at timestamp"
    root = root.rstrip("/") + "/"

    def below(recursive: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = _store(root, storage)
            for batch in batches:
                for row in batch.to_pylist():
                    if row["size_bytes"] is not None:  # a file found before
                        yield pa.RecordBatch.from_pylist([row], batch.schema)
                        continue
                    found = store.get_file_info(pafs.FileSelector(base + row["path"], allow_not_found=True, recursive=recursive))
                    kept = [f for f in found if f.type == pafs.FileType.File or not recursive]
                    start = len(base.rstrip("/")) + 1
                    rows = [{"path": f.path[start:], "size_bytes": f.size if f.type == pafs.FileType.File else None, "modified_at": f.mtime} for f in kept]
                    yield pa.RecordBatch.from_pylist(rows, batch.schema)

        return run

    spread = spark.sparkContext.defaultParallelism
    found = spark.createDataFrame([("", None, None)], schema).coalesce(1)
    for recursive in (False, False, True):
        found = found.mapInArrow(below(recursive), schema).repartition(spread)
    found = found.where(~F.col("path").rlike(_WRITER_FILES.pattern))
    return found.select(F.concat(F.lit(root), "path").alias("uri"), "path", "size_bytes", "modified_at")


# ------------------------------------------------------------------- footers


def footer_start(size: int, end: bytes) -> int:
    """Where the metadata of a Parquet file begins, from its last eight bytes or more."""
    return size - 8 - int.from_bytes(end[-8:-4], "little")


def judge_footer(size: int, head: bytes, end: bytes) -> tuple[str, pq.FileMetaData | None]:
    """What a file's size, first four bytes and end (metadata and all behind it) say about it, and its metadata.

    ``not_parquet``: no complete Parquet file. ``bad_footer``: the metadata is
    cut or unreadable. ``missing_data``: a column chunk ends behind the place
    where the metadata begins, so a part was lost. ``wrong_schema``: not exactly
    the declared columns. Else ``loadable``."""
    if size < 12 or head != MAGIC or end[-4:] != MAGIC:
        return "not_parquet", None
    start = footer_start(size, end)
    if start < 4:
        return "bad_footer", None
    try:
        metadata = pq.read_metadata(BytesIO(MAGIC + end[start - size :]))
        chunks = [metadata.row_group(g).column(c) for g in range(metadata.num_row_groups) for c in range(metadata.num_columns)]
    except Exception:  # whatever makes the metadata unreadable
        return "bad_footer", None
    begins = [c.dictionary_page_offset if c.has_dictionary_page else c.data_page_offset for c in chunks]
    if any(at + chunk.total_compressed_size > start for at, chunk in zip(begins, chunks)):
        return "missing_data", metadata
    return ("wrong_schema" if schema_problems(metadata) else "loadable"), metadata


def _type_of(column: pq.ColumnSchema) -> str:
    """The declared type that a column stores, or what it stores instead."""
    logical = column.logical_type
    if column.max_repetition_level:
        return "repeated"
    if column.physical_type == "INT64" and logical.type == "INT":
        return "int64" if '"isSigned": true' in logical.to_json() else "unsigned"
    return _STORED.get((column.physical_type, logical.type)) or (column.physical_type if logical.type == "NONE" else logical.type).lower()


def schema_problems(metadata: pq.FileMetaData) -> list[str]:
    """How the columns differ from the declared ones; their order does not matter."""
    columns = [metadata.schema.column(i) for i in range(metadata.num_columns)]
    have = {c.path: _type_of(c) for c in columns}
    wrong = [f"{name} is {have.get(name, 'missing')}" for name, wanted in SOURCE_FIELDS.items() if have.get(name) != str(wanted)]
    return wrong + [f"{c.path} is not declared" for c in columns if c.path not in SOURCE_FIELDS] + ["a column stands twice"] * (len(have) < len(columns))


_FOOTER = "verdict string, problem string, row_groups long, row_count long"


def _footer_row(size: int, head: bytes, end: bytes) -> dict:
    verdict, metadata = judge_footer(size, head, end)
    problem = None if verdict == "loadable" else "; ".join([verdict.replace("_", " "), *(schema_problems(metadata) if verdict == "wrong_schema" else [])])
    counts = (metadata.num_row_groups, metadata.num_rows) if metadata else (None, None)
    return dict(zip(("verdict", "problem", "row_groups", "row_count"), (verdict, problem, *counts)))


def _add_footers(df: DataFrame, footers: Callable[[pa.RecordBatch], list[dict]], drop: list[str]) -> DataFrame:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields if f.name not in drop]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added = pa.schema({"verdict": pa.string(), "problem": pa.string(), "row_groups": pa.int64(), "row_count": pa.int64()})
        for batch in batches:
            found = pa.RecordBatch.from_pylist(footers(batch), added)
            names = [n for n in batch.schema.names if n not in drop]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *found.columns], [*names, *added.names])

    return df.mapInArrow(run, ", ".join([*kept, _FOOTER]))


def footers_of_contents(files: DataFrame) -> DataFrame:
    """Verdict, problem, row_groups and row_count for files held as rows (``content`` and any other columns).

    Only the footer leaves the JVM, not the content."""
    size, byte = F.octet_length("content"), lambda i: F.substring("content", -i, 1)
    length = F.conv(F.hex(F.concat(*[byte(i) for i in (5, 6, 7, 8)])), 16, 10).cast("long")
    cut = F.when((size >= 12) & (length <= size - 12), (length + 8).cast("int")).otherwise(F.least(size, F.lit(8)))
    ends = files.select("*", size.cast("long").alias("_size"), F.substring("content", 1, 4).alias("_head"), F.col("content").substr(size - cut + 1, cut).alias("_end")).drop("content")
    judged = lambda batch: [_footer_row(s, h, e) for s, h, e in zip(*(batch[c].to_pylist() for c in ("_size", "_head", "_end")))]
    return _add_footers(ends, judged, ["_size", "_head", "_end"])


def footers_of_files(files: DataFrame, storage: dict | None = None) -> DataFrame:
    """The same for files at ``uri``, read from the store with a few small requests each."""

    def read(uri: str) -> dict:
        try:
            with open_file(uri, storage) as f:
                size = f.size()
                end = f.read_at(min(size, 1 << 16), max(0, size - (1 << 16)))
                if size >= 12 and 4 <= footer_start(size, end) < size - len(end):
                    end = f.read_at(size - footer_start(size, end), footer_start(size, end))
                return _footer_row(size, f.read_at(min(size, 4), 0), end)
        except OSError as error:  # the others can still be judged
            return {"verdict": "unreadable", "problem": f"unreadable: {error}"}

    return _add_footers(files, lambda batch: [read(uri) for uri in batch["uri"].to_pylist()], [])


# ---------------------------------------------------------------------- rows


def _by_group(files: DataFrame) -> DataFrame:
    """One row per row group of each file, dealt to as many tasks as there are cores, four times over."""
    groups = F.explode(F.expr("sequence(0L, row_groups - 1)"))
    spread = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.where("row_groups > 0").select("uri", "path", groups.alias("row_group")).repartition(spread, "uri", "row_group")


def damaged(files: DataFrame, storage: dict | None = None) -> DataFrame:
    """Paths of files (uri, path, row_groups) of which some part cannot be decoded, with the reason."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                try:
                    with open_file(row["uri"], storage) as f:
                        pq.ParquetFile(f, page_checksum_verification=True).read_row_group(row["row_group"]).validate(full=True)
                except Exception as error:  # any part that does not decode keeps the file out
                    found.append({"path": row["path"], "problem": f"unreadable data: {error}"})
            yield pa.RecordBatch.from_pylist(found, pa.schema({"path": pa.string(), "problem": pa.string()}))

    return _by_group(files).mapInArrow(run, "path string, problem string").groupBy("path").agg(F.min("problem").alias("problem"))


def read_rows(files: DataFrame, storage: dict | None = None) -> DataFrame:
    """The source columns of sound files (uri, path, row_groups), and ``file_path``, the file's path exactly as given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*SOURCE_FIELDS.items(), (schemas.FILE_PATH, pa.string())])
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["uri"], storage) as f:
                    for part in pq.ParquetFile(f).iter_batches(row_groups=[row["row_group"]]):
                        key = pa.repeat(pa.scalar(row["path"]), part.num_rows)
                        yield pa.RecordBatch.from_arrays([*(part[name].cast(kind) for name, kind in SOURCE_FIELDS.items()), key], schema=schema)

    return _by_group(files).mapInArrow(run, schemas.LANDED_SCHEMA)
