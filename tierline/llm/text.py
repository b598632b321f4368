"""Shared pieces of the text operators: input columns, splits, durable tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tierline.session import new_work_folder, shared_root
from tierline.sources.tables import read_table

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
#: They are also what ``bytes.split()`` splits at.
SPACES = r"[\x20\x09-\x0D]+"

_GAPS = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def plain_words(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and all non-ASCII characters, A-Z lower-cased."""
    return text.translate(_GAPS).split()


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """doc_id, the text as UTF-8 bytes (empty for NULL), and the columns named in `more`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"),
        *more,
    )


def remainder(divisor: int) -> Column:
    """crc32 of the doc_id written as text, modulo `divisor`; a NULL doc_id gives -1, which no split holds out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | T.StructType, at_once: int | None = None) -> DataFrame:
    """Apply `work` to every Arrow batch of every partition, or to `at_once` of its rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, at_once or batch.num_rows):
                if (out := work(batch.slice(start, at_once))) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def durable(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared checkpoint folder, so lost executors cannot take it along."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, kind: str) -> DataFrame:
    """`df` written once as a Parquet table in the shared work folder; for results too large for `durable`."""
    path = new_work_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_rows(docs: DataFrame) -> DataFrame:
    """Every row of `docs` as one struct column `row`, which results can be set beside without clashing names."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def map_rows(docs: DataFrame, judge: Callable[[str], tuple], names: str) -> DataFrame:
    """Column `row` and one column for each value that `judge` returns for the row's text (empty for NULL)."""
    rows = as_rows(docs) if docs.columns != ["row"] else docs
    added = T._parse_datatype_string(names)
    types = to_arrow_schema(added)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = [judge(text or "") for text in batch["row"].field("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch["row"], *[pa.array(c, f.type) for c, f in zip(zip(*results), types)]], ["row", *types.names])

    return map_batches(rows, work, T.StructType([*rows.schema.fields, *added.fields]))
