"""The layered tables of one lakehouse: bronze, silver, gold and control.

Every table is a Parquet directory.  A data table has one part for each load,
named after the load's first batch, however many batches (landed files) the load
takes in; the rows carry their ``batch_id``.  So the number of files grows with
the data and not with the number of landed files, and a retried load replaces
exactly its own part.  Reads always use the declared schema, so an empty table
reads as an empty DataFrame.

The control tables are the file ledger (which landed file became which
batch, fixed before any data of the batch is written), the load log (one row
per table and batch, written after the table's data: a batch counts as
loaded into a table only once its log row exists), the status log of service
health checks and the extract marks.  The ledger and the load log are
append-only files without partitions (a repeated log row changes nothing),
so reading them never lists one directory per batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline import schemas

BRONZE = "bronze.giao_dich"
SILVER = "silver.giao_dich"
FACT = "gold.fact_giao_dich"
CUSTOMERS = "gold.dim_khach_hang"
PRODUCTS = "gold.dim_san_pham"
LEDGER = "control.file_ledger"
LOAD_LOG = "control.load_log"
STATUS_LOG = "control.status_log"
MARKS = "control.extract_marks"
RUN_LOG = "control.run_log"
# Running revenue by segment and category, kept by the stream as per-batch parts.
REVENUE_PARTS = "gold.revenue_segment_category_parts"
REVENUE_TRANSACTIONS = "gold.revenue_segment_category_transactions"
# One current row per transaction, in hash buckets; daily sales, a part for each day.
CURRENT = "gold.current_transactions"
DAILY_SALES = "gold.daily_sales"

DATA_TABLES = [BRONZE, SILVER, FACT, CUSTOMERS, PRODUCTS]
#: Names the parts of the data tables: the first batch of the load that wrote them, below zero for rows restored later.
LOAD = "load"

SCHEMAS: dict[str, T.StructType] = {
    BRONZE: schemas.BRONZE_SCHEMA,
    SILVER: schemas.SILVER_SCHEMA,
    FACT: schemas.FACT_SCHEMA,
    CUSTOMERS: schemas.CUSTOMER_SCHEMA,
    PRODUCTS: schemas.PRODUCT_SCHEMA,
    LEDGER: schemas.LEDGER_SCHEMA,
    LOAD_LOG: schemas.LOAD_LOG_SCHEMA,
    STATUS_LOG: T.StructType(schemas.STATUS_LOG_SCHEMA.fields + [T.StructField("run_ts", T.StringType(), False)]),
    MARKS: schemas.MARK_LOG_SCHEMA,
    RUN_LOG: T.StructType(
        [
            T.StructField("run_ts", T.TimestampType()),
            T.StructField("status", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("batches", T.LongType()),
            T.StructField("rows_added", T.LongType()),
        ]
    ),
    REVENUE_PARTS: T.StructType(
        [
            T.StructField("phan_khuc_khach_hang", T.StringType()),
            T.StructField("loai_san_pham", T.StringType()),
            T.StructField("facts", T.LongType()),
            T.StructField("new_transactions", T.LongType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("revenue", T.DecimalType(22, 2)),
            T.StructField(schemas.BATCH_ID, T.LongType()),
        ]
    ),
    REVENUE_TRANSACTIONS: T.StructType(
        [
            T.StructField("phan_khuc_khach_hang", T.StringType()),
            T.StructField("loai_san_pham", T.StringType()),
            T.StructField("ma_giao_dich", T.LongType()),
            T.StructField(schemas.BATCH_ID, T.LongType()),
        ]
    ),
    CURRENT: T.StructType(
        [
            *schemas.FACT_SCHEMA.fields,
            T.StructField("seen", T.ArrayType(T.BinaryType())),
            T.StructField("bucket", T.LongType()),
        ]
    ),
    DAILY_SALES: T.StructType(
        [
            T.StructField("ngay", T.StringType()),
            T.StructField("facts", T.LongType()),
            T.StructField("transactions", T.LongType()),
            T.StructField("revenue", T.DecimalType(22, 2)),
            T.StructField("part", T.StringType()),
        ]
    ),
}

#: The column that each data table's files are sorted by.
KEYS = {**dict.fromkeys([BRONZE, SILVER, FACT], schemas.TRANSACTION_ID), CUSTOMERS: schemas.CUSTOMER_KEY, PRODUCTS: schemas.PRODUCT_KEY}

PARTITIONS: dict[str, list[str]] = {
    **dict.fromkeys(DATA_TABLES, [LOAD]),
    LEDGER: [],
    LOAD_LOG: [],
    STATUS_LOG: ["run_ts"],
    MARKS: ["run_ts"],
    RUN_LOG: [],
    REVENUE_PARTS: [LOAD],
    REVENUE_TRANSACTIONS: [LOAD],
    CURRENT: ["bucket"],
    DAILY_SALES: ["part"],
}


class InjectedFailure(RuntimeError):
    """Raised on purpose after a chosen write, to test that runs resume."""


@dataclass
class Layers:
    """Locations and read/write helpers for the tables under ``root``.

    ``fail_after`` stops the process (raises :class:`InjectedFailure`) right
    after that many writes; it exists to prove retries are safe."""

    spark: SparkSession
    root: str
    fail_after: int | None = None
    writes: int = field(default=0)
    _created: bool = field(default=False, repr=False)

    def path(self, table: str) -> str:
        layer, name = table.split(".")
        return os.path.join(self.root, layer, name)

    def create(self) -> None:
        """Create every missing table (an empty directory) once per instance."""
        if self._created:
            return
        for table in SCHEMAS:
            make_dirs(self.spark, self.path(table))
        self._created = True

    def read(self, table: str) -> DataFrame:
        if PARTITIONS[table] == [LOAD]:
            return self.read_loads(table).drop(LOAD)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_loads(self, table: str) -> DataFrame:
        """A table kept by load, with the column ``load``; a filter on it leaves the files of other loads alone."""
        return self.spark.read.schema(T.StructType([*SCHEMAS[table].fields, T.StructField(LOAD, T.LongType())])).parquet(self.path(table))

    def write(self, table: str, df: DataFrame, load: int = 0) -> None:
        """Replace the part of one ``load``, or in other tables the partitions present
        in ``df`` (and only those); a table without partitions (a log) is
        appended to, one file set per write."""
        conformed = conform(df, SCHEMAS[table])
        if PARTITIONS[table] == [LOAD]:
            conformed.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.path(table)}/{LOAD}={load}")
        elif PARTITIONS[table]:
            writer = conformed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*PARTITIONS[table]).parquet(self.path(table))
        else:
            conformed.write.mode("append").parquet(self.path(table))
        self.written(table)

    def remove_batches(self, table: str, batches: DataFrame) -> None:
        """Take the rows of some batches (``batch_id``) out of a data table. Loads without such rows keep their files."""
        held, batches = self.read_loads(table), F.broadcast(batches)
        touched = [r[0] for r in held.join(batches, schemas.BATCH_ID, "left_semi").select(LOAD).distinct().collect()]
        kept = held.where(F.col(LOAD).isin(touched)).join(batches, schemas.BATCH_ID, "left_anti")
        left = {r[0] for r in kept.select(LOAD).distinct().collect()}
        if left:
            # Written beside the old files, which are replaced once all new ones are complete.
            # These are ranges of the key already, so each task only puts what it has read in order.
            ordered = kept.sortWithinPartitions(LOAD, KEYS[table], schemas.BATCH_ID)
            ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(self.path(table))
            self.written(table)
        for load in sorted(set(touched) - left):
            self.write(table, self.spark.createDataFrame([], SCHEMAS[table]).coalesce(1), load)

    def written(self, what: str) -> None:
        """Count a write, and stop there if a test asked for it."""
        self.writes += 1
        if self.fail_after is not None and self.writes == self.fail_after:
            raise InjectedFailure(f"stopped after write {self.writes} ({what})")

    def register(self, database_prefix: str = "") -> None:
        """Expose the tables in the session catalog as external tables
        (``bronze.giao_dich``, ``silver.giao_dich``, ``gold.*``, ``control.*``)
        so they can be queried with SQL.  Dropping an external table only
        removes its catalog entry, never its files."""
        for table, schema in SCHEMAS.items():
            layer, name = table.split(".")
            db = f"{database_prefix}{layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            if self.spark.catalog.tableExists(f"`{db}`.`{name}`"):
                existing = self.spark.catalog.getTable(f"`{db}`.`{name}`")
                if existing.tableType != "EXTERNAL":
                    raise ValueError(f"{db}.{name} exists as a {existing.tableType} table; not replacing it")
                # Only the catalog entry of an external table goes; its files stay.
                self.spark.sql(f"DROP TABLE `{db}`.`{name}`")
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            # The parts by load are no column of the table: its files are found in whatever folder they are.
            by_load = PARTITIONS[table] == [LOAD]
            parts = "" if by_load else ", ".join(f"`{p}`" for p in PARTITIONS[table])
            layout = " OPTIONS (recursiveFileLookup 'true')" if by_load else f" PARTITIONED BY ({parts})" if parts else ""
            self.spark.sql(f"CREATE TABLE `{db}`.`{name}` ({cols}) USING parquet{layout} LOCATION '{self.path(table)}'")
            if parts:
                self.spark.sql(f"ALTER TABLE `{db}`.`{name}` RECOVER PARTITIONS")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory on whatever file system ``path`` names (through the
    session's Hadoop configuration, so object stores and HDFS work too)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order after checking that
    every name is present with the declared type.  Nothing is cast or
    filled silently: a missing column would otherwise turn into NULLs."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name].simpleString() != f.dataType.simpleString():
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError("rows do not fit the declared schema: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])
