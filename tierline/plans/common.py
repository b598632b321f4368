"""Silver rows and dimension members over the whole landed history.

Analytics read the landing zone as the layers would hold it after loading
every loadable file: each file is one batch (ordered by modified_at, then
path), cleaned with the silver rules inside that batch.  Customer and product
attributes are those an insert-only dimension would keep: from the first
batch holding the key, its earliest row there.

The SQL constants restate the same derivation for DuckDB, so tests can check
each query against an independent engine over the same Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierline import schemas
from tierline.operators.cleaning import clean
from tierline.operators.files import loadable_files, rows_of_files
from tierline.operators.star import customer_members, product_members
from tierline.sources.tables import landed_rows, landing_objects

# Batch order when every loadable file is its own batch.
FILE_BATCH_ORDER = ["modified_at", schemas.FILE_PATH]


def loadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows of loadable files, copies included, with the file's modified_at."""
    files = loadable_files(landing_objects(spark, folder)).select("path", "modified_at")
    return rows_of_files(landed_rows(spark, folder), files, ["modified_at"])


def history_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every loadable file, each file cleaned as its own batch.
    Columns: the 26 source columns, file_path and modified_at."""
    # modified_at is a function of the file, so keying the de-duplication on
    # it changes nothing, but every consumer (facts, both member tables) then
    # reads one identical aggregate and Spark shuffles the rows only once.
    return clean(loadable_rows(spark, folder), [schemas.FILE_PATH, "modified_at"])


def history_customers(silver: DataFrame) -> DataFrame:
    return customer_members(silver, FILE_BATCH_ORDER)


def history_products(silver: DataFrame) -> DataFrame:
    return product_members(silver, FILE_BATCH_ORDER)


@dataclass
class Star:
    """Facts with their two dimensions, one row per key in each dimension.
    Reports are written against this, so they run on the landed history or
    on a lakehouse's gold tables alike."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame


def history_star(spark: SparkSession, folder: str) -> Star:
    """The star of the whole landed history: silver rows as facts, members
    from the first batch holding each key."""
    silver = history_silver(spark, folder)
    return Star(silver, history_customers(silver), history_products(silver))


def lakehouse_star(layers) -> Star:
    """The star held by a lakehouse's gold tables (every loaded batch)."""
    from tierline import layers as L

    return Star(
        layers.read(L.FACT),
        layers.read(L.CUSTOMERS).drop(schemas.BATCH_ID),
        layers.read(L.PRODUCTS).drop(schemas.BATCH_ID),
    )


# ---------------------------------------------------------------- DuckDB SQL

_G_COLS = ", ".join(f"g.{c}" for c in schemas.SOURCE_COLUMNS)
_NOT_NULL = " AND ".join(f"g.{c} IS NOT NULL" for c in schemas.SOURCE_COLUMNS)
_FIRST_ORDER = ", ".join(["modified_at", "file_path"] + schemas.FIRST_ROW_ORDER)

# Loadable files of the landing listing.
LOADABLE_FILES_SQL = """
loadable AS (
  SELECT path, modified_at, size_bytes FROM landing_objects
  WHERE starts_with(path, 'raw/') AND NOT ends_with(path, '/') AND size_bytes >= 12
    AND head = 'PAR1'::BLOB AND tail = 'PAR1'::BLOB
)"""

# Rows of loadable files, then silver rows with each file as its own batch.
HISTORY_SILVER_SQL = (
    LOADABLE_FILES_SQL
    + f""",
landed AS (
  SELECT {_G_COLS}, g.file_path, l.modified_at
  FROM giao_dich g JOIN loadable l ON g.file_path = l.path
),
silver AS (
  SELECT DISTINCT {_G_COLS}, g.file_path, g.modified_at FROM landed g
  WHERE {_NOT_NULL} AND NOT isnan(g.gia) AND NOT isnan(g.tong_tien) AND g.tong_tien > 0
)"""
)

# Dimension members of the history: first batch, earliest row.
HISTORY_MEMBERS_SQL = (
    HISTORY_SILVER_SQL
    + f""",
customers AS (
  SELECT {", ".join(schemas.CUSTOMER_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY ma_khach_hang ORDER BY {_FIRST_ORDER}) AS rn FROM silver
  ) WHERE rn = 1
),
products AS (
  SELECT {", ".join(schemas.PRODUCT_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY ma_san_pham ORDER BY {_FIRST_ORDER}) AS rn FROM silver
  ) WHERE rn = 1
)"""
)

# Exact money sum: finite totals rounded to cents, as decimal(22,2).
MONEY_SUM_SQL = (
    "CAST(COALESCE(SUM(CASE WHEN isfinite({x}) THEN CAST(round({x}, 2) AS DECIMAL(22,2)) END), 0) AS DECIMAL(22,2))"
)

VALID_DATE_SQL = "(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)"


def money_sum_sql(x: str) -> str:
    return MONEY_SUM_SQL.format(x=x)


def valid_date_sql(x: str) -> str:
    return VALID_DATE_SQL.format(x=x)
