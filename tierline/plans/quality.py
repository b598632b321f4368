"""Data-quality reports: what the silver rules drop, missing and empty values,
conflicting and repeated rows, malformed dates, dimension drift and
integrity between facts and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline import schemas
from tierline.functions import money_sum, month_of, valid_date
from tierline.operators.cleaning import FLOAT_COLUMNS, complete, positive
from tierline.operators.files import loadable_files, number_batches
from tierline.plans.common import (
    FILE_BATCH_ORDER,
    HISTORY_MEMBERS_SQL,
    HISTORY_SILVER_SQL,
    LOADABLE_FILES_SQL,
    history_silver,
    loadable_rows,
    money_sum_sql,
    valid_date_sql,
)
from tierline.sources.tables import landing_objects, read_table

_TEXT_COLUMNS = [n for n, t in schemas.SOURCE_FIELDS if isinstance(t, T.StringType)]

# ------------------------------------------------------ silver rejection report


def silver_rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch (every loadable file, in load order): rows landed, dropped for
    missing values, dropped for non-positive totals, dropped as exact copies
    within the batch, and kept."""
    rows = loadable_rows(spark, folder)
    flags = rows.groupBy(schemas.FILE_PATH).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(~complete(), F.lit(1))).alias("dropped_null"),
        F.count(F.when(complete() & ~positive(), F.lit(1))).alias("dropped_nonpositive"),
    )
    kept = history_silver(spark, folder).groupBy(schemas.FILE_PATH).agg(F.count(F.lit(1)).alias("silver_rows"))
    batches = number_batches(loadable_files(landing_objects(spark, folder)).select("path", "modified_at"))
    zero = F.lit(0).cast("bigint")
    return (
        batches.withColumnRenamed("path", schemas.FILE_PATH)
        .join(flags, schemas.FILE_PATH, "left")
        .join(kept, schemas.FILE_PATH, "left")
        .select(
            "batch_id",
            schemas.FILE_PATH,
            F.coalesce("raw_rows", zero).alias("raw_rows"),
            F.coalesce("dropped_null", zero).alias("dropped_null"),
            F.coalesce("dropped_nonpositive", zero).alias("dropped_nonpositive"),
            (
                F.coalesce("raw_rows", zero)
                - F.coalesce("dropped_null", zero)
                - F.coalesce("dropped_nonpositive", zero)
                - F.coalesce("silver_rows", zero)
            ).alias("dropped_copies"),
            F.coalesce("silver_rows", zero).alias("silver_rows"),
        )
    )


_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in schemas.SOURCE_COLUMNS) + " AND NOT isnan(gia) AND NOT isnan(tong_tien)"

SILVER_REJECTION_REPORT_SQL = f"""
WITH {HISTORY_SILVER_SQL},
batches AS (SELECT path AS file_path, row_number() OVER (ORDER BY modified_at, path)::BIGINT AS batch_id FROM loadable),
flags AS (
  SELECT file_path, count(*) AS raw_rows,
         count(*) FILTER (WHERE NOT COALESCE({_COMPLETE_SQL}, false)) AS dropped_null,
         count(*) FILTER (WHERE COALESCE({_COMPLETE_SQL}, false) AND tong_tien <= 0) AS dropped_nonpositive
  FROM landed GROUP BY 1
),
kept AS (SELECT file_path, count(*) AS silver_rows FROM silver GROUP BY 1)
SELECT b.batch_id, b.file_path, COALESCE(raw_rows, 0)::BIGINT AS raw_rows, COALESCE(dropped_null, 0)::BIGINT AS dropped_null,
       COALESCE(dropped_nonpositive, 0)::BIGINT AS dropped_nonpositive,
       (COALESCE(raw_rows, 0) - COALESCE(dropped_null, 0) - COALESCE(dropped_nonpositive, 0) - COALESCE(silver_rows, 0))::BIGINT AS dropped_copies,
       COALESCE(silver_rows, 0)::BIGINT AS silver_rows
FROM batches b LEFT JOIN flags USING (file_path) LEFT JOIN kept USING (file_path)
"""


# ------------------------------------------------------------- null profile


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, NaN and empty-string counts of every source column over all landed
    rows, computed in one scan (one partial aggregate per task)."""
    rows = read_table(spark, folder, "giao_dich")
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in schemas.SOURCE_COLUMNS:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"))
        nan = F.count(F.when(F.isnan(c), F.lit(1))) if c in FLOAT_COLUMNS else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"{c}__nan"))
        empty = F.count(F.when(F.col(c) == "", F.lit(1))) if c in _TEXT_COLUMNS else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"{c}__empty"))
    totals = rows.agg(*aggs)
    entries = ", ".join(
        f"'{c}', {i + 1}, `{c}__null`, `{c}__nan`, `{c}__empty`" for i, c in enumerate(schemas.SOURCE_COLUMNS)
    )
    return totals.selectExpr(
        f"stack({len(schemas.SOURCE_COLUMNS)}, {entries}) AS (column_name, position, null_rows, nan_rows, empty_rows)",
        "total_rows",
    ).select(
        "column_name",
        F.col("position").cast("int"),
        F.col("null_rows").cast("bigint"),
        F.col("nan_rows").cast("bigint"),
        F.col("empty_rows").cast("bigint"),
        "total_rows",
    )


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1}::INTEGER AS position, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_rows, "
    + (f"count(*) FILTER (WHERE isnan({c}))::BIGINT" if c in FLOAT_COLUMNS else "0::BIGINT")
    + " AS nan_rows, "
    + (f"count(*) FILTER (WHERE {c} = '')::BIGINT" if c in _TEXT_COLUMNS else "0::BIGINT")
    + " AS empty_rows, count(*)::BIGINT AS total_rows FROM giao_dich"
    for i, c in enumerate(schemas.SOURCE_COLUMNS)
)


# ----------------------------------------------- conflicting transaction ids


def _per_transaction(silver: DataFrame) -> DataFrame:
    return silver.groupBy(schemas.TRANSACTION_ID).agg(
        F.countDistinct(F.struct(*schemas.SOURCE_COLUMNS)).alias("versions"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(schemas.FILE_PATH).alias("batches"),
    )


def conflicting_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids whose silver rows hold two or more distinct versions."""
    return _per_transaction(history_silver(spark, folder)).where(F.col("versions") >= 2)


_ROW_SQL = "(" + ", ".join(schemas.SOURCE_COLUMNS) + ")"

CONFLICTING_TRANSACTION_IDS_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT ma_giao_dich, count(DISTINCT {_ROW_SQL})::BIGINT AS versions, count(*)::BIGINT AS rows,
       count(DISTINCT file_path)::BIGINT AS batches
FROM silver GROUP BY 1 HAVING count(DISTINCT {_ROW_SQL}) >= 2
"""


def cross_batch_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids with exact copies that survive into silver because they
    arrived in different batches.  Within a batch silver rows are distinct,
    so any surplus of rows over distinct rows spans batches."""
    per = _per_transaction(history_silver(spark, folder))
    return per.where(F.col("rows") > F.col("versions")).select(
        schemas.TRANSACTION_ID, (F.col("rows") - F.col("versions")).alias("extra_rows"), "batches"
    )


CROSS_BATCH_COPIES_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT ma_giao_dich, (count(*) - count(DISTINCT {_ROW_SQL}))::BIGINT AS extra_rows, count(DISTINCT file_path)::BIGINT AS batches
FROM silver GROUP BY 1 HAVING count(*) > count(DISTINCT {_ROW_SQL})
"""


# ------------------------------------------------------------ invalid dates


def invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL dates that are not valid yyyy-MM-dd days, per loadable file."""
    return (
        loadable_rows(spark, folder)
        .where(F.col("ngay").isNotNull() & ~valid_date("ngay"))
        .groupBy(F.col(schemas.FILE_PATH).alias("path"), "ngay")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


INVALID_DATES_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT file_path AS path, ngay, count(*)::BIGINT AS rows FROM landed
WHERE ngay IS NOT NULL AND NOT COALESCE({valid_date_sql("ngay")}, false) GROUP BY 1, 2
"""


# ------------------------------------------------------- attribute drift


def attribute_drift(silver: DataFrame, dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Per (key, attribute): how many distinct silver values of a known member
    match none of its stored dimension rows (exact comparison).

    Members buy often and change little: their states are made distinct first, and
    only values that the dimension lacks become rows of their own."""
    stored = dimension.groupBy(key).agg(*[F.collect_set(F.col(c).cast("string")).alias(f"_{c}") for c in attributes])
    states = silver.select(key, *attributes).distinct().join(stored, key)
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.array_contains(f"_{c}", F.col(c).cast("string")).alias("stored")) for c in attributes])
    changed = states.select(key, F.explode(F.filter(values, lambda v: ~v["stored"])).alias("v"))
    return changed.select(key, "v.column_name", "v.value").distinct().groupBy(key, "column_name").agg(F.count(F.lit(1)).alias("new_values"))


def customer_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Customer attributes that changed in silver but stay frozen in the dimension."""
    return attribute_drift(
        history_silver(spark, folder),
        read_table(spark, folder, "dim_khach_hang"),
        schemas.CUSTOMER_KEY,
        schemas.CUSTOMER_COLUMNS[1:],
    )


def product_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Product attributes that changed in silver but stay frozen in the dimension."""
    return attribute_drift(
        history_silver(spark, folder),
        read_table(spark, folder, "dim_san_pham"),
        schemas.PRODUCT_KEY,
        schemas.PRODUCT_COLUMNS[1:],
    )


def _drift_sql(dim: str, key: str, attributes: list[str]) -> str:
    def unpivot(src: str) -> str:
        return " UNION ".join(f"SELECT {key}, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {src}" for c in attributes)

    return f"""
WITH {HISTORY_SILVER_SQL},
seen AS ({unpivot("silver")}),
stored AS ({unpivot(dim)})
SELECT s.{key}, s.column_name, count(*)::BIGINT AS new_values FROM seen s
WHERE EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} = s.{key})
  AND NOT EXISTS (SELECT 1 FROM stored t WHERE t.{key} = s.{key} AND t.column_name = s.column_name AND t.value = s.value)
GROUP BY 1, 2
"""


CUSTOMER_ATTRIBUTE_DRIFT_SQL = _drift_sql("dim_khach_hang", schemas.CUSTOMER_KEY, schemas.CUSTOMER_COLUMNS[1:])
PRODUCT_ATTRIBUTE_DRIFT_SQL = _drift_sql("dim_san_pham", schemas.PRODUCT_KEY, schemas.PRODUCT_COLUMNS[1:])


# ------------------------------------------------------ dimension key conflicts


def key_conflicts(dimension: DataFrame, key: str, table_name: str) -> DataFrame:
    return (
        dimension.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(F.struct(*dimension.columns)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key"), "rows", "distinct_rows")
    )


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys stored more than once, in either gold dimension."""
    customers = key_conflicts(read_table(spark, folder, "dim_khach_hang"), schemas.CUSTOMER_KEY, "dim_khach_hang")
    products = key_conflicts(read_table(spark, folder, "dim_san_pham"), schemas.PRODUCT_KEY, "dim_san_pham")
    return customers.unionByName(products)


DIMENSION_KEY_CONFLICTS_SQL = f"""
SELECT 'dim_khach_hang' AS table_name, CAST(ma_khach_hang AS VARCHAR) AS key, count(*)::BIGINT AS rows,
       count(DISTINCT ({", ".join(schemas.CUSTOMER_COLUMNS)}))::BIGINT AS distinct_rows
FROM dim_khach_hang GROUP BY ma_khach_hang HAVING count(*) >= 2
UNION ALL
SELECT 'dim_san_pham', ma_san_pham, count(*)::BIGINT, count(DISTINCT ({", ".join(schemas.PRODUCT_COLUMNS)}))::BIGINT
FROM dim_san_pham GROUP BY ma_san_pham HAVING count(*) >= 2
"""


# ------------------------------------------------------ facts without dimension


def facts_without_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Silver facts whose customer or product has no row in the given dimensions."""
    facts = history_silver(spark, folder).select(schemas.CUSTOMER_KEY, schemas.PRODUCT_KEY)
    customers = read_table(spark, folder, "dim_khach_hang").select(schemas.CUSTOMER_KEY).distinct().withColumn("_c", F.lit(True))
    products = read_table(spark, folder, "dim_san_pham").select(schemas.PRODUCT_KEY).distinct().withColumn("_p", F.lit(True))
    flagged = facts.join(customers, schemas.CUSTOMER_KEY, "left").join(products, schemas.PRODUCT_KEY, "left")
    no_c = F.col("_c").isNull()
    no_p = F.col("_p").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count(F.when(no_c, F.lit(1))).alias("missing_customer"),
        F.count(F.when(no_p, F.lit(1))).alias("missing_product"),
        F.count(F.when(no_c & no_p, F.lit(1))).alias("missing_both"),
    )


FACTS_WITHOUT_DIMENSION_SQL = f"""
WITH {HISTORY_SILVER_SQL},
f AS (
  SELECT NOT EXISTS (SELECT 1 FROM dim_khach_hang d WHERE d.ma_khach_hang = s.ma_khach_hang) AS nc,
         NOT EXISTS (SELECT 1 FROM dim_san_pham d WHERE d.ma_san_pham = s.ma_san_pham) AS np
  FROM silver s
)
SELECT count(*)::BIGINT AS facts, count(*) FILTER (WHERE nc)::BIGINT AS missing_customer,
       count(*) FILTER (WHERE np)::BIGINT AS missing_product, count(*) FILTER (WHERE nc AND np)::BIGINT AS missing_both
FROM f
"""


# ------------------------------------------------ non-positive totals by month


def nonpositive_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Zero, negative and missing totals per month among landed rows of
    loadable files (copies included): the rows cleaning drops silently."""
    t = F.col("tong_tien")
    return (
        loadable_rows(spark, folder)
        .where(valid_date("ngay"))
        .groupBy(month_of("ngay").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(t == 0, F.lit(1))).alias("zero_totals"),
            F.count(F.when(t < 0, F.lit(1))).alias("negative_totals"),
            F.count(F.when(t.isNull() | F.isnan(t), F.lit(1))).alias("missing_totals"),
            money_sum(F.when(t < 0, t)).alias("negative_amount"),
        )
    )


NONPOSITIVE_TOTALS_BY_MONTH_SQL = f"""
WITH {LOADABLE_FILES_SQL}
SELECT substr(ngay, 1, 7) AS month, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE tong_tien = 0)::BIGINT AS zero_totals,
       count(*) FILTER (WHERE tong_tien < 0)::BIGINT AS negative_totals,
       count(*) FILTER (WHERE tong_tien IS NULL OR isnan(tong_tien))::BIGINT AS missing_totals,
       {money_sum_sql("CASE WHEN tong_tien < 0 THEN tong_tien END")} AS negative_amount
FROM giao_dich g JOIN loadable l ON g.file_path = l.path
WHERE {valid_date_sql("ngay")}
GROUP BY 1
"""


# ------------------------------------------------------- refunds by category


def refunds_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds (negative totals) per product category as stored on the landed
    rows of loadable files, copies included: the returns that cleaning drops
    from silver, with their share of the category's rows that carry a total."""
    t = F.col("tong_tien")
    return (
        loadable_rows(spark, folder)
        .where(t.isNotNull() & ~F.isnan(t))
        .groupBy("loai_san_pham")
        .agg(
            F.count(F.when(t < 0, F.lit(1))).alias("refund_rows"),
            money_sum(F.when(t < 0, -t)).alias("refund_amount"),
            F.count(F.when(t > 0, F.lit(1))).alias("sale_rows"),
            (F.count(F.when(t < 0, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("refund_share"),
        )
    )


REFUNDS_BY_CATEGORY_SQL = f"""
WITH {LOADABLE_FILES_SQL}
SELECT loai_san_pham, count(*) FILTER (WHERE tong_tien < 0)::BIGINT AS refund_rows,
       {money_sum_sql("CASE WHEN tong_tien < 0 THEN -tong_tien END")} AS refund_amount,
       count(*) FILTER (WHERE tong_tien > 0)::BIGINT AS sale_rows,
       CAST(count(*) FILTER (WHERE tong_tien < 0) AS DOUBLE) / count(*) AS refund_share
FROM giao_dich g JOIN loadable l ON g.file_path = l.path
WHERE tong_tien IS NOT NULL AND NOT isnan(tong_tien)
GROUP BY 1
"""


# ------------------------------------------------------ effect of batch bounds


def batch_boundary_effect_of(rows: DataFrame, batch_order: list[str]) -> DataFrame:
    """Dimension attributes that depend on how the rows were cut into batches.

    An insert-only dimension keeps a key's first row of its first batch. One row
    for each attribute that would differ if all rows had come in one batch."""
    effects = []
    for table, columns in (("dim_khach_hang", schemas.CUSTOMER_COLUMNS), ("dim_san_pham", schemas.PRODUCT_COLUMNS)):
        key, *attributes = columns
        first = [F.min(F.struct(*order)) for order in (batch_order + schemas.FIRST_ROW_ORDER, schemas.FIRST_ROW_ORDER)]
        members = rows.groupBy(key).agg(first[0].alias("own"), first[1].alias("all"))
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"own.{c}").cast("string").alias("per_file_value"), F.col(f"all.{c}").cast("string").alias("one_batch_value")) for c in attributes]
        effects.append(members.select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key"), F.inline(F.array(*pairs))))
    return effects[0].unionAll(effects[1]).where("per_file_value <> one_batch_value")


def batch_boundary_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of loading file by file on the dimensions of the landed history (see ``batch_boundary_effect_of``)."""
    return batch_boundary_effect_of(loadable_rows(spark, folder).where(complete() & positive()), FILE_BATCH_ORDER)


def _boundary_sql(table: str, members: str, columns: list[str]) -> str:
    key, *attributes = columns
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key, '{c}' AS column_name, CAST(m.{c} AS VARCHAR) AS per_file_value, CAST(o.{c} AS VARCHAR) AS one_batch_value "
        f"FROM {members} m JOIN one_{members} o USING ({key}) WHERE m.{c} <> o.{c}"
        for c in attributes
    )


BATCH_BOUNDARY_EFFECT_SQL = f"""
WITH {HISTORY_MEMBERS_SQL},
one_customers AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY ma_khach_hang ORDER BY {", ".join(schemas.FIRST_ROW_ORDER)}) = 1),
one_products AS (SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY ma_san_pham ORDER BY {", ".join(schemas.FIRST_ROW_ORDER)}) = 1)
{_boundary_sql("dim_khach_hang", "customers", schemas.CUSTOMER_COLUMNS)}
UNION ALL {_boundary_sql("dim_san_pham", "products", schemas.PRODUCT_COLUMNS)}
"""
