"""Revenue as it stood at earlier month ends, so that finance can explain restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import money_sum, month_of, utc_day, valid_date
from tierline.operators.cleaning import clean
from tierline.operators.files import loadable_files, rows_of_files
from tierline.plans.common import HISTORY_SILVER_SQL, money_sum_sql, valid_date_sql
from tierline.sources.tables import file_ledger, landed_rows, landing_objects


def revenue_as_reported_of(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Each month's facts and revenue at the end of every month in which a file was loaded.

    ``rows`` are landed rows with their file_path; ``loads`` has path and loaded_at, and
    a file counts from its first load. ``change`` is the difference to the month end
    before, NULL where a month first appears."""
    files = loads.groupBy("path").agg(F.date_format(utc_day(F.min("loaded_at")), "yyyy-MM").alias("loaded"))
    silver = clean(rows_of_files(rows, files, ["loaded"]), [schemas.FILE_PATH, "loaded"]).where(valid_date(schemas.DATE))
    added = silver.groupBy("loaded", month_of(schemas.DATE).alias("month")).agg(F.count(F.lit(1)).alias("facts"), money_sum(schemas.TOTAL).alias("revenue"))
    # From here on there is a row per pair of months at most.
    ends = files.agg(F.collect_set("loaded")).scalar()
    shown = added.withColumn("as_of", F.explode(ends)).where("as_of >= loaded")
    totals = shown.groupBy("as_of", "month").agg(F.sum("facts").alias("facts"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    before = F.lag("revenue").over(Window.partitionBy("month").orderBy("as_of"))
    return totals.withColumn("change", (F.col("revenue") - before).cast("decimal(22,2)"))


def revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue as reported over the folder's loaded files (see ``revenue_as_reported_of``)."""
    files = loadable_files(landing_objects(spark, folder)).select("path")
    ledger = file_ledger(spark, folder).select(F.col("ten_file").alias("path"), F.col("thoi_gian").alias("loaded_at"))
    return revenue_as_reported_of(landed_rows(spark, folder), files.join(ledger, "path"))


REVENUE_AS_REPORTED_SQL = f"""
WITH {HISTORY_SILVER_SQL},
loads AS (SELECT ten_file AS file_path, strftime(min(thoi_gian), '%Y-%m') AS loaded FROM file_ledger JOIN loadable ON path = ten_file GROUP BY 1),
ends AS (SELECT DISTINCT loaded AS as_of FROM loads),
totals AS (
  SELECT as_of, substr(ngay, 1, 7) AS month, count(*)::BIGINT AS facts, {money_sum_sql("tong_tien")} AS revenue
  FROM silver JOIN loads USING (file_path) JOIN ends ON loaded <= as_of WHERE {valid_date_sql("ngay")} GROUP BY ALL
),
places AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous FROM ends)
SELECT t.as_of, t.month, t.facts, t.revenue, CAST(t.revenue - b.revenue AS DECIMAL(22,2)) AS change
FROM totals t JOIN places p USING (as_of) LEFT JOIN totals b ON b.as_of = p.previous AND b.month = t.month
"""
