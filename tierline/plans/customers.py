"""Customer analytics over the loaded history: RFM profile, top customers,
monthly cohorts, first appearances, and approximate distinct counts and
quantiles (sketches that merge map-side, so no group is gathered whole)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import finite, hour_of_time, money_sum, month_of, valid_date
from tierline.operators.cleaning import drop_incomplete, keep_positive
from tierline.operators.star import with_attributes
from tierline.operators.versions import state_versions
from tierline.plans.common import (
    HISTORY_MEMBERS_SQL,
    HISTORY_SILVER_SQL,
    Star,
    history_star,
    loadable_rows,
    money_sum_sql,
    valid_date_sql,
)


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(valid_date("ngay")).withColumn("day", F.try_to_date("ngay", "yyyy-MM-dd"))


# ------------------------------------------------------------- customer RFM


def customer_rfm_of(star: Star) -> DataFrame:
    """Recency, frequency and monetary profile per customer (walk-in included)."""
    return (
        _dated(star.facts)
        .groupBy(schemas.CUSTOMER_KEY)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.countDistinct("ma_giao_dich").alias("transactions"),
            F.countDistinct("day").alias("active_days"),
            money_sum("tong_tien").alias("revenue"),
        )
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rfm over the whole landed history (see ``customer_rfm_of``)."""
    return customer_rfm_of(history_star(spark, folder))


CUSTOMER_RFM_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT ma_khach_hang, min(CAST(ngay AS DATE)) AS first_day, max(CAST(ngay AS DATE)) AS last_day,
       count(DISTINCT ma_giao_dich)::BIGINT AS transactions, count(DISTINCT ngay)::BIGINT AS active_days,
       {money_sum_sql("tong_tien")} AS revenue
FROM silver WHERE {valid_date_sql("ngay")} GROUP BY 1
"""


# ------------------------------------------------------------ top customers


def top_customers_of(star: Star, top: int = 100) -> DataFrame:
    """The ``top`` customers by revenue (ties by id), with name and transactions.
    The global top-k is a distributed take-ordered: each task keeps its own
    best ``top`` rows and only those reach the final merge."""
    per_customer = star.facts.groupBy(schemas.CUSTOMER_KEY).agg(
        F.countDistinct("ma_giao_dich").alias("transactions"), money_sum("tong_tien").alias("revenue")
    )
    best = per_customer.orderBy(F.desc("revenue"), F.asc(schemas.CUSTOMER_KEY)).limit(top)
    named = with_attributes(best, star.customers, schemas.CUSTOMER_KEY, ["ten"])
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), F.asc(schemas.CUSTOMER_KEY))).cast("int")
    return named.select(rank.alias("rank"), "ma_khach_hang", "ten", "transactions", "revenue")


def top_customers(spark: SparkSession, folder: str, top: int = 100) -> DataFrame:
    """Top customers over the whole landed history (see ``top_customers_of``)."""
    return top_customers_of(history_star(spark, folder), top=top)


TOP_CUSTOMERS_SQL = f"""
WITH {HISTORY_MEMBERS_SQL},
per_customer AS (
  SELECT ma_khach_hang, count(DISTINCT ma_giao_dich)::BIGINT AS transactions, {money_sum_sql("tong_tien")} AS revenue
  FROM silver GROUP BY 1
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY r.revenue DESC, r.ma_khach_hang) AS INTEGER) AS rank,
         r.ma_khach_hang, c.ten, r.transactions, r.revenue
  FROM per_customer r JOIN customers c USING (ma_khach_hang)
)
SELECT * FROM ranked WHERE rank <= 100
"""


# --------------------------------------------------------- cohort retention


def cohort_retention_of(star: Star) -> DataFrame:
    """Customers active in each month after their first-purchase month."""
    active = (
        _dated(star.facts)
        .select(schemas.CUSTOMER_KEY, F.trunc("day", "month").alias("month_start"))
        .distinct()
    )
    cohorts = active.groupBy(schemas.CUSTOMER_KEY).agg(F.min("month_start").alias("cohort_start"))
    sizes = cohorts.groupBy("cohort_start").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month_start", "cohort_start").cast("int")
    return (
        active.join(cohorts, schemas.CUSTOMER_KEY)
        .groupBy("cohort_start", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
        .join(sizes, "cohort_start")
        .select(
            F.date_format("cohort_start", "yyyy-MM").alias("cohort_month"),
            "month_offset",
            "active_customers",
            "cohort_size",
        )
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention over the whole landed history (see ``cohort_retention_of``)."""
    return cohort_retention_of(history_star(spark, folder))


COHORT_RETENTION_SQL = f"""
WITH {HISTORY_SILVER_SQL},
active AS (
  SELECT DISTINCT ma_khach_hang, substr(ngay, 1, 7) AS month FROM silver WHERE {valid_date_sql("ngay")}
),
cohorts AS (SELECT ma_khach_hang, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', CAST(c.cohort_month || '-01' AS DATE), CAST(a.month || '-01' AS DATE)) AS INTEGER) AS month_offset,
       count(*)::BIGINT AS active_customers, s.cohort_size
FROM active a JOIN cohorts c USING (ma_khach_hang) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 4
"""


# ------------------------------------------------------ new members by month


def new_members_by_month_of(star: Star) -> DataFrame:
    """Customers and products seen for the first time in each month with facts."""
    dated = star.facts.where(valid_date("ngay")).withColumn("month", month_of("ngay"))
    months = dated.select("month").distinct()

    def firsts(key: str, name: str) -> DataFrame:
        first = dated.groupBy(key).agg(F.min("ngay").alias("_first"))
        return first.groupBy(month_of("_first").alias("month")).agg(F.count(F.lit(1)).alias(name))

    return (
        months.join(firsts(schemas.CUSTOMER_KEY, "new_customers"), "month", "left")
        .join(firsts(schemas.PRODUCT_KEY, "new_products"), "month", "left")
        .select(
            "month",
            F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
            F.coalesce("new_products", F.lit(0)).cast("bigint").alias("new_products"),
        )
    )


def new_members_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New members by month over the whole landed history (see ``new_members_by_month_of``)."""
    return new_members_by_month_of(history_star(spark, folder))


NEW_MEMBERS_BY_MONTH_SQL = f"""
WITH {HISTORY_SILVER_SQL},
dated AS (SELECT * FROM silver WHERE {valid_date_sql("ngay")}),
months AS (SELECT DISTINCT substr(ngay, 1, 7) AS month FROM dated),
nc AS (SELECT substr(f, 1, 7) AS month, count(*) AS n FROM (SELECT ma_khach_hang, min(ngay) AS f FROM dated GROUP BY 1) GROUP BY 1),
np AS (SELECT substr(f, 1, 7) AS month, count(*) AS n FROM (SELECT ma_san_pham, min(ngay) AS f FROM dated GROUP BY 1) GROUP BY 1)
SELECT m.month, COALESCE(nc.n, 0)::BIGINT AS new_customers, COALESCE(np.n, 0)::BIGINT AS new_products
FROM months m LEFT JOIN nc USING (month) LEFT JOIN np USING (month)
"""


# ----------------------------------------------- approximate distinct per day

# Relative standard deviation of the HyperLogLog++ sketch: well inside a 5% bound.
DISTINCT_RSD = 0.01


def distinct_customers_per_day_approx_of(star: Star) -> DataFrame:
    """Estimated distinct customers per day, from mergeable HyperLogLog++ sketches."""
    return (
        _dated(star.facts)
        .groupBy("day")
        .agg(F.approx_count_distinct(schemas.CUSTOMER_KEY, DISTINCT_RSD).alias("customers"))
    )


def distinct_customers_per_day_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers per day approx over the whole landed history (see ``distinct_customers_per_day_approx_of``)."""
    return distinct_customers_per_day_approx_of(history_star(spark, folder))


# ------------------------------------------- approximate total quantiles

# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def total_quantiles_by_category_approx_of(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite totals per category."""
    facts = with_attributes(
        star.facts.drop("loai_san_pham"), star.products, schemas.PRODUCT_KEY, ["loai_san_pham"]
    ).where(finite("tong_tien"))
    q = F.percentile_approx("tong_tien", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        facts.groupBy("loai_san_pham")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select(
            "loai_san_pham",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
            "n",
        )
    )


def total_quantiles_by_category_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantiles by category approx over the whole landed history (see ``total_quantiles_by_category_approx_of``)."""
    return total_quantiles_by_category_approx_of(history_star(spark, folder))


# ------------------------------------------------------ repeat customers


def repeat_customers_by_month_of(star: Star) -> DataFrame:
    """Per month: customers with facts, those with two or more distinct
    transactions that month, and the repeat rate.  Per-customer counts are
    aggregated first, so a busy customer is one row before the monthly sum."""
    per_customer = (
        star.facts
        .where(valid_date("ngay"))
        .groupBy(month_of("ngay").alias("month"), schemas.CUSTOMER_KEY)
        .agg(F.countDistinct("ma_giao_dich").alias("_t"))
    )
    return per_customer.groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("_t") >= 2, F.lit(1))).alias("repeat_customers"),
        (F.count(F.when(F.col("_t") >= 2, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("repeat_rate"),
    )


def repeat_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat customers by month over the whole landed history (see ``repeat_customers_by_month_of``)."""
    return repeat_customers_by_month_of(history_star(spark, folder))


REPEAT_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {HISTORY_SILVER_SQL},
per_customer AS (
  SELECT substr(ngay, 1, 7) AS month, ma_khach_hang, count(DISTINCT ma_giao_dich) AS t
  FROM silver WHERE {valid_date_sql("ngay")} GROUP BY 1, 2
)
SELECT month, count(*)::BIGINT AS customers, count(*) FILTER (WHERE t >= 2)::BIGINT AS repeat_customers,
       CAST(count(*) FILTER (WHERE t >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM per_customer GROUP BY 1
"""


# ------------------------------------------------------ customer history

#: What the history keeps track of.
CUSTOMER_STATE = ["dia_chi", "phan_khuc_khach_hang"]


def customer_history_of(rows: DataFrame) -> DataFrame:
    """Every address and segment that a customer has had, with the time each applied.

    ``rows`` are transaction rows in any order, repeats allowed; those without a
    valid date and time tell nothing and are left out. A state that returns later
    is a new version."""
    order = [schemas.DATE, schemas.TIME, schemas.TRANSACTION_ID, *CUSTOMER_STATE]
    timed = rows.where(valid_date(schemas.DATE) & hour_of_time(schemas.TIME).isNotNull()).select(schemas.CUSTOMER_KEY, *order).distinct()
    at = F.try_to_timestamp(F.concat(schemas.DATE, F.lit("T"), schemas.TIME, F.lit("Z")))
    hour = F.concat(schemas.DATE, F.substring(schemas.TIME, 1, 2))
    return state_versions(timed, schemas.CUSTOMER_KEY, order, CUSTOMER_STATE, at, hour)


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer history over all clean landed rows (see ``customer_history_of``)."""
    return customer_history_of(keep_positive(drop_incomplete(loadable_rows(spark, folder))))


CUSTOMER_HISTORY_SQL = f"""
WITH {HISTORY_SILVER_SQL},
timed AS (
  SELECT DISTINCT ma_khach_hang, ngay, thoi_gian, ma_giao_dich, dia_chi, phan_khuc_khach_hang FROM silver
  WHERE {valid_date_sql("ngay")} AND regexp_full_match(thoi_gian, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
marked AS (
  SELECT *, lag(dia_chi) OVER w AS old_address, lag(phan_khuc_khach_hang) OVER w AS old_segment FROM timed
  WINDOW w AS (PARTITION BY ma_khach_hang ORDER BY ngay, thoi_gian, ma_giao_dich, dia_chi, phan_khuc_khach_hang)
),
starts AS (SELECT * FROM marked WHERE old_address IS DISTINCT FROM dia_chi OR old_segment IS DISTINCT FROM phan_khuc_khach_hang)
SELECT ma_khach_hang, row_number() OVER w AS version, dia_chi, phan_khuc_khach_hang,
       CAST(ngay || ' ' || thoi_gian AS TIMESTAMP) AS valid_from, CAST(lead(ngay || ' ' || thoi_gian) OVER w AS TIMESTAMP) AS valid_to
FROM starts WINDOW w AS (PARTITION BY ma_khach_hang ORDER BY ngay, thoi_gian, ma_giao_dich, dia_chi, phan_khuc_khach_hang)
"""
