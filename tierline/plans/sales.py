"""Star queries over the loaded history: revenue by segment and category, by
day, month, city, payment, status, shipping, rating, age band and hour.

Each report is written against a :class:`Star` (facts plus one row per
customer and per product) in its ``*_of`` function, so it runs on the landed
history (``history_star``: silver rows and first-batch members) or on a
lakehouse's gold tables (``lakehouse_star``) alike; the job beside it takes
(spark, folder) and uses the landed history.  Revenue is the
exact sum of finite totals rounded to cents (infinite totals add nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions import hour_of_time, money_sum, month_of, valid_date, weekday_of
from tierline.operators.star import with_attributes
from tierline.plans.common import (
    HISTORY_MEMBERS_SQL,
    HISTORY_SILVER_SQL,
    Star,
    history_star,
    money_sum_sql,
    valid_date_sql,
)


def _facts_with(star: Star, customer_attrs: list[str], product_attrs: list[str]) -> DataFrame:
    """Facts carrying the named attributes of their customer and product."""
    facts = star.facts
    if customer_attrs:
        facts = with_attributes(facts.drop(*customer_attrs), star.customers, schemas.CUSTOMER_KEY, customer_attrs)
    if product_attrs:
        facts = with_attributes(facts.drop(*product_attrs), star.products, schemas.PRODUCT_KEY, product_attrs)
    return facts


def _dated(facts: DataFrame) -> DataFrame:
    """Facts whose ngay is a real yyyy-MM-dd date, with the date as `day`."""
    return facts.where(valid_date("ngay")).withColumn("day", F.try_to_date("ngay", "yyyy-MM-dd"))


# ------------------------------------------------------- revenue by segment


def revenue_by_segment_category_of(star: Star) -> DataFrame:
    facts = _facts_with(star, ["phan_khuc_khach_hang"], ["loai_san_pham"])
    return facts.groupBy("phan_khuc_khach_hang", "loai_san_pham").agg(
        F.count(F.lit(1)).alias("facts"),
        F.countDistinct("ma_giao_dich").alias("transactions"),
        F.sum("so_luong").cast("bigint").alias("quantity"),
        money_sum("tong_tien").alias("revenue"),
    )


def revenue_by_segment_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, facts, transactions and quantity by customer segment and
    product category over the whole loaded history."""
    return revenue_by_segment_category_of(history_star(spark, folder))


REVENUE_BY_SEGMENT_CATEGORY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL}
SELECT c.phan_khuc_khach_hang, p.loai_san_pham, count(*)::BIGINT AS facts,
       count(DISTINCT s.ma_giao_dich)::BIGINT AS transactions, sum(s.so_luong)::BIGINT AS quantity,
       {money_sum_sql("s.tong_tien")} AS revenue
FROM silver s JOIN customers c USING (ma_khach_hang) JOIN products p USING (ma_san_pham)
GROUP BY 1, 2
"""


# ------------------------------------------------------------ daily revenue


def daily_revenue_of(star: Star) -> DataFrame:
    """Facts, transactions, quantity and revenue per calendar day."""
    return (
        _dated(star.facts)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.countDistinct("ma_giao_dich").alias("transactions"),
            F.sum("so_luong").cast("bigint").alias("quantity"),
            money_sum("tong_tien").alias("revenue"),
        )
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue over the whole landed history (see ``daily_revenue_of``)."""
    return daily_revenue_of(history_star(spark, folder))


DAILY_REVENUE_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT CAST(ngay AS DATE) AS day, count(*)::BIGINT AS facts, count(DISTINCT ma_giao_dich)::BIGINT AS transactions,
       sum(so_luong)::BIGINT AS quantity, {money_sum_sql("tong_tien")} AS revenue
FROM silver WHERE {valid_date_sql("ngay")}
GROUP BY 1
"""


# ------------------------------------------------------ monthly by city


def monthly_revenue_by_city_of(star: Star) -> DataFrame:
    """Monthly revenue per customer city, the city taken from the customer's
    dimension attributes as stored (spellings are not merged)."""
    facts = _facts_with(star, ["thanh_pho"], [])
    return (
        facts.where(valid_date("ngay"))
        .withColumn("month", month_of("ngay"))
        .groupBy("month", "thanh_pho")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.countDistinct("ma_giao_dich").alias("transactions"),
            F.sum("so_luong").cast("bigint").alias("quantity"),
            money_sum("tong_tien").alias("revenue"),
        )
    )


def monthly_revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by city over the whole landed history (see ``monthly_revenue_by_city_of``)."""
    return monthly_revenue_by_city_of(history_star(spark, folder))


MONTHLY_REVENUE_BY_CITY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL}
SELECT substr(s.ngay, 1, 7) AS month, c.thanh_pho, count(*)::BIGINT AS facts,
       count(DISTINCT s.ma_giao_dich)::BIGINT AS transactions, sum(s.so_luong)::BIGINT AS quantity,
       {money_sum_sql("s.tong_tien")} AS revenue
FROM silver s JOIN customers c USING (ma_khach_hang)
WHERE {valid_date_sql("s.ngay")}
GROUP BY 1, 2
"""


# -------------------------------------------------- top products by category


def top_products_by_category_of(star: Star, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue in each category (ties by product id).

    Revenue is first aggregated per product (one row per product), and the
    per-category ranking then keeps only ``top`` rows per category on each
    task before the final shuffle (window group limit)."""
    per_product = star.facts.groupBy(schemas.PRODUCT_KEY).agg(money_sum("tong_tien").alias("revenue"))
    ranked = with_attributes(per_product, star.products, schemas.PRODUCT_KEY, ["loai_san_pham", "san_pham"])
    order = Window.partitionBy("loai_san_pham").orderBy(F.desc("revenue"), F.asc(schemas.PRODUCT_KEY))
    return (
        ranked.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= top)
        .select("loai_san_pham", "rank", "ma_san_pham", "san_pham", "revenue")
    )


def top_products_by_category(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Top products by category over the whole landed history (see ``top_products_by_category_of``)."""
    return top_products_by_category_of(history_star(spark, folder), top=top)


TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL},
per_product AS (
  SELECT ma_san_pham, {money_sum_sql("tong_tien")} AS revenue FROM silver GROUP BY 1
),
ranked AS (
  SELECT p.loai_san_pham, CAST(row_number() OVER (PARTITION BY p.loai_san_pham ORDER BY r.revenue DESC, r.ma_san_pham) AS INTEGER) AS rank,
         r.ma_san_pham, p.san_pham, r.revenue
  FROM per_product r JOIN products p USING (ma_san_pham)
)
SELECT * FROM ranked WHERE rank <= 10
"""


# -------------------------------------------------- brand share in category


def brand_share_in_category_of(star: Star) -> DataFrame:
    """Each brand's revenue and share of its category's revenue."""
    facts = _facts_with(star, [], ["loai_san_pham", "thuong_hieu"])
    per_brand = facts.groupBy("loai_san_pham", "thuong_hieu").agg(money_sum("tong_tien").alias("revenue"))
    category_total = F.sum("revenue").over(Window.partitionBy("loai_san_pham"))
    share = F.when(category_total != 0, F.col("revenue").cast("double") / category_total.cast("double"))
    return per_brand.withColumn("share", share)


def brand_share_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Brand share in category over the whole landed history (see ``brand_share_in_category_of``)."""
    return brand_share_in_category_of(history_star(spark, folder))


BRAND_SHARE_IN_CATEGORY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL},
per_brand AS (
  SELECT p.loai_san_pham, p.thuong_hieu, {money_sum_sql("s.tong_tien")} AS revenue
  FROM silver s JOIN products p USING (ma_san_pham) GROUP BY 1, 2
)
SELECT loai_san_pham, thuong_hieu, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY loai_san_pham) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY loai_san_pham) AS DOUBLE) END AS share
FROM per_brand
"""


# ------------------------------------------------ payment method mix monthly


def payment_method_mix_monthly_of(star: Star) -> DataFrame:
    """Facts, revenue and share of the month's facts per payment method."""
    per_method = (
        star.facts
        .where(valid_date("ngay"))
        .withColumn("month", month_of("ngay"))
        .groupBy("month", "phuong_thuc_thanh_toan")
        .agg(F.count(F.lit(1)).alias("facts"), money_sum("tong_tien").alias("revenue"))
    )
    month_facts = F.sum("facts").over(Window.partitionBy("month"))
    return per_method.withColumn("fact_share", F.col("facts").cast("double") / month_facts.cast("double"))


def payment_method_mix_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Payment method mix monthly over the whole landed history (see ``payment_method_mix_monthly_of``)."""
    return payment_method_mix_monthly_of(history_star(spark, folder))


PAYMENT_METHOD_MIX_MONTHLY_SQL = f"""
WITH {HISTORY_SILVER_SQL},
per_method AS (
  SELECT substr(ngay, 1, 7) AS month, phuong_thuc_thanh_toan, count(*)::BIGINT AS facts,
         {money_sum_sql("tong_tien")} AS revenue
  FROM silver WHERE {valid_date_sql("ngay")} GROUP BY 1, 2
)
SELECT *, CAST(facts AS DOUBLE) / CAST(sum(facts) OVER (PARTITION BY month) AS DOUBLE) AS fact_share FROM per_method
"""


# ----------------------------------------------------- order status by month


def order_status_by_month_of(star: Star) -> DataFrame:
    """Facts and transactions per order status and month."""
    return (
        star.facts
        .where(valid_date("ngay"))
        .withColumn("month", month_of("ngay"))
        .groupBy("month", "trang_thai_don_hang")
        .agg(F.count(F.lit(1)).alias("facts"), F.countDistinct("ma_giao_dich").alias("transactions"))
    )


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order status by month over the whole landed history (see ``order_status_by_month_of``)."""
    return order_status_by_month_of(history_star(spark, folder))


ORDER_STATUS_BY_MONTH_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT substr(ngay, 1, 7) AS month, trang_thai_don_hang, count(*)::BIGINT AS facts,
       count(DISTINCT ma_giao_dich)::BIGINT AS transactions
FROM silver WHERE {valid_date_sql("ngay")} GROUP BY 1, 2
"""


# --------------------------------------------------- shipping method ratings


def shipping_method_ratings_of(star: Star) -> DataFrame:
    """Facts, mean rating and share of low (<= 2) ratings per shipping method."""
    return (
        star.facts
        .groupBy("phuong_thuc_giao_hang")
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.avg(F.col("danh_gia").cast("double")).alias("avg_rating"),
            (F.count(F.when(F.col("danh_gia") <= 2, F.lit(1))) / F.count(F.lit(1))).cast("double").alias("low_share"),
        )
    )


def shipping_method_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping method ratings over the whole landed history (see ``shipping_method_ratings_of``)."""
    return shipping_method_ratings_of(history_star(spark, folder))


SHIPPING_METHOD_RATINGS_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT phuong_thuc_giao_hang, count(*)::BIGINT AS facts, avg(CAST(danh_gia AS DOUBLE)) AS avg_rating,
       CAST(count(*) FILTER (WHERE danh_gia <= 2) AS DOUBLE) / count(*) AS low_share
FROM silver GROUP BY 1
"""


# ------------------------------------------- rating distribution by category


def rating_distribution_by_category_of(star: Star) -> DataFrame:
    """Facts per (category, rating) present."""
    facts = _facts_with(star, [], ["loai_san_pham"])
    return facts.groupBy("loai_san_pham", "danh_gia").agg(F.count(F.lit(1)).alias("facts"))


def rating_distribution_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rating distribution by category over the whole landed history (see ``rating_distribution_by_category_of``)."""
    return rating_distribution_by_category_of(history_star(spark, folder))


RATING_DISTRIBUTION_BY_CATEGORY_SQL = f"""
WITH {HISTORY_MEMBERS_SQL}
SELECT p.loai_san_pham, s.danh_gia, count(*)::BIGINT AS facts
FROM silver s JOIN products p USING (ma_san_pham) GROUP BY 1, 2
"""


# ------------------------------------------------ revenue by age band/gender


def revenue_by_age_band_gender_of(star: Star) -> DataFrame:
    """Customers, facts and revenue by ten-year age band and gender."""
    facts = _facts_with(star, ["tuoi", "gioi_tinh"], [])
    return (
        facts.withColumn("age_band", (F.floor(F.col("tuoi") / 10) * 10).cast("bigint"))
        .groupBy("age_band", "gioi_tinh")
        .agg(
            F.countDistinct(schemas.CUSTOMER_KEY).alias("customers"),
            F.count(F.lit(1)).alias("facts"),
            money_sum("tong_tien").alias("revenue"),
        )
    )


def revenue_by_age_band_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by age band gender over the whole landed history (see ``revenue_by_age_band_gender_of``)."""
    return revenue_by_age_band_gender_of(history_star(spark, folder))


REVENUE_BY_AGE_BAND_GENDER_SQL = f"""
WITH {HISTORY_MEMBERS_SQL}
SELECT CAST(floor(c.tuoi / 10) * 10 AS BIGINT) AS age_band, c.gioi_tinh,
       count(DISTINCT s.ma_khach_hang)::BIGINT AS customers, count(*)::BIGINT AS facts,
       {money_sum_sql("s.tong_tien")} AS revenue
FROM silver s JOIN customers c USING (ma_khach_hang) GROUP BY 1, 2
"""


# ---------------------------------------------------- hourly sales pattern


def hourly_sales_pattern_of(star: Star) -> DataFrame:
    """Facts and revenue by ISO weekday (1 = Monday) and hour of day."""
    return (
        _dated(star.facts)
        .withColumn("hour", hour_of_time("thoi_gian"))
        .where(F.col("hour").isNotNull())
        .withColumn("weekday", weekday_of("day"))
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("facts"), money_sum("tong_tien").alias("revenue"))
    )


def hourly_sales_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly sales pattern over the whole landed history (see ``hourly_sales_pattern_of``)."""
    return hourly_sales_pattern_of(history_star(spark, folder))


HOURLY_SALES_PATTERN_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT CAST(isodow(CAST(ngay AS DATE)) AS INTEGER) AS weekday, CAST(substr(thoi_gian, 1, 2) AS INTEGER) AS hour,
       count(*)::BIGINT AS facts, {money_sum_sql("tong_tien")} AS revenue
FROM silver
WHERE {valid_date_sql("ngay")} AND regexp_full_match(thoi_gian, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2
"""


# --------------------------------------------------- category month growth


def category_month_growth_of(star: Star) -> DataFrame:
    """Month-over-month revenue growth per product category.  The previous
    month is the previous calendar month, joined by key (not by row order),
    so a gap month gives NULL."""
    facts = _facts_with(star, [], ["loai_san_pham"])
    monthly = (
        facts.where(valid_date("ngay"))
        .withColumn("month", month_of("ngay"))
        .groupBy("loai_san_pham", "month")
        .agg(money_sum("tong_tien").alias("revenue"))
    )
    next_month = F.date_format(F.add_months(F.try_to_date(F.concat(F.col("month"), F.lit("-01")), "yyyy-MM-dd"), 1), "yyyy-MM")
    prev = monthly.select(
        F.col("loai_san_pham").alias("_cat"), next_month.alias("_month"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(
        prev, (monthly["loai_san_pham"] == prev["_cat"]) & (monthly["month"] == prev["_month"]), "left"
    )
    growth = F.when(
        F.col("prev_revenue") != 0, F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1.0
    )
    return joined.select("loai_san_pham", "month", "revenue", "prev_revenue", growth.alias("growth"))


def category_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Category month growth over the whole landed history (see ``category_month_growth_of``)."""
    return category_month_growth_of(history_star(spark, folder))


CATEGORY_MONTH_GROWTH_SQL = f"""
WITH {HISTORY_MEMBERS_SQL},
monthly AS (
  SELECT p.loai_san_pham, substr(s.ngay, 1, 7) AS month, {money_sum_sql("s.tong_tien")} AS revenue
  FROM silver s JOIN products p USING (ma_san_pham)
  WHERE {valid_date_sql("s.ngay")} GROUP BY 1, 2
)
SELECT m.loai_san_pham, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.loai_san_pham = m.loai_san_pham
 AND p.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


# ---------------------------------------------------- average order value


def average_order_value_by_month_of(star: Star) -> DataFrame:
    """Per month: distinct transactions, revenue, and revenue per transaction
    (the average order value, as a double)."""
    monthly = (
        star.facts.where(valid_date("ngay"))
        .groupBy(month_of("ngay").alias("month"))
        .agg(F.countDistinct("ma_giao_dich").alias("transactions"), money_sum("tong_tien").alias("revenue"))
    )
    return monthly.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("transactions").cast("double"))


def average_order_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Average order value per month over the whole landed history (see ``average_order_value_by_month_of``)."""
    return average_order_value_by_month_of(history_star(spark, folder))


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = f"""
WITH {HISTORY_SILVER_SQL}
SELECT substr(ngay, 1, 7) AS month, count(DISTINCT ma_giao_dich)::BIGINT AS transactions,
       {money_sum_sql("tong_tien")} AS revenue,
       CAST({money_sum_sql("tong_tien")} AS DOUBLE) / count(DISTINCT ma_giao_dich) AS avg_order_value
FROM silver WHERE {valid_date_sql("ngay")} GROUP BY 1
"""
