"""Named jobs of the library, each a function of (spark, folder), and the
DuckDB statements that state the same results independently (used to test
the jobs; a job whose result is approximate or runtime-dependent has none)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierline.plans import adhoc, backfill, customers, extract, feedback, full_extract, history, landing, loads, monitoring, quality, reported, restore, sales, upkeep
from tierline.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, tuple[Job, str | None]] = {
    # star queries over the loaded history
    "revenue_by_segment_category": (sales.revenue_by_segment_category, sales.REVENUE_BY_SEGMENT_CATEGORY_SQL),
    "daily_revenue": (sales.daily_revenue, sales.DAILY_REVENUE_SQL),
    "monthly_revenue_by_city": (sales.monthly_revenue_by_city, sales.MONTHLY_REVENUE_BY_CITY_SQL),
    "top_products_by_category": (sales.top_products_by_category, sales.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "brand_share_in_category": (sales.brand_share_in_category, sales.BRAND_SHARE_IN_CATEGORY_SQL),
    "payment_method_mix_monthly": (sales.payment_method_mix_monthly, sales.PAYMENT_METHOD_MIX_MONTHLY_SQL),
    "order_status_by_month": (sales.order_status_by_month, sales.ORDER_STATUS_BY_MONTH_SQL),
    "shipping_method_ratings": (sales.shipping_method_ratings, sales.SHIPPING_METHOD_RATINGS_SQL),
    "rating_distribution_by_category": (sales.rating_distribution_by_category, sales.RATING_DISTRIBUTION_BY_CATEGORY_SQL),
    "revenue_by_age_band_gender": (sales.revenue_by_age_band_gender, sales.REVENUE_BY_AGE_BAND_GENDER_SQL),
    "hourly_sales_pattern": (sales.hourly_sales_pattern, sales.HOURLY_SALES_PATTERN_SQL),
    "category_month_growth": (sales.category_month_growth, sales.CATEGORY_MONTH_GROWTH_SQL),
    "average_order_value_by_month": (sales.average_order_value_by_month, sales.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    "revenue_as_reported": (reported.revenue_as_reported, reported.REVENUE_AS_REPORTED_SQL),
    # customers
    "customer_rfm": (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "top_customers": (customers.top_customers, customers.TOP_CUSTOMERS_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "new_members_by_month": (customers.new_members_by_month, customers.NEW_MEMBERS_BY_MONTH_SQL),
    "distinct_customers_per_day_approx": (customers.distinct_customers_per_day_approx, None),
    "total_quantiles_by_category_approx": (customers.total_quantiles_by_category_approx, None),
    "repeat_customers_by_month": (customers.repeat_customers_by_month, customers.REPEAT_CUSTOMERS_BY_MONTH_SQL),
    "customer_history": (customers.customer_history, customers.CUSTOMER_HISTORY_SQL),
    "feedback_terms": (feedback.feedback_terms, feedback.FEEDBACK_TERMS_SQL),
    # landing zone and ledger
    "list_data_files": (landing.list_data_files, landing.LIST_DATA_FILES_SQL),
    "plan_pending_batches": (landing.plan_pending_batches, landing.PLAN_PENDING_BATCHES_SQL),
    "screen_landing_files": (landing.screen_landing_files, landing.SCREEN_LANDING_FILES_SQL),
    "rows_per_file": (landing.rows_per_file, landing.ROWS_PER_FILE_SQL),
    "base_name_collisions": (landing.base_name_collisions, landing.BASE_NAME_COLLISIONS_SQL),
    "ledger_double_loads": (landing.ledger_double_loads, landing.LEDGER_DOUBLE_LOADS_SQL),
    "ledger_missing_files": (landing.ledger_missing_files, landing.LEDGER_MISSING_FILES_SQL),
    "landing_usage_by_prefix": (landing.landing_usage_by_prefix, landing.LANDING_USAGE_BY_PREFIX_SQL),
    "current_mark": (landing.current_mark, landing.CURRENT_MARK_SQL),
    "late_rows_per_file": (landing.late_rows_per_file, landing.LATE_ROWS_PER_FILE_SQL),
    "file_screen_by_footer": (landing.file_screen_by_footer, None),
    "files_changed_after_load": (landing.files_changed_after_load, landing.FILES_CHANGED_AFTER_LOAD_SQL),
    # commit history
    "load_run_history": (history.load_run_history, history.LOAD_RUN_HISTORY_SQL),
    "table_commit_lineage": (history.table_commit_lineage, history.TABLE_COMMIT_LINEAGE_SQL),
    "latest_two_commits": (history.latest_two_commits, history.LATEST_TWO_COMMITS_SQL),
    "commits_between": (history.commits_between, history.COMMITS_BETWEEN_SQL),
    "layer_commit_lag": (history.layer_commit_lag, history.LAYER_COMMIT_LAG_SQL),
    # monitoring
    "record_service_status": (monitoring.record_service_status, monitoring.RECORD_SERVICE_STATUS_SQL),
    "service_status_daily": (monitoring.service_status_daily, monitoring.SERVICE_STATUS_DAILY_SQL),
    "service_latency_percentiles_approx": (monitoring.service_latency_percentiles_approx, None),
    "service_outages": (monitoring.service_outages, monitoring.SERVICE_OUTAGES_SQL),
    # data quality
    "silver_rejection_report": (quality.silver_rejection_report, quality.SILVER_REJECTION_REPORT_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "conflicting_transaction_ids": (quality.conflicting_transaction_ids, quality.CONFLICTING_TRANSACTION_IDS_SQL),
    "cross_batch_copies": (quality.cross_batch_copies, quality.CROSS_BATCH_COPIES_SQL),
    "invalid_dates": (quality.invalid_dates, quality.INVALID_DATES_SQL),
    "customer_attribute_drift": (quality.customer_attribute_drift, quality.CUSTOMER_ATTRIBUTE_DRIFT_SQL),
    "product_attribute_drift": (quality.product_attribute_drift, quality.PRODUCT_ATTRIBUTE_DRIFT_SQL),
    "dimension_key_conflicts": (quality.dimension_key_conflicts, quality.DIMENSION_KEY_CONFLICTS_SQL),
    "facts_without_dimension": (quality.facts_without_dimension, quality.FACTS_WITHOUT_DIMENSION_SQL),
    "nonpositive_totals_by_month": (quality.nonpositive_totals_by_month, quality.NONPOSITIVE_TOTALS_BY_MONTH_SQL),
    "batch_boundary_effect": (quality.batch_boundary_effect, quality.BATCH_BOUNDARY_EFFECT_SQL),
    "refunds_by_category": (quality.refunds_by_category, quality.REFUNDS_BY_CATEGORY_SQL),
    # loads (each writes a new lakehouse under the shared checkpoint folder)
    "load_bronze": (loads.load_bronze, loads.LOAD_BRONZE_SQL),
    "load_silver": (loads.load_silver, loads.LOAD_SILVER_SQL),
    "load_fact": (loads.load_fact, loads.LOAD_FACT_SQL),
    "load_customer_dimension": (loads.load_customer_dimension, loads.LOAD_CUSTOMER_DIMENSION_SQL),
    "load_product_dimension": (loads.load_product_dimension, loads.LOAD_PRODUCT_DIMENSION_SQL),
    "run_lakehouse_load": (loads.run_lakehouse_load, loads.RUN_LAKEHOUSE_LOAD_SQL),
    "initial_full_load": (loads.initial_full_load, loads.INITIAL_FULL_LOAD_SQL),
    "rerun_without_new_files": (loads.rerun_without_new_files, loads.RERUN_WITHOUT_NEW_FILES_SQL),
    "retry_after_failure": (loads.retry_after_failure, loads.RETRY_AFTER_FAILURE_SQL),
    "reconcile_layers": (loads.reconcile_layers, loads.RECONCILE_LAYERS_SQL),
    "extract_increment": (extract.extract_increment, extract.EXTRACT_INCREMENT_SQL),
    "land_full_source": (full_extract.land_full_source, None),
    "backfill_missed_rows": (backfill.backfill_missed_rows, backfill.BACKFILL_MISSED_ROWS_SQL),
    "run_from_source": (extract.load_from_source, extract.LOAD_FROM_SOURCE_SQL),
    "current_transactions": (upkeep.current_transactions, upkeep.CURRENT_TRANSACTIONS_SQL),
    "refresh_daily_sales": (upkeep.daily_sales_refreshed, upkeep.REFRESH_DAILY_SALES_SQL),
    "restore_incomplete_rows": (restore.restore_incomplete_rows, restore.RESTORE_INCOMPLETE_ROWS_SQL),
    "undo_double_landing": (upkeep.double_landings_undone, upkeep.UNDO_DOUBLE_LANDING_SQL),
    "run_sql_query": (adhoc.run_sql_query, adhoc.STAR_QUERY_SQL),
    # streams
    "stream_status_log": (streaming.stream_status_log_job, monitoring.RECORD_SERVICE_STATUS_SQL),
}
