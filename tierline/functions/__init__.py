"""Column expressions used across the operators (all JVM-side built-ins)."""

from tierline.functions.columns import (
    all_present,
    elapsed_ms,
    file_name,
    finite,
    hour_of_time,
    http_status,
    is_data_file,
    is_parquet_object,
    latency_ms,
    money,
    money_sum,
    month_of,
    run_stamp,
    top_prefix,
    utc_day,
    valid_date,
    weekday_of,
)

__all__ = [
    "all_present",
    "elapsed_ms",
    "file_name",
    "finite",
    "hour_of_time",
    "http_status",
    "is_data_file",
    "is_parquet_object",
    "latency_ms",
    "money",
    "money_sum",
    "month_of",
    "run_stamp",
    "top_prefix",
    "utc_day",
    "valid_date",
    "weekday_of",
]
