"""Declared schemas of the layered tables.

The source table has 26 nullable columns (Vietnamese names kept as they are
in the operational database).  Bronze and silver hold the same 26 columns;
the fact table and the two dimensions are projections of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 source columns of a transaction row, in table order, with their types.
SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ma_giao_dich", T.LongType()),  # transaction id (not unique)
    ("ma_khach_hang", T.LongType()),  # customer id
    ("ten", T.StringType()),  # customer name
    ("email", T.StringType()),
    ("so_dien_thoai", T.StringType()),  # phone
    ("dia_chi", T.StringType()),  # address
    ("thanh_pho", T.StringType()),  # city
    ("zipcode", T.StringType()),
    ("quoc_gia", T.StringType()),  # country
    ("tuoi", T.LongType()),  # age
    ("gioi_tinh", T.StringType()),  # gender
    ("phan_khuc_khach_hang", T.StringType()),  # customer segment
    ("ngay", T.StringType()),  # date, yyyy-MM-dd
    ("thoi_gian", T.StringType()),  # time of day, HH:mm:ss
    ("so_luong", T.LongType()),  # quantity
    ("gia", T.DoubleType()),  # unit price
    ("tong_tien", T.DoubleType()),  # line total
    ("loai_san_pham", T.StringType()),  # product category
    ("thuong_hieu", T.StringType()),  # brand
    ("phan_hoi", T.StringType()),  # feedback text
    ("phuong_thuc_giao_hang", T.StringType()),  # shipping method
    ("phuong_thuc_thanh_toan", T.StringType()),  # payment method
    ("trang_thai_don_hang", T.StringType()),  # order status
    ("danh_gia", T.LongType()),  # rating 1-5
    ("san_pham", T.StringType()),  # product name
    ("ma_san_pham", T.StringType()),  # product id
]

SOURCE_COLUMNS: list[str] = [name for name, _ in SOURCE_FIELDS]
SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SOURCE_FIELDS])

# Lineage column carried from the landing zone into bronze.
FILE_PATH = "file_path"
# Partition column of every layered table: the load batch a row belongs to.
BATCH_ID = "batch_id"

LANDED_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField(FILE_PATH, T.StringType(), True)])
BRONZE_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [T.StructField(BATCH_ID, T.LongType(), True)])
SILVER_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField(BATCH_ID, T.LongType(), True)])

TRANSACTION_ID = "ma_giao_dich"
CUSTOMER_KEY = "ma_khach_hang"
PRODUCT_KEY = "ma_san_pham"
DATE = "ngay"
TIME = "thoi_gian"
TOTAL = "tong_tien"
PRICE = "gia"

# Fact columns in fact-table order: ids, date, time, descriptors, measures.
FACT_COLUMNS: list[str] = [
    "ma_giao_dich",
    "ma_khach_hang",
    "ma_san_pham",
    "ngay",
    "thoi_gian",
    "phuong_thuc_giao_hang",
    "phuong_thuc_thanh_toan",
    "trang_thai_don_hang",
    "phan_hoi",
    "so_luong",
    "gia",
    "tong_tien",
    "danh_gia",
]

# Customer dimension: key first, then its 10 attributes.
CUSTOMER_COLUMNS: list[str] = [
    "ma_khach_hang",
    "ten",
    "email",
    "so_dien_thoai",
    "dia_chi",
    "thanh_pho",
    "zipcode",
    "quoc_gia",
    "tuoi",
    "gioi_tinh",
    "phan_khuc_khach_hang",
]

# Product dimension: key first, then category, brand and name.
PRODUCT_COLUMNS: list[str] = ["ma_san_pham", "loai_san_pham", "thuong_hieu", "san_pham"]

# Order that picks the row representing a new dimension member: the earliest
# by date, time and transaction id, then every other source column.
FIRST_ROW_ORDER: list[str] = [DATE, TIME, TRANSACTION_ID] + [
    c for c in SOURCE_COLUMNS if c not in (DATE, TIME, TRANSACTION_ID)
]


def source_type(column: str) -> T.DataType:
    return dict(SOURCE_FIELDS)[column]


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType(), True)])


def project_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, source_type(c), True) for c in columns])


FACT_SCHEMA = with_batch(project_schema(FACT_COLUMNS))
CUSTOMER_SCHEMA = with_batch(project_schema(CUSTOMER_COLUMNS))
PRODUCT_SCHEMA = with_batch(project_schema(PRODUCT_COLUMNS))

# Control tables.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField(BATCH_ID, T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField(BATCH_ID, T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
    ]
)
STATUS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType(), True),
        T.StructField("service", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("latency_ms", T.DoubleType(), False),
        T.StructField("checked_at", T.TimestampType(), True),
    ]
)
MARK_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("run_ts", T.StringType(), False),
        T.StructField("after", T.StringType(), True),
        T.StructField("mark", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("status", T.StringType(), False),
        # Where the files of an extract in ranges begin; NULL for an extract of one file.
        T.StructField("bounds", T.ArrayType(T.LongType()), True),
    ]
)
