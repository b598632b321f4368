"""Scalar column expressions.

Everything here is a composition of built-in Spark SQL functions, so it stays
inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magic bytes that open and close every Parquet file.
PARQUET_MAGIC = b"PAR1"
# Smallest possible Parquet file: magic, 4-byte footer length, magic.
PARQUET_MIN_BYTES = 12
MICROS_PER_DAY = 86_400_000_000
# Money is summed as an exact decimal with two fraction digits.
MONEY_TYPE = "decimal(22,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def file_name(path: Column | str) -> Column:
    """Base name of an object key: the text after its last '/'."""
    return F.substring_index(_c(path), "/", -1)


def top_prefix(path: Column | str) -> Column:
    """Text of a key before its first '/', or the whole key when it has none."""
    return F.substring_index(_c(path), "/", 1)


def is_data_file(path: Column | str, prefix: str = "raw/") -> Column:
    """A key under the landing prefix that is not a directory marker."""
    p = _c(path)
    return p.startswith(prefix) & ~p.endswith("/")


def is_parquet_object(size: Column | str, head: Column | str, tail: Column | str) -> Column:
    """True for an object that can be a complete Parquet file: long enough, and
    starting and ending with the Parquet magic bytes.  NULL bytes give False."""
    magic = F.lit(bytearray(PARQUET_MAGIC))
    return F.coalesce(
        (_c(size) >= PARQUET_MIN_BYTES) & (_c(head) == magic) & (_c(tail) == magic),
        F.lit(False),
    )


def run_stamp(run_ts: datetime) -> str:
    """Time suffix of a landing file name, e.g. 20250316_094000."""
    return run_ts.strftime("%Y%m%d_%H%M%S")


def http_status(code: Column | str) -> Column:
    """'OK' for exactly HTTP 200, 'FAIL' for any other code or no response."""
    return F.when(_c(code) == 200, F.lit("OK")).otherwise(F.lit("FAIL"))


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """end - start in milliseconds with the microsecond fraction (NULL if either is NULL)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1000.0)


def latency_ms(start: Column | str, end: Column | str) -> Column:
    """Elapsed milliseconds of a health check; -1.0 when no response came back.
    Clock skew can make it negative, and that value is kept."""
    return F.coalesce(elapsed_ms(start, end), F.lit(-1.0))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def valid_date(text: Column | str) -> Column:
    """True when text is exactly yyyy-MM-dd and names a real calendar day."""
    t = _c(text)
    shaped = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.coalesce(shaped & F.try_to_date(t, "yyyy-MM-dd").isNotNull(), F.lit(False))


def month_of(text: Column | str) -> Column:
    """Month key yyyy-MM of a date string."""
    return F.substring(_c(text), 1, 7)


def weekday_of(day: Column | str) -> Column:
    """ISO weekday: 1 for Monday through 7 for Sunday."""
    return (F.weekday(_c(day)) + 1).cast("int")


def hour_of_time(text: Column | str) -> Column:
    """Hour of a HH:mm:ss time string, NULL when the text is not such a time."""
    t = _c(text)
    ok = t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(ok, F.substring(t, 1, 2).cast("int"))


def finite(x: Column | str) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    v = _c(x)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))


def money(x: Column | str) -> Column:
    """A finite amount rounded half-up to 2 decimals as an exact decimal; NULL
    for NaN and infinities, so they add nothing to a sum."""
    v = _c(x)
    return F.when(finite(v), F.round(v, 2).cast(MONEY_TYPE))


def money_sum(x: Column | str) -> Column:
    """Aggregate: exact sum of money(x), 0 when nothing finite was summed."""
    return F.coalesce(F.sum(money(x)), F.lit(0)).cast(MONEY_TYPE)


def all_present(columns: list[str], float_columns: list[str]) -> Column:
    """True when no column is NULL and no floating-point column is NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in float_columns:
        cond = cond & ~F.isnan(F.col(c))
    return cond
