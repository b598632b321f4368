"""Column expressions on hand-picked edge values."""

import datetime as dt
from decimal import Decimal

from tierline.functions import file_name, hour_of_time, http_status, latency_ms, money, money_sum, top_prefix, utc_day, valid_date


def test_valid_date(spark):
    cases = {
        "2025-01-31": True,
        "2024-02-29": True,
        "2025-02-29": False,
        "2025-02-30": False,
        "2025/01/01": False,
        "2025-1-01": False,
        " 2025-01-01": False,
        "2025-01-01 ": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.ok for r in df.select("d", valid_date("d").alias("ok")).collect()}
    assert got == cases


def test_hour_of_time(spark):
    cases = {"00:00:00": 0, "23:59:59": 23, "24:00:00": None, "7:00:00": None, "12:60:00": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.h for r in df.select("t", hour_of_time("t").alias("h")).collect()} == cases


def test_money_rounds_half_up_and_skips_non_finite(spark):
    values = [2.675, 1.005, -2.675, 10.0, float("nan"), float("inf"), float("-inf"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.m for r in df.select(money("x").alias("m")).collect()]
    assert got == [Decimal("2.68"), Decimal("1.01"), Decimal("-2.68"), Decimal("10.00"), None, None, None, None]
    assert df.agg(money_sum("x")).first()[0] == Decimal("11.01")
    assert df.where("x IS NULL").agg(money_sum("x")).first()[0] == Decimal("0.00")


def test_status_latency_and_keys(spark):
    t0 = dt.datetime(2025, 1, 1, 23, 59, 59, 999000)
    rows = [(200, t0, t0 + dt.timedelta(microseconds=1500)), (503, t0, t0 - dt.timedelta(milliseconds=2)), (None, t0, None)]
    df = spark.createDataFrame(rows, "code int, s timestamp, e timestamp")
    got = [(r.st, r.ms) for r in df.select(http_status("code").alias("st"), latency_ms("s", "e").alias("ms")).collect()]
    assert got == [("OK", 1.5), ("FAIL", -2.0), ("FAIL", -1.0)]
    keys = spark.createDataFrame([("raw/backfill/a.parquet",), ("README",), ("raw/",)], "p string")
    assert [(r.f, r.t) for r in keys.select(file_name("p").alias("f"), top_prefix("p").alias("t")).collect()] == [
        ("a.parquet", "raw"),
        ("README", "README"),
        ("", "raw"),
    ]


def test_utc_day_ignores_session_time_zone(spark):
    instant = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
        assert df.select(utc_day("ts")).first()[0] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
