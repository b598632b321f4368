"""Approximate jobs against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from tierline.functions import finite
from tierline.operators.status import distinct_checks
from tierline.plans.common import history_products, history_silver
from tierline.plans.customers import distinct_customers_per_day_approx, total_quantiles_by_category_approx
from tierline.plans.monitoring import health_probes, service_latency_percentiles_approx
from tierline.operators.star import with_attributes


def _rank_ok(values, q, got, n):
    values = sorted(values)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - exact) <= 0.01 * n for r in ranks)


def test_distinct_customers_within_five_percent(spark, odd):
    got = {r.day: r.customers for r in distinct_customers_per_day_approx(spark, odd).collect()}
    silver = history_silver(spark, odd).where(F.col("ngay").rlike(r"^\d{4}-\d{2}-\d{2}$"))
    exact = {
        r.day: r.n
        for r in silver.where(F.try_to_date("ngay", "yyyy-MM-dd").isNotNull())
        .groupBy(F.to_date("ngay").alias("day"))
        .agg(F.countDistinct("ma_khach_hang").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_total_quantiles_rank_error(spark, sf01):
    got = total_quantiles_by_category_approx(spark, sf01).collect()
    silver = history_silver(spark, sf01)
    facts = with_attributes(silver.drop("loai_san_pham"), history_products(silver), "ma_san_pham", ["loai_san_pham"])
    values = {}
    for r in facts.where(finite("tong_tien")).select("loai_san_pham", "tong_tien").collect():
        values.setdefault(r.loai_san_pham, []).append(r.tong_tien)
    assert {r.loai_san_pham for r in got} == set(values)
    for r in got:
        v = values[r.loai_san_pham]
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, q, x, len(v))


def test_service_without_latency_has_a_row(spark, tmp_path):
    rows = [(1, "Catalog ", "2025-01-01 00:00:00", "2025-01-01 00:00:01", 200), (2, "query_engine", "2025-01-01 00:00:00", None, None), (3, "query_engine", "2025-01-01 00:00:00", None, 200)]
    probes = spark.createDataFrame(rows, "probe_id long, service string, a string, b string, http_code int")
    probes.selectExpr("probe_id", "service", "timestamp(a) as started_at", "timestamp(b) as finished_at", "http_code").write.parquet(str(tmp_path / "health_probes.parquet"))
    found = sorted(map(tuple, service_latency_percentiles_approx(spark, str(tmp_path)).collect()))
    assert found == [("catalog", 1, 1000.0, 1000.0, 1000.0), ("query_engine", 0, None, None, None)]


def test_latency_percentiles_rank_error(spark, odd):
    got = service_latency_percentiles_approx(spark, odd).collect()
    checks = distinct_checks(health_probes(spark, odd)).where("ok AND elapsed_ms IS NOT NULL").select("service", "elapsed_ms").collect()
    values = {}
    for r in checks:
        values.setdefault(r.service, []).append(r.elapsed_ms)
    assert {r.service for r in got if r.n} == set(values)
    for r in got:
        v = values.get(r.service, [])
        assert r.n == len(v)
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(v, q, x, len(v))
