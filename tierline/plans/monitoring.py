"""Service monitoring: status-log rows from health checks, daily availability,
latency percentiles and outages."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import run_stamp, utc_day
from tierline.layers import STATUS_LOG, Layers
from tierline.operators.status import distinct_checks, failure_runs, status_rows
from tierline.session import new_work_folder
from tierline.sources.tables import read_table


def health_probes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "health_probes")


def append_status(layers: Layers, probes: DataFrame, run_ts: datetime) -> None:
    """Add the results of health checks to the status log, under the time of the run."""
    layers.write(STATUS_LOG, status_rows(probes).withColumn("run_ts", F.lit(run_stamp(run_ts))))


def record_service_status(spark: SparkSession, folder: str) -> DataFrame:
    """Append one row per health check row (repeats included) to a new status log; returns the log."""
    layers = Layers(spark, new_work_folder(spark, "status"))
    append_status(layers, health_probes(spark, folder), datetime.now(timezone.utc))
    return layers.read(STATUS_LOG).drop("run_ts")


RECORD_SERVICE_STATUS_SQL = """
SELECT probe_id, service, CASE WHEN http_code = 200 THEN 'OK' ELSE 'FAIL' END AS status,
       COALESCE((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0, -1.0) AS latency_ms, started_at AS checked_at
FROM health_probes
"""

_DISTINCT_CHECKS_SQL = """
checks AS (
  SELECT DISTINCT ON (probe_id) probe_id, lower(trim(service)) AS service, started_at, finished_at,
         COALESCE(http_code = 200, false) AS ok,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1000.0 AS elapsed_ms
  FROM health_probes
)"""


def service_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Checks, OK, FAIL, no-response, availability and mean latency per service and UTC day."""
    checks = distinct_checks(health_probes(spark, folder))
    return (
        checks.groupBy("service", utc_day("started_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count(F.when(F.col("ok"), F.lit(1))).alias("ok"),
            F.count(F.when(~F.col("ok"), F.lit(1))).alias("fail"),
            F.count(F.when(F.col("finished_at").isNull(), F.lit(1))).alias("no_response"),
            F.avg("elapsed_ms").alias("avg_latency_ms"),
        )
        .select(
            "service",
            "day",
            "checks",
            "ok",
            "fail",
            "no_response",
            (F.col("ok") / F.col("checks")).cast("double").alias("availability"),
            "avg_latency_ms",
        )
    )


SERVICE_STATUS_DAILY_SQL = f"""
WITH {_DISTINCT_CHECKS_SQL}
SELECT service, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS checks,
       count(*) FILTER (WHERE ok)::BIGINT AS ok, count(*) FILTER (WHERE NOT ok)::BIGINT AS fail,
       count(*) FILTER (WHERE finished_at IS NULL)::BIGINT AS no_response,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS availability, avg(elapsed_ms) AS avg_latency_ms
FROM checks GROUP BY 1, 2
"""

# Accuracy of the quantile sketch: rank error at most n / LATENCY_ACCURACY.
LATENCY_ACCURACY = 10_000


def service_latency_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p95/p99 latency of successful checks per service.  A
    check without a finish time has no latency, so it is not among the n
    ranked values; a service without any has n 0 and no percentiles."""
    checks = distinct_checks(health_probes(spark, folder)).withColumn("latency", F.when(F.col("ok"), F.col("elapsed_ms")))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], LATENCY_ACCURACY)
    return checks.groupBy("service").agg(F.count("latency").alias("n"), q.alias("_q")).select(
        "service", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def service_outages(spark: SparkSession, folder: str, min_checks: int = 3) -> DataFrame:
    """Runs of at least ``min_checks`` consecutive failed checks per service."""
    return failure_runs(distinct_checks(health_probes(spark, folder)), min_checks)


SERVICE_OUTAGES_SQL = f"""
WITH {_DISTINCT_CHECKS_SQL},
runs AS (
  SELECT *, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY service ORDER BY started_at, probe_id) AS grp FROM checks
)
SELECT service, min(started_at) AS outage_start, max(started_at) AS outage_end, count(*)::BIGINT AS failed_checks
FROM runs WHERE NOT ok GROUP BY service, grp HAVING count(*) >= 3
"""
