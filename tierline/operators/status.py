"""Health-check operators: status-log rows, de-duplicated checks and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions import elapsed_ms, http_status, latency_ms, utc_day
from tierline.operators.ordered import running_max


def status_rows(probes: DataFrame) -> DataFrame:
    """One status-log row per health check as recorded: service as stored,
    OK/FAIL, latency in milliseconds (-1.0 without a response) and check time."""
    return probes.select(
        "probe_id",
        "service",
        http_status("http_code").alias("status"),
        latency_ms("started_at", "finished_at").alias("latency_ms"),
        F.col("started_at").alias("checked_at"),
    )


def distinct_checks(probes: DataFrame) -> DataFrame:
    """Each probe once (its repeated rows are identical), with the service name
    trimmed and lower-cased, the OK flag and the elapsed time."""
    return (
        probes.dropDuplicates(["probe_id"])
        .withColumn("service", F.lower(F.trim("service")))
        .withColumn("ok", F.coalesce(F.col("http_code") == 200, F.lit(False)))
        .withColumn("elapsed_ms", elapsed_ms("started_at", "finished_at"))
    )


def failure_runs(checks: DataFrame, min_checks: int) -> DataFrame:
    """Maximal runs of consecutive failed checks per service, ordered by
    started_at then probe_id, keeping runs of at least ``min_checks``.

    A failed check belongs to the run opened after the last OK check before
    it.  That last OK is a running maximum computed day by day (so a busy
    service is spread over many tasks), and the runs are then plain groups."""
    marked = running_max(
        checks,
        ["started_at", "probe_id"],
        utc_day("started_at"),
        F.when(F.col("ok"), F.struct("started_at", "probe_id")),
        "_last_ok",
        partition=["service"],
        inclusive=True,
    )
    return (
        marked.where(~F.col("ok"))
        .groupBy("service", "_last_ok")
        .agg(
            F.min("started_at").alias("outage_start"),
            F.max("started_at").alias("outage_end"),
            F.count(F.lit(1)).alias("failed_checks"),
        )
        .where(F.col("failed_checks") >= min_checks)
        .select("service", "outage_start", "outage_end", "failed_checks")
    )
