"""Operators against brute-force answers on small invented rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tierline.functions import utc_day
from tierline.operators.chains import chain_positions
from tierline.operators.ordered import running_max, running_sum
from tierline.operators.sequence import number_in_order
from tierline.operators.status import distinct_checks, failure_runs


def _times(n, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    return [base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5)) for _ in range(n)]


def test_number_in_order_matches_sorting(spark):
    times = _times(200, 1)
    rows = [(f"p{i:03d}", t) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "path string, modified_at timestamp").repartition(5)
    got = {r.path: r.n for r in number_in_order(df, ["modified_at", "path"], utc_day("modified_at"), "n", 7).collect()}
    expected = {p: i + 7 for i, (p, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_running_max_and_sum_match_brute_force(spark):
    times = _times(300, 2)
    rnd = random.Random(3)
    rows = [(i, rnd.choice(["a", "b"]), t, rnd.choice([None, rnd.randint(0, 50)])) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, g string, t timestamp, v long").repartition(4)
    mx = {r.id: r.m for r in running_max(df, ["t", "id"], utc_day("t"), "v", "m", partition=["g"]).collect()}
    sm = {r.id: r.s for r in running_sum(df, ["t", "id"], utc_day("t"), F.coalesce("v", F.lit(0)), "s", partition=["g"]).collect()}
    for g in ("a", "b"):
        ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        best, total = None, 0
        for r in ordered:
            assert mx[r[0]] == best
            total += r[3] or 0
            assert sm[r[0]] == total
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])


def test_chain_positions(spark):
    rows = [
        ("t", 10, None), ("t", 11, 10), ("t", 12, 11), ("t", 13, 12), ("t", 14, 13),
        ("u", 20, None), ("u", 21, 20),
        ("t", 30, 99),  # parent missing: not reachable from a root
        ("v", 40, 41), ("v", 41, 40),  # a cycle: no root
    ]
    df = spark.createDataFrame(rows, "table_name string, snapshot_id long, parent_id long")
    got = {(r.table_name, r.snapshot_id): r.position for r in chain_positions(df, "snapshot_id", "parent_id", ["table_name"]).collect()}
    assert got == {("t", 10): 1, ("t", 11): 2, ("t", 12): 3, ("t", 13): 4, ("t", 14): 5, ("u", 20): 1, ("u", 21): 2}


def test_failure_runs_cross_days(spark):
    """Invented checks: a failure run spanning midnight, a short one, repeats."""
    t0 = dt.datetime(2025, 1, 1, 22, 0)
    codes = [200, 503, None, 503, 503, 200, 500, 500, 200, None, None, None]
    rows = [(i, " Catalog" if i % 2 else "CATALOG", t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i, seconds=1), c) for i, c in enumerate(codes)]
    rows.append(rows[3])  # a repeated row
    df = spark.createDataFrame(rows, "probe_id long, service string, started_at timestamp, finished_at timestamp, http_code int")
    got = sorted((r.outage_start, r.failed_checks) for r in failure_runs(distinct_checks(df), 3).collect())
    assert got == [(t0 + dt.timedelta(hours=1), 4), (t0 + dt.timedelta(hours=9), 3)]


def test_health_checks_are_appended_to_the_status_log(spark):
    from datetime import datetime

    from tierline.layers import STATUS_LOG
    from tierline.plans.loads import fresh_layers
    from tierline.plans.monitoring import append_status

    layers, at = fresh_layers(spark), datetime(2025, 1, 1)
    checks = spark.createDataFrame([(1, "db", at, at, 200), (2, "db", at, None, None)], "probe_id long, service string, started_at timestamp, finished_at timestamp, http_code int")
    append_status(layers, checks, datetime(2025, 1, 2))
    append_status(layers, checks, datetime(2025, 1, 3))
    assert sorted((r.probe_id, r.status) for r in layers.read(STATUS_LOG).collect()) == [(1, "OK"), (1, "OK"), (2, "FAIL"), (2, "FAIL")]
