"""A whole source landed in ranges, stopped anywhere, and rows that its mark then skips."""

import itertools
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.layers import InjectedFailure
from tierline.operators.ranges import range_bounds, range_number, range_predicates
from tierline.plans.backfill import land_missed
from tierline.plans.extract import extract, land_parts, last_mark, write_one_file, written_in_parts
from tierline.plans.full_extract import land_full_source, land_in_ranges
from tierline.plans.loads import build_bronze, fresh_layers, load_run, plan_new_batches
from tierline.session import new_work_folder
from tierline.sources.landing import DirectoryLanding
from tierline.sources.tables import landed_rows

NOW = datetime(2025, 9, 1, 8)


@pytest.mark.parametrize("ranges", [1, 7, 40])
@pytest.mark.parametrize("key", ["id", "id div 900", "if(id % 3 = 0, 5, id)", "if(id % 5 = 0, null, -id * id)", "9007199254740993 + id div 2", "cast(null as long)"])
def test_ranges_are_disjoint_cover_all_rows_and_are_about_equal(spark, key, ranges):
    df = spark.range(2000).selectExpr(f"cast({key} as long) as k")
    bounds = range_bounds(df, "k", ranges)
    counts = {r.n: r["count"] for r in df.groupBy(range_number("k", bounds).alias("n")).count().collect()}
    nulls, known = counts.pop(0, 0), df.where("k is not null").count()
    top = df.where("k is not null").groupBy("k").count().agg(F.max("count")).first()[0] or 0
    assert sorted(counts) == list(range(1, len(bounds) + 2 if known else 1)) and len(counts) <= ranges
    assert all(n <= 1.5 * known / ranges + top for n in counts.values())
    by_condition = [df.where(p).count() for p in range_predicates("k", bounds)]
    assert by_condition == [*([counts[n] for n in sorted(counts)] or [0]), nulls]


def test_a_stopped_landing_is_finished_without_repeats(spark, odd):
    source = landed_rows(spark, odd).drop(schemas.FILE_PATH).cache()
    for stop in (1, 2, 4, 6):  # after the note, after some files, and after the last but before the mark
        layers, zone = fresh_layers(spark), new_work_folder(spark, "zone")
        layers.fail_after = stop
        with pytest.raises(InjectedFailure):
            land_in_ranges(source, layers, zone, NOW, 4)
        layers.fail_after = None
        assert last_mark(layers) is None
        with pytest.raises(RuntimeError, match="has not landed all"):
            extract(source, layers, zone, NOW)
        before = {f: os.stat(os.path.join(zone, "raw", f)).st_mtime_ns for f in os.listdir(os.path.join(zone, "raw"))} if stop > 1 else {}
        report = land_in_ranges(source, layers, zone, datetime(2025, 9, 2), 4)
        assert all(os.stat(os.path.join(zone, "raw", f)).st_mtime_ns == t for f, t in before.items())
        landed = spark.read.parquet(os.path.join(zone, "raw"))
        assert landed.schema == schemas.SOURCE_SCHEMA and landed.exceptAll(source).isEmpty() and source.exceptAll(landed).isEmpty()
        assert last_mark(layers) == source.agg(F.max("ngay")).first()[0]
        assert sorted(report.collect()) == sorted(land_in_ranges(source, layers, zone, NOW, 4).collect())
        assert extract(source, layers, zone, datetime(2025, 9, 3))[0] is None
    source.unpersist()


def test_ranges_of_the_whole_source(spark, sf001):
    rows = sorted(land_full_source(spark, sf001, 5).collect())
    numbered = [r for r in rows if r.range_no > 0]
    assert [r.range_no for r in numbered] == list(range(1, len(numbered) + 1)) and numbered[0].lower is None and numbered[-1].upper is None
    assert all(a.upper == b.lower for a, b in zip(numbered, numbered[1:]))
    assert sum(r.row_count for r in rows) == landed_rows(spark, sf001).count()
    layers = fresh_layers(spark)
    assert land_in_ranges(spark.createDataFrame([], schemas.SOURCE_SCHEMA), layers, layers.root, NOW).count() == 0


def test_missed_rows_land_once(spark):
    def row(i, day):
        return tuple((dict.fromkeys(schemas.SOURCE_COLUMNS, "v") | dict(ma_giao_dich=i, ma_khach_hang=1, tuoi=None, so_luong=2, gia=float("nan"), tong_tien=0.0, danh_gia=4, ngay=day)).values())

    first = spark.createDataFrame([row(1, "2025-01-05"), row(2, "2025-01-03")], schemas.SOURCE_SCHEMA)
    late = spark.createDataFrame([row(1, "2025-01-05"), row(3, "2025-01-05"), row(4, None), row(4, None), row(5, "2025-01-06")], schemas.SOURCE_SCHEMA)
    layers, zone = fresh_layers(spark), new_work_folder(spark, "zone")
    landing = DirectoryLanding(spark, zone)
    extract(first, layers, zone, NOW)
    load_run(layers, landing, stages=[L.BRONZE])
    source = first.unionAll(late)
    landed = land_missed(source, layers.read(L.BRONZE), zone, NOW)
    assert sorted(r.ma_giao_dich for r in landed.collect()) == [3, 4, 4] and last_mark(layers) == "2025-01-05"
    load_run(layers, landing, stages=[L.BRONZE])
    assert land_missed(source, layers.read(L.BRONZE), zone, datetime(2025, 9, 2)) is None and len([f for f in os.listdir(os.path.join(zone, "raw")) if f.endswith("t")]) == 2
    assert {r.ma_giao_dich for r in land_missed(source, layers.read(L.BRONZE).limit(0), zone, NOW).collect()} == {4}


def test_landed_rows_are_not_sent_to_every_task(spark, tmp_path):
    """One large file: the list of files may be broadcast, its rows may not."""
    text = "repeat(cast(xxhash64(id) as string), 20)"
    columns = [f"{'id' if t.simpleString() == 'bigint' else 'double(id)' if t.simpleString() == 'double' else text} as {n}" for n, t in schemas.SOURCE_FIELDS]
    write_one_file(spark.range(3000).selectExpr(*columns), str(tmp_path / "raw/large.parquet"))
    layers = fresh_layers(spark)
    landing = DirectoryLanding(spark, str(tmp_path))
    plan_new_batches(layers, landing, datetime(2025, 9, 1))
    bronze = build_bronze(layers, landing, (1, 1))
    assert len(bronze.collect()) == 3000
    plan = bronze._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-*("))
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            below = itertools.takewhile(lambda other: depth(other) > depth(line), plan[at + 1 :])
            assert not any("MapInArrow" in other for other in below)


def test_one_file_is_joined_from_packed_parts(spark, tmp_path):
    """The task that writes the file reads columns from files; no rows are sent to it."""
    rows = spark.range(0, 1000, 1, 8).selectExpr("id % 10 as k", "if(id % 3 = 0, null, double('NaN')) as v", "repeat('x', 50) as t")
    parts = written_in_parts(rows)
    assert len(parts.inputFiles()) == 8 and "Exchange" not in parts.coalesce(1)._jdf.queryExecution().toString()
    land_parts(parts, str(tmp_path / "raw/one.parquet"))
    assert [f for f in os.listdir(tmp_path / "raw") if not f.endswith(".crc")] == ["one.parquet"]
    landed = spark.read.parquet(str(tmp_path / "raw/one.parquet"))
    assert landed.dtypes == rows.dtypes and landed.exceptAll(rows).isEmpty() and landed.count() == 1000
