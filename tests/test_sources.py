"""A real landing directory: listing, screening, loading and extracting."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tierline import layers as L
from tierline import schemas
from tierline.plans.extract import extract, last_mark
from tierline.plans.loads import fresh_layers, load_run
from tierline.sources.landing import DirectoryLanding


def _rows(spark, ids, day):
    base = {c: "v" for c in schemas.SOURCE_COLUMNS}
    out = []
    for i in ids:
        r = dict(base, ma_giao_dich=i, ma_khach_hang=i % 3, tuoi=40, so_luong=2, gia=3.0, tong_tien=6.0, danh_gia=4, ngay=day)
        out.append(tuple(r[c] for c in schemas.SOURCE_COLUMNS))
    return spark.createDataFrame(out, schemas.SOURCE_SCHEMA)


def test_directory_landing_loads_good_files_only(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _rows(spark, [3, 1, 2], "2025-01-01").coalesce(1).write.parquet(os.path.join(root, "raw/a"))
    _rows(spark, [4], "2025-01-02").coalesce(1).write.parquet(os.path.join(root, "raw/nested/a"))
    with open(os.path.join(root, "raw/broken.parquet"), "wb") as f:
        f.write(b"PAR1" + b"\0" * 30 + b"NOPE")  # deliberately truncated upload, made up for the test
    # made-up damaged extracts: sound magic bytes around a broken footer, and
    # an integer column landed as floating point
    with open(os.path.join(root, "raw/bad_footer.parquet"), "wb") as f:
        f.write(b"PAR1" + b"\x07" * 40 + b"PAR1")
    _rows(spark, [9], "2025-01-03").withColumn("tuoi", F.col("tuoi").cast("double")).coalesce(1).write.parquet(
        os.path.join(root, "raw/float_age")
    )
    landing = DirectoryLanding(spark, root)
    objects = {r.path: r for r in landing.objects().collect()}
    assert "raw/broken.parquet" in objects and bytes(objects["raw/broken.parquet"].tail) == b"NOPE"
    layers = fresh_layers(spark)
    report = load_run(layers, landing)
    rejected = {r.path: r.problem for r in report.rejected.collect()}
    assert "raw/broken.parquet" in rejected and "raw/bad_footer.parquet" in rejected
    assert any("tuoi is double" in (p or "") for k, p in rejected.items() if k.startswith("raw/float_age/"))
    bronze = layers.read(L.BRONZE)
    assert sorted(r.ma_giao_dich for r in bronze.collect()) == [1, 2, 3, 4]
    assert all(p.startswith("raw/") for p in [r.file_path for r in bronze.collect()])


def test_extract_lands_then_moves_mark(spark):
    root = tempfile.mkdtemp(prefix="extract-")
    layers = L.Layers(spark, os.path.join(root, "lake"))
    source = _rows(spark, [1, 2], "2025-08-15").unionByName(_rows(spark, [3, 4], "2025-08-17"))
    source = source.unionByName(_rows(spark, [5], None))
    run1 = dt.datetime(2025, 8, 18, 9, 0, 0)
    landed, mark = extract(source, layers, os.path.join(root, "landing"), run1, mark="2025-08-16")
    assert sorted(r.ma_giao_dich for r in landed.collect()) == [3, 4]
    assert mark == "2025-08-17" and last_mark(layers) == "2025-08-17"
    assert os.path.isfile(os.path.join(root, "landing/raw/giao_dich_20250818_090000.parquet"))
    assert sorted(f for f in os.listdir(os.path.join(root, "landing/raw")) if f[0] != ".") == ["giao_dich_20250818_090000.parquet"]
    # repeating a finished run changes nothing, not even with nothing new left
    landed, again = extract(source, layers, os.path.join(root, "landing"), run1)
    assert landed.count() == 2 and again == "2025-08-17"
    # nothing newer than the saved mark: nothing lands, the mark stays
    landed, mark = extract(source, layers, os.path.join(root, "landing"), dt.datetime(2025, 8, 19))
    assert landed is None and mark == "2025-08-17"
    assert not os.path.exists(os.path.join(root, "landing/raw/giao_dich_20250819_000000.parquet"))
    assert source.where(F.col("ngay").isNull()).count() == 1


def test_status_stream_restart_keeps_each_check_once(spark, odd):
    from tierline.session import new_work_folder
    from tierline.streaming.jobs import stream_status_log

    inbox = new_work_folder(spark, "probe-inbox")
    probes = spark.read.parquet(os.path.join(odd, "health_probes.parquet"))
    first, second = probes.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(os.path.join(inbox, "a"))
    work = new_work_folder(spark, "probe-stream")
    status_dir, checkpoint = os.path.join(work, "log"), os.path.join(work, "ck")
    stream_status_log(spark, os.path.join(inbox, "a"), status_dir, checkpoint).awaitTermination()
    stream_status_log(spark, os.path.join(inbox, "a"), status_dir, checkpoint).awaitTermination()
    second.write.mode("append").parquet(os.path.join(inbox, "a"))
    stream_status_log(spark, os.path.join(inbox, "a"), status_dir, checkpoint).awaitTermination()
    assert spark.read.parquet(status_dir).count() == probes.count()


def test_file_with_broken_pages_is_retried_not_loaded(spark):
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="poison-")
    _rows(spark, [1, 2], "2025-02-01").coalesce(1).write.parquet(os.path.join(root, "raw/good"))
    broken_dir = os.path.join(root, "raw/broken")
    _rows(spark, list(range(100, 400)), "2025-02-02").coalesce(1).write.option("compression", "snappy").parquet(broken_dir)
    target = next(os.path.join(broken_dir, f) for f in os.listdir(broken_dir) if f.endswith(".parquet"))
    footer_start = os.path.getsize(target) - 8 - int.from_bytes(open(target, "rb").read()[-8:-4], "little")
    with open(target, "r+b") as f:  # made-up damage: scramble data pages, keep the footer intact
        f.seek(4)
        f.write(bytes((i * 37) % 256 for i in range(footer_start - 8)))
    assert pq.ParquetFile(target).metadata.num_rows == 300
    landing = DirectoryLanding(spark, root)
    layers = fresh_layers(spark)
    report = load_run(layers, landing)
    assert sorted(r.ma_giao_dich for r in layers.read(L.BRONZE).collect()) == [1, 2]
    assert report.added[L.BRONZE][1] == 2
    key = os.path.relpath(target, root)
    assert [(r.path, r.problem[:15]) for r in report.rejected.collect()] == [(key, "unreadable data")]
    assert layers.read(L.LEDGER).where(F.col("path") == key).count() == 0
    # the next run tries the broken file again (and rejects it again)
    assert [r.path for r in load_run(layers, landing).rejected.collect()] == [key]
    assert layers.read(L.BRONZE).count() == 2


def test_stream_reports_what_it_skips(spark):
    from tierline.streaming.jobs import rejected_objects, stream_bronze
    from tierline.layers import Layers
    from tierline.session import new_work_folder

    root = tempfile.mkdtemp(prefix="stream-landing-")
    _rows(spark, [5, 6], "2025-03-01").coalesce(1).write.parquet(os.path.join(root, "raw/ok"))
    with open(os.path.join(root, "raw/cut.parquet"), "wb") as f:
        f.write(b"PAR1" + b"\0" * 16)  # made-up interrupted upload, for the test
    layers = Layers(spark, new_work_folder(spark, "stream-lake"))
    stream_bronze(spark, root, layers, new_work_folder(spark, "stream-ck")).awaitTermination()
    assert sorted(r.ma_giao_dich for r in layers.read(L.BRONZE).collect()) == [5, 6]
    assert [r.path for r in rejected_objects(spark, root).collect()] == ["raw/cut.parquet"]


def test_same_base_name_under_two_prefixes_loads_twice(spark):
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="same-name-")
    for folder, ids in (("raw/a", [1, 2]), ("raw/b", [3])):
        os.makedirs(os.path.join(root, folder))
        table = _rows(spark, ids, "2025-04-01").toArrow()
        pq.write_table(table, os.path.join(root, folder, "x.parquet"))
    layers = fresh_layers(spark)
    load_run(layers, DirectoryLanding(spark, root))
    ledger = sorted(r.path for r in layers.read(L.LEDGER).collect())
    assert ledger == ["raw/a/x.parquet", "raw/b/x.parquet"]
    assert sorted(r.ma_giao_dich for r in layers.read(L.BRONZE).collect()) == [1, 2, 3]
    assert layers.read(L.BRONZE).select("batch_id").distinct().count() == 2


def test_any_key_and_name_loads_with_all_rows(spark):
    import pyarrow.parquet as pq

    root = tempfile.mkdtemp(prefix="landing-")
    keys = ["raw/tháng 8.parquet", "raw/50%20+1.parquet", "raw/ngày/no_suffix", "raw/_x.parquet", "raw/a[1]/{b}*?.parquet", "raw/#1 %20.PARQUET", "raw/a/b/c/d/tha\u0301ng"]
    table = _rows(spark, range(5), "2025-01-01").toArrow()
    for key in keys:
        os.makedirs(os.path.dirname(os.path.join(root, key)), exist_ok=True)
        pq.write_table(table, os.path.join(root, key))
    layers = fresh_layers(spark)
    load_run(layers, DirectoryLanding(spark, root), stages=[L.BRONZE])
    found = {r.file_path: r["count"] for r in layers.read(L.BRONZE).groupBy("file_path").count().collect()}
    assert found == dict.fromkeys(keys, 5)


def test_listed_files_are_opened_on_the_right_store():
    from tierline.sources.parquet_files import arrow_location

    assert arrow_location("s3a://lake/raw/tháng 8.parquet") == ("s3", "lake/raw/tháng 8.parquet")
    assert arrow_location("file:/tmp/a%20b.parquet") == arrow_location("file:///tmp/a%20b.parquet") == ("file", "/tmp/a%20b.parquet")


def test_a_run_from_the_source_survives_a_stop_after_any_write(spark):
    from tierline.layers import InjectedFailure
    from tierline.plans.extract import run_from_source

    source = _rows(spark, [1, 2], "2025-08-15").unionByName(_rows(spark, [3, 4, 4], "2025-08-17")).unionByName(_rows(spark, [5], None))
    later = source.unionByName(_rows(spark, [6], "2025-08-18"))
    stopped = True
    for stop_after in (1, 2, 3, 7):
        root = tempfile.mkdtemp(prefix="whole-run-")
        layers = L.Layers(spark, os.path.join(root, "lake"), fail_after=stop_after)
        landing = DirectoryLanding(spark, os.path.join(root, "landing"))
        try:
            run_from_source(layers, source, landing, dt.datetime(2025, 8, 18, 9), mark="2025-08-16")
            stopped = False
        except InjectedFailure:
            assert layers.read(L.RUN_LOG).where("status = 'failed'").count() == 1
        assert stopped
        layers.fail_after = None
        # Rows that reached the source in between come with the run after the one that finishes the first.
        for day in (19, 20):
            run_from_source(layers, later, landing, dt.datetime(2025, 8, day, 9), mark=None)
        assert sorted(r.ma_giao_dich for r in layers.read(L.BRONZE).collect()) == [3, 4, 4, 6], stop_after
        assert sorted(r.ma_giao_dich for r in layers.read(L.FACT).collect()) == [3, 4, 6]
        assert layers.read(L.BRONZE).select("file_path").distinct().count() == 2 and last_mark(layers) == "2025-08-18"
