"""Load runs on hand-built landing zones: the edge rows of the silver rules,
insert-only dimensions across batches, reruns and resumed runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tierline import layers as L
from tierline import schemas
from tierline.layers import InjectedFailure
from tierline.plans.loads import build_silver, fixture_landing, fresh_layers, load_run, rows_added, seeded_layers
from tierline.sources.landing import TableLanding

PAR1 = bytearray(b"PAR1")


def _row(tid, cust, prod, total, email, city, path):
    base = {c: "x" for c in schemas.SOURCE_COLUMNS}
    base.update(
        ma_giao_dich=tid, ma_khach_hang=cust, tuoi=30, so_luong=1, gia=1.0, danh_gia=5, ngay="2025-01-02",
        thoi_gian="10:00:00", tong_tien=total, email=email, thanh_pho=city, ma_san_pham=prod,
    )
    return tuple(base[c] for c in schemas.SOURCE_COLUMNS) + (path,)


def edge_landing(spark):
    """Two landed files of invented rows covering every silver rule."""
    b1, b2 = "raw/b1.parquet", "raw/b2.parquet"
    rows = [
        _row(1, 10, "P1", 20.0, "a", "Hanoi", b1),
        _row(1, 10, "P1", 20.0, "a", "Hanoi", b1),  # exact copy in the same batch
        _row(1, 10, "P1", 25.0, "a", "Hanoi", b1),  # same id, other total
        _row(2, 11, "P2", 0.0, "b", "Hue", b1),  # zero total
        _row(3, 11, "P2", -5.0, "b", "Hue", b1),  # refund
        _row(4, 12, "P2", 9.0, None, "Hue", b1),  # NULL email
        _row(5, 13, "P2", float("nan"), "d", "Hue", b1),  # NaN total
        _row(6, 14, "P2", 7.0, "", "Hue", b1),  # empty string is a value
        _row(7, 14, "P3", float("inf"), "", "Hue", b1),  # +Infinity stays
        _row(1, 10, "P1", 20.0, "a", "Hanoi", b2),  # copy in a later batch
        _row(8, 10, "P1", 5.0, "a", "Hue", b2),  # changed city of a known customer
        _row(9, 15, "P4", 3.0, "f", "Vinh", b2),  # new customer and product
    ]
    landed = spark.createDataFrame(rows, schemas.LANDED_SCHEMA)
    listing = spark.createDataFrame(
        [
            (b1, 100, dt.datetime(2025, 1, 1), PAR1, PAR1),
            (b2, 100, dt.datetime(2025, 1, 2), PAR1, PAR1),
            ("raw/broken.parquet", 100, dt.datetime(2025, 1, 3), PAR1, bytearray(b"\x00\x01\x02\x03")),
            ("raw/", 0, dt.datetime(2025, 1, 1), None, None),
        ],
        "path string, size_bytes bigint, modified_at timestamp, head binary, tail binary",
    )
    return TableLanding(listing, landed)


def test_silver_rows_are_shuffled_once(spark):
    """One exchange brings copies together and puts the rows in ranges of the key; the files are in key order."""
    layers = fresh_layers(spark)
    load_run(layers, edge_landing(spark), stages=[L.BRONZE])
    silver = build_silver(layers, (1, 2))
    assert silver._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    layers.write(L.SILVER, silver, 1)
    ids = [r[0] for r in layers.read(L.SILVER).coalesce(1).select(schemas.TRANSACTION_ID).collect()]
    assert sorted(ids) == [1, 1, 1, 6, 7, 8, 9] and ids == sorted(ids)


def test_edge_rows(spark):
    layers = fresh_layers(spark)
    report = load_run(layers, edge_landing(spark))
    silver = layers.read(L.SILVER)
    assert silver.count() == 7
    assert silver.where("batch_id = 1").count() == 4
    customers = {r.ma_khach_hang: r.thanh_pho for r in layers.read(L.CUSTOMERS).collect()}
    assert customers == {10: "Hanoi", 14: "Hue", 15: "Vinh"}
    assert sorted(r.ma_san_pham for r in layers.read(L.PRODUCTS).collect()) == ["P1", "P2", "P3", "P4"]
    assert layers.read(L.FACT).count() == 7
    assert [r.path for r in report.rejected.collect()] == ["raw/broken.parquet"]
    assert report.added[L.BRONZE] == (2, 12)


def test_rerun_adds_nothing(spark):
    layers = fresh_layers(spark)
    landing = edge_landing(spark)
    load_run(layers, landing)
    ledger_before = layers.read(L.LEDGER).count()
    second = load_run(layers, landing)
    assert all(v == (0, 0) for v in second.added.values())
    assert layers.read(L.LEDGER).count() == ledger_before


def _table_rows(layers):
    return {t: sorted(map(tuple, layers.read(t).drop("loaded_at").collect())) for t in L.DATA_TABLES}


def test_resume_after_every_write(spark):
    folder = data_dir("sf0.001")
    clean = seeded_layers(spark, folder)
    load_run(clean, fixture_landing(spark, folder))
    expected = _table_rows(clean)
    stop = 1
    while True:
        layers = seeded_layers(spark, folder)
        layers.fail_after, layers.writes = stop, 0
        try:
            load_run(layers, fixture_landing(spark, folder))
            break
        except InjectedFailure:
            pass
        layers.fail_after = None
        load_run(layers, fixture_landing(spark, folder))
        assert _table_rows(layers) == expected, f"stop after write {stop}"
        ledger = layers.read(L.LEDGER).where(F.col("batch_id") > 0)
        assert ledger.count() == ledger.select("path").distinct().count()
        outcomes = [r.status for r in layers.read(L.RUN_LOG).orderBy("run_ts").collect()]
        # the stopped run logged its failure (or, stopped after its very last
        # write, its success); the resumed run logged success
        assert len(outcomes) == 2 and outcomes[-1] == "ok", outcomes
        stop += 1
    assert stop > 10


def test_first_member_wins_under_any_partitioning(spark):
    """A new customer with two addresses in one batch keeps the earliest row."""
    rows = [
        _row(2, 20, "P1", 5.0, "e", "Later", "raw/a.parquet"),
        _row(1, 20, "P1", 5.0, "e", "Earlier", "raw/a.parquet"),
    ]
    landing = TableLanding(
        spark.createDataFrame([("raw/a.parquet", 100, dt.datetime(2025, 1, 1), PAR1, PAR1)], "path string, size_bytes bigint, modified_at timestamp, head binary, tail binary"),
        spark.createDataFrame(rows, schemas.LANDED_SCHEMA).repartition(2),
    )
    layers = fresh_layers(spark)
    load_run(layers, landing)
    assert [r.thanh_pho for r in layers.read(L.CUSTOMERS).collect()] == ["Earlier"]


def test_rows_written_in_transaction_order(spark):
    folder = data_dir("sf0.001")
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    files = layers.read(L.BRONZE).select(F.input_file_name().alias("f"), "ma_giao_dich").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append(r.ma_giao_dich)
    for ids in by_file.values():
        present = [i for i in ids if i is not None]
        assert present == sorted(present)


def test_schema_is_checked_before_append(spark):
    layers = fresh_layers(spark)
    bad = spark.createDataFrame([(1, "x")], "ma_giao_dich bigint, ten string")
    with pytest.raises(ValueError, match="missing column"):
        layers.write(L.BRONZE, bad)
    rows_added(layers).collect()


def test_history_increment_and_counts(spark):
    from tierline.plans import loads

    layers = fresh_layers(spark)
    report = load_run(layers, edge_landing(spark))
    assert report.added[L.SILVER] == (2, 7)
    history = loads.load_history(layers, L.SILVER).orderBy("batch_id").collect()
    assert [(r.batch_id, r.parent_batch, r.row_count) for r in history] == [(1, None, 4), (2, 1, 3)]
    assert [r.batch_id for r in loads.latest_loads(layers, L.SILVER, 1).collect()] == [2]
    assert loads.read_increment(layers.read(L.SILVER), 1, 2).count() == 3


def test_reports_on_gold_equal_reports_on_history(spark):
    from oracle import rows_of_spark
    from tierline.plans import customers, sales
    from tierline.plans.common import history_star, lakehouse_star

    folder = data_dir("sf0.001")
    layers = fresh_layers(spark)
    load_run(layers, fixture_landing(spark, folder))
    gold, history = lakehouse_star(layers), history_star(spark, folder)
    for report in (sales.revenue_by_segment_category_of, sales.top_products_by_category_of, customers.customer_rfm_of):
        assert rows_of_spark(report(gold)) == rows_of_spark(report(history)), report.__name__


def test_register_never_replaces_a_managed_table(spark):
    layers = fresh_layers(spark)
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_bronze")
    spark.sql("DROP TABLE IF EXISTS kept_bronze.giao_dich")
    spark.sql("CREATE TABLE kept_bronze.giao_dich (x INT) USING parquet")
    spark.sql("INSERT INTO kept_bronze.giao_dich VALUES (1)")
    with pytest.raises(ValueError, match="not replacing"):
        layers.register(database_prefix="kept_")
    assert spark.table("kept_bronze.giao_dich").count() == 1
    spark.sql("DROP TABLE kept_bronze.giao_dich")
    layers.register(database_prefix="kept_")
    assert spark.table("kept_bronze.giao_dich").count() == 0
    assert spark.catalog.getTable("kept_bronze.giao_dich").tableType == "EXTERNAL"
