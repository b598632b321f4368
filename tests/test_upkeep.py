"""Incremental tables: replays, untouched parts, stops, and batches taken back."""

import os
import re

import pytest

from tierline import layers as L
from tierline import schemas
from tierline.layers import InjectedFailure
from tierline.plans import upkeep
from tierline.plans.loads import fresh_layers, load_run, rows_added
from tierline.plans.quality import attribute_drift
from tierline.plans.restore import restore_incomplete
from tierline.plans.upkeep import refresh_daily_sales, repeated_files, undo_repeats, update_current
from tierline.sources.landing import TableLanding

NAN = float("nan")


def row(i, total=6.0, status="new", day="2025-01-01", price=3.0):
    values = dict.fromkeys(schemas.SOURCE_COLUMNS, "v") | dict(ma_giao_dich=i, ma_khach_hang=1, tuoi=40, so_luong=2, gia=price, tong_tien=total, danh_gia=4, ngay=day, trang_thai_don_hang=status)
    return tuple(values.values())


def landing(spark, files):
    """Files in the order in which they landed, each with its rows."""
    listing = [(path, 99, f"2025-02-01 00:00:{at:02}", bytearray(b"PAR1"), bytearray(b"PAR1")) for at, path in enumerate(files)]
    objects = spark.createDataFrame(listing, "path string, size_bytes long, at string, head binary, tail binary").selectExpr("path", "size_bytes", "timestamp(at) as modified_at", "head", "tail")
    rows = [(*r, path) for path, own in files.items() for r in own]
    return TableLanding(objects, spark.createDataFrame(rows, schemas.LANDED_SCHEMA))


def parts(layers, table):
    """The files of each part of a table."""
    return {d: set(os.listdir(os.path.join(layers.path(table), d))) for d in os.listdir(layers.path(table)) if "=" in d}


def current(layers):
    return {r.ma_giao_dich: (r.tong_tien, r.trang_thai_don_hang, r.batch_id, len(r.seen)) for r in layers.read(L.CURRENT).collect()}


def test_current_transactions_follow_the_last_batch(spark):
    files = {"raw/a": [row(1), row(2), row(2, 7.0)], "raw/b": [row(1, 5.0, "paid"), row(3), row(1, 5.0, "paid")], "raw/c": [row(1), row(3, -1.0)]}
    layers = fresh_layers(spark)
    load_run(layers, landing(spark, files), stages=[L.BRONZE, L.SILVER])
    update_current(layers, [1, 2])
    assert current(layers) == {1: (5.0, "paid", 2, 2), 2: (7.0, "new", 1, 2), 3: (6.0, "new", 2, 1)}
    before = parts(layers, L.CURRENT)
    update_current(layers)
    expected = {1: (6.0, "new", 3, 2), 2: (7.0, "new", 1, 2), 3: (6.0, "new", 2, 1)}
    after = parts(layers, L.CURRENT)
    assert current(layers) == expected and sum(before[b] != after[b] for b in before) == 1
    for again in ([1], [2], [3, 1]):
        update_current(layers, again)
        assert current(layers) == expected
    # An update that stopped after it began is made good by the next.
    load_run(layers, landing(spark, files | {"raw/d": [row(2, 8.0)]}), stages=[L.BRONZE, L.SILVER])
    layers.fail_after = layers.writes + 1
    with pytest.raises(InjectedFailure):
        update_current(layers)
    layers.fail_after = None
    update_current(layers)
    assert current(layers) == expected | {2: (8.0, "new", 4, 3)}


def test_daily_sales_rewrite_only_the_days_that_a_batch_touches(spark):
    files = {"raw/a": [row(1), row(2, 7.0), row(5, day=""), row(3, day="2025-01-02")], "raw/b": [row(1, 5.0), row(9, float("inf"))]}
    first = landing(spark, {"raw/a": files["raw/a"]})
    layers = fresh_layers(spark)
    load_run(layers, first, stages=[L.BRONZE, L.SILVER])
    assert {tuple(map(str, r)) for r in refresh_daily_sales(layers).collect()} == {
        ("2025-01-01", "0", "0", "0.00", "2", "2", "13.00"), ("", "0", "0", "0.00", "1", "1", "6.00"), ("2025-01-02", "0", "0", "0.00", "1", "1", "6.00")
    }
    before = parts(layers, L.DAILY_SALES)
    load_run(layers, landing(spark, files), stages=[L.BRONZE, L.SILVER])
    assert [tuple(map(str, r)) for r in refresh_daily_sales(layers).collect()] == [("2025-01-01", "2", "2", "13.00", "4", "3", "18.00")]
    after = parts(layers, L.DAILY_SALES)
    assert [p for p in before if before[p] != after[p]] == ["part=day 2025-01-01"]
    assert refresh_daily_sales(layers).count() == 0 and parts(layers, L.DAILY_SALES) == after


def test_files_landed_twice_are_taken_back(spark):
    empty = tuple(None for _ in schemas.SOURCE_COLUMNS)
    rows = [row(1), row(1), row(2, NAN), row(2, price=NAN), empty, row(3, -2.0)]
    files = {"raw/a": rows, "raw/b": rows[::-1], "raw/c": [*rows, row(1)], "raw/d": rows[1:] + [row(2, NAN)], "raw/e": [], "raw/f": [], "raw/g": rows}
    layers = fresh_layers(spark)
    load_run(layers, landing(spark, files))
    assert sorted(map(tuple, undo_repeats(layers).collect())) == [("raw/b", "raw/a", 6), ("raw/g", "raw/a", 6)]
    assert {r.file_path for r in layers.read(L.BRONZE).collect()} == {"raw/a", "raw/c", "raw/d"}
    added = {r.table_name: r.rows_added for r in rows_added(layers).collect()}
    assert (added[L.BRONZE], added[L.SILVER], added[L.FACT]) == (19, 3, 3)
    assert undo_repeats(layers).count() == 0
    assert load_run(layers, landing(spark, files)).added[L.BRONZE] == (0, 0)  # the ledger still names them
    assert repeated_files(layers.read(L.BRONZE).limit(0), ["batch_id"]).count() == 0


def test_rows_without_an_attribute_are_restored_once(spark):
    def gap(values, **changed):
        return tuple((dict(zip(schemas.SOURCE_COLUMNS, values)) | changed).values())

    files = {
        "raw/a": [row(1), gap(row(2), ten=None), gap(row(2), ten=None), gap(row(1), san_pham=None), gap(row(3), phan_hoi=None)],
        "raw/b": [gap(row(4), ten="w"), gap(row(5), ma_khach_hang=2, ten=None), gap(row(6), ma_khach_hang=3, tuoi=None), gap(row(7, -1.0), ma_khach_hang=3, tuoi=7), gap(row(8), ma_khach_hang=None)],
    }
    for stop in (1, 3, None):  # after fact, after the dimensions, never
        layers = fresh_layers(spark)
        load_run(layers, landing(spark, files))
        layers.fail_after = stop and layers.writes + stop
        if stop:
            with pytest.raises(InjectedFailure):
                restore_incomplete(layers)
            layers.fail_after = None
        added = {(r.ma_giao_dich, r.ten, r.tuoi, r.file_path) for r in restore_incomplete(layers).collect()}
        assert added == {(2, "v", 40, "raw/a"), (6, "v", 7, "raw/b")}
        for table in (L.SILVER, L.FACT):
            assert sorted((r.batch_id, r.ma_giao_dich) for r in layers.read(table).collect()) == [(1, 1), (1, 2), (2, 4), (2, 6)]
        assert sorted((r.ma_khach_hang, r.tuoi, r.batch_id) for r in layers.read(L.CUSTOMERS).collect()) == [(1, 40, 1), (3, 7, 2)]
        assert layers.read(L.PRODUCTS).count() == 1 and restore_incomplete(layers).isEmpty()


def test_files_of_a_table_do_not_grow_with_landed_files(spark):
    files = {f"raw/{n:02}": [row(n), row(n + 100)] for n in range(30)}
    layers = fresh_layers(spark)
    load_run(layers, landing(spark, files))
    load_run(layers, landing(spark, files | {"raw/99": [row(99)]}))
    for table in (L.BRONZE, L.SILVER, L.FACT):
        held = parts(layers, table)
        assert list(sorted(held)) == ["load=1", "load=31"] and len([f for f in held["load=1"] if f.endswith(".parquet")]) <= 8
        assert {r.batch_id for r in layers.read(table).collect()} == set(range(1, 32))
    layers.register("few_files_")
    table = spark.table("few_files_silver.giao_dich")
    assert table.columns == [*schemas.SOURCE_COLUMNS, "batch_id"] and table.count() == 61


def test_restored_rows_leave_the_files_of_loads_alone(spark):
    gap = tuple((dict(zip(schemas.SOURCE_COLUMNS, row(2))) | {"ten": None}).values())
    layers = fresh_layers(spark)
    load_run(layers, landing(spark, {"raw/a": [row(1), gap]}))
    before = parts(layers, L.SILVER)
    assert restore_incomplete(layers).count() == 1
    after = parts(layers, L.SILVER)
    assert after.pop("load=-1") and after == before


def test_repeats_are_taken_back_in_one_write_per_table(spark):
    layers = fresh_layers(spark)
    load_run(layers, landing(spark, {f"raw/{n}": [row(1), row(2)] for n in range(9)}))
    before = layers.writes
    assert undo_repeats(layers).count() == 8 and layers.writes == before + 3
    # A load of nothing but a repeat is left without rows.
    load_run(layers, landing(spark, {f"raw/{n}": [row(1), row(2)] for n in range(9)} | {"raw/x": [row(2), row(1)]}))
    assert undo_repeats(layers).count() == 1 and layers.read(L.SILVER).count() == 2


def test_current_transactions_take_growing_portions(spark, monkeypatch):
    portions, files = [], {f"raw/{n:02}": [row(1, 1.0 + n)] for n in range(11)}
    own = landing(spark, files)
    monkeypatch.setattr(upkeep, "fixture_landing", lambda *_: own)
    update = upkeep.update_current
    monkeypatch.setattr(upkeep, "update_current", lambda layers, batches: (portions.append(batches), update(layers, batches)))
    (found,) = upkeep.current_transactions(spark, "", at_once=2).collect()
    assert (found.tong_tien, found.batch_id, found.versions) == (11.0, 11, 11)
    assert portions == [[1, 2], [3, 4], [5, 6, 7, 8], [9, 10, 11]]


def test_drift_makes_rows_of_changed_values_only(spark):
    silver = spark.createDataFrame([(1, "a", 5), (1, "a", 6), (1, "b", 6), (1, "c", 6), (2, "a", 5), (3, "x", 1)], "id long, city string, age long")
    dimension = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (2, "a", 5), (None, "x", 1)], "id long, city string, age long")
    found = attribute_drift(silver, dimension, "id", ["city", "age"])
    assert sorted(map(tuple, found.collect())) == [(1, "age", 1), (1, "city", 1)]
    assert "stack(" not in found._jdf.queryExecution().toString()


def test_digest_is_small_enough_to_compile(spark, capsys):
    """Java interprets functions of more than 8000 bytes, which is several times slower."""
    rows = spark.createDataFrame([row(1)], schemas.SOURCE_SCHEMA)
    rows.select(upkeep.row_digest()).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_only_files_with_equal_sums_are_compared_by_row(spark):
    own = [row(1), row(2)]
    rows = landing(spark, {"raw/a": own, "raw/b": own[::-1], "raw/c": [row(3)]}).landed.selectExpr("*", "1 as at")
    found = repeated_files(rows, ["at"])
    assert [tuple(r) for r in found.collect()] == [("raw/b", "raw/a", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
