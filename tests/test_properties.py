"""Property tests: the silver rules and dimension members on generated rows,
against a plain-Python statement of the same rules."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tierline import schemas
from tierline.operators.cleaning import clean
from tierline.operators.star import customer_members

SMALL_TEXT = st.sampled_from(["a", "b", "", "Hà Nội", None])
TOTAL = st.sampled_from([10.0, 25.5, 0.0, -3.0, float("nan"), float("inf"), None])


@st.composite
def landed_rows(draw):
    """Invented rows in up to three batches, with copies and conflicting versions."""
    base = draw(
        st.lists(
            st.tuples(
                st.integers(1, 4),  # transaction id
                st.integers(1, 3),  # customer
                SMALL_TEXT,  # city
                TOTAL,
                st.sampled_from(["2025-01-01", "2025-01-02"]),
                st.integers(1, 3),  # batch
            ),
            min_size=1,
            max_size=25,
        )
    )
    copies = draw(st.lists(st.integers(0, len(base) - 1), max_size=10))
    return base + [base[i] for i in copies]


def _to_row(r):
    tid, cust, city, total, day, batch = r
    values = {c: "x" for c in schemas.SOURCE_COLUMNS}
    values.update(
        ma_giao_dich=tid, ma_khach_hang=cust, thanh_pho=city, tong_tien=total, ngay=day, tuoi=30,
        so_luong=1, gia=1.0, danh_gia=4, thoi_gian="08:00:00",
    )
    return tuple(values[c] for c in schemas.SOURCE_COLUMNS) + (batch,)


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _brute_silver(rows):
    kept = set()
    for row in rows:
        values = row[:-1]
        if any(v is None for v in values):
            continue
        total = values[schemas.SOURCE_COLUMNS.index("tong_tien")]
        if math.isnan(total) or total <= 0:
            continue
        kept.add(row)
    return kept


@settings(max_examples=12, deadline=None)
@given(landed_rows())
def test_silver_and_members_match_brute_force(spark, rows):
    data = [_to_row(r) for r in rows]
    schema = schemas.with_batch(schemas.SOURCE_SCHEMA)
    df = spark.createDataFrame(data, schema).repartition(3)
    silver = clean(df, [schemas.BATCH_ID])
    got = sorted(_key(tuple(r)) for r in silver.collect())
    expected = sorted(_key(r) for r in _brute_silver(data))
    assert got == expected

    order = [schemas.BATCH_ID] + schemas.FIRST_ROW_ORDER
    idx = {c: i for i, c in enumerate(schemas.SOURCE_COLUMNS + [schemas.BATCH_ID])}
    best = {}
    for row in _brute_silver(data):
        key = row[idx["ma_khach_hang"]]
        rank = tuple(row[idx[c]] for c in order)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    members = {r.ma_khach_hang: r.thanh_pho for r in customer_members(silver, [schemas.BATCH_ID]).collect()}
    assert members == {k: v[1][idx["thanh_pho"]] for k, v in best.items()}
