"""Files judged by their footers, on uploads damaged in each way. The damage is made up for the test."""

import io

import pyarrow as pa
import pyarrow.parquet as pq

from tierline import schemas
from tierline.sources.parquet_files import SOURCE_FIELDS, footers_of_contents, footers_of_files, judge_footer


def parquet(rows=50, groups=10, columns=None):
    columns = columns or SOURCE_FIELDS
    values = {pa.int64(): 7, pa.float64(): 2.5, pa.string(): "á"}
    table = pa.table({name: pa.array([values.get(kind, 1)] * rows, kind) for name, kind in columns.items()})
    out = io.BytesIO()
    pq.write_table(table, out, row_group_size=groups)
    return out.getvalue()


def test_all_verdicts(spark, tmp_path):
    good = parquet()
    length = int.from_bytes(good[-8:-4], "little")
    start = len(good) - 8 - length
    reversed_columns = dict(reversed(SOURCE_FIELDS.items()))
    files = {
        "raw/good [1].parquet": (good, "loadable", 5, 50),
        "raw/_order": (parquet(columns=reversed_columns), "loadable", 5, 50),
        "raw/no rows": (parquet(0), "loadable", None, 0),
        "raw/zeroed": (good[:200] + b"\0" * 300 + good[500:], "loadable", 5, 50),
        "empty": (b"", "not_parquet", None, None),
        "short": (b"PAR1PAR1", "not_parquet", None, None),
        "text": (b"hello, this is no table", "not_parquet", None, None),
        "cut at the end": (good[:-20], "not_parquet", None, None),
        "metadata too long": (good[:-8] + (len(good)).to_bytes(4, "little") + b"PAR1", "bad_footer", None, None),
        "metadata broken": (good[:start] + b"\xff" * length + good[-8:], "bad_footer", None, None),
        "middle lost": (good[:400] + good[2400:], "missing_data", 5, 50),
        "column missing": (parquet(columns={k: v for k, v in SOURCE_FIELDS.items() if k != "tuoi"}), "wrong_schema", 5, 50),
        "column added": (parquet(columns={**SOURCE_FIELDS, "x": pa.int64()}), "wrong_schema", 5, 50),
        "other type": (parquet(columns={**SOURCE_FIELDS, "tuoi": pa.int32()}), "wrong_schema", 5, 50),
        "time for number": (parquet(columns={**SOURCE_FIELDS, "tuoi": pa.timestamp("us")}), "wrong_schema", 5, 50),
    }
    table = spark.createDataFrame([(path, bytearray(content)) for path, (content, *_) in files.items()], "path string, content binary")
    rows = {r.path: r for r in footers_of_contents(table).collect()}
    for path, (content, verdict, groups, count) in files.items():
        assert (rows[path].verdict, rows[path].row_count) == (verdict, count), path
        assert groups is None or rows[path].row_groups == groups
        (tmp_path / path.replace("/", "_")).write_bytes(content)
    uris = spark.createDataFrame([(path, f"file:{tmp_path}/{path.replace('/', '_')}") for path in files], "path string, uri string")
    assert {r.path: r.verdict for r in footers_of_files(uris).collect()} == {path: verdict for path, (_, verdict, *_) in files.items()}
    assert "tuoi is int32" in rows["other type"].problem and "tuoi is missing" in rows["column missing"].problem


def test_a_footer_longer_than_the_first_request(spark, tmp_path):
    wide = parquet(3000, 10)
    assert len(wide) - 8 - int.from_bytes(wide[-8:-4], "little") < len(wide) - (1 << 16)
    (tmp_path / "x").write_bytes(wide)
    (row,) = footers_of_files(spark.createDataFrame([(f"file:{tmp_path}/x",)], "uri string")).collect()
    assert (row.verdict, row.row_groups) == ("loadable", 300)
    assert judge_footer(len(wide), wide[:4], wide)[0] == "loadable" and len(schemas.SOURCE_COLUMNS) == 26
