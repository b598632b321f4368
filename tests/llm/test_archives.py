"""Web archives: exact round trips, and packages written by another ZIP writer."""

import hashlib
import io
import os
import zipfile

import pytest

from tierline.llm.archives import archived_pages, members, read_archives, write_archives


def test_pages_return_from_their_archives(spark, tmp_path):
    long = "<p>é𝄞\r\n\r\n" * 300
    rows = [(1, "http://a/1", long, 0), (2, None, long, 0), (3, "http://a/ü b\n", long, 0), (4, "", None, 0), (5, "u", "", 0), (6, "u", "short", 0), (7, "u", "short", 0), (8, "u", "x" * 999, 0), (9, "u", "x" * 999, 0), (None, "u", long, 0)]
    pages = spark.createDataFrame(rows + rows[5:6], "page_id long, url string, html string, record_type int")
    assert write_archives(pages, str(tmp_path / "a")) == 11
    found = read_archives(spark, str(tmp_path / "a")).collect()
    html = {i: (h or "").encode() for i, _, h, _ in rows}
    assert sorted(str(r.page_id) for r in found) == sorted(str(i) for i in [*html, 6])
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if r.page_id in (1, 2) else ("response", None))
        assert r.payload == (None if r.record_type == "revisit" else html[r.page_id])
    assert {r.url for r in found if r.page_id == 3} == {"http://a/ü b"}
    assert write_archives(pages.limit(0), str(tmp_path / "b")) == 0
    assert read_archives(spark, str(tmp_path / "b")).count() == 0


def test_equal_pages_refer_to_the_last(spark, sf01):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(sf01, "pages.parquet")).collect()}
    last = {html: i for i, html in sorted(pages.items()) if len(html) >= 1000}
    found = {r.page_id: r for r in archived_pages(spark, sf01).collect()}
    assert found.keys() == pages.keys()
    for i, html in pages.items():
        first = last.get(html, i)
        expected = (i, len(html), hashlib.sha1(html).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
        assert tuple(found[i]) == expected


@pytest.mark.parametrize("wide", [False, True])
def test_directories_of_other_writers(wide, monkeypatch):
    if wide:  # makes the writer use ZIP64 fields for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("a/é.txt", b"stored content", zipfile.ZIP_STORED)
        package.writestr("b", b"packed " * 90, zipfile.ZIP_DEFLATED)
        package.comment = b"a note at the end"
    whole = data.getvalue()
    stored, packed = members(data, len(whole))
    assert stored.name == "a/é.txt" and stored.stored and not packed.stored
    assert whole[stored.start : stored.start + stored.size] == b"stored content"
    with pytest.raises(ValueError):
        members(io.BytesIO(b"no archive"), 10)
