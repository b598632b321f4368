"""Web archives packaged as ZIP files: write pages, and read records in place.

A package holds WARC records, each compressed by itself, in a stored ZIP
member, and beside it an index with each record's offset and length. Since
stored members are not compressed again, a record's place in the file follows
from the ZIP directory and the index, and it is read with one range request.
Nothing is unpacked. Pages with equal content are stored once; the others
become revisit records that refer to the stored one.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.session import new_work_folder
from tierline.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads from this size on are stored only once.
REVISIT_BYTES = 1000
_FULL = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    start: int  # of the content, in the package
    size: int
    stored: bool


def open_place(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI or local path."""
    return pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)


def _at(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file: BinaryIO, size: int) -> list[Member]:
    """The directory of a ZIP file, ZIP64 fields included. Raises ValueError if there is none."""
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = _at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0 or len(tail) < end + 22:
        raise ValueError("no ZIP directory at the end of the file")
    count, length, start = struct.unpack("<10xHII", tail[end : end + 20])
    if 0xFFFF == count or _FULL in (length, start):
        locator = _at(file, tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        length, start = struct.unpack("<40xQQ", _at(file, struct.unpack("<8xQ", locator[:16])[0], 56))
    directory, at, found = _at(file, start, length), 0, []
    while directory[at : at + 4] == b"PK\x01\x02":
        method, packed, full, name_size, extra_size, note_size, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:  # holds, in this order, only the fields that did not fit
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full, packed, header = (next(wide) if x == _FULL else x for x in (full, packed, header))
            extra = extra[4 + width :]
        own_name, own_extra = struct.unpack("<26xHH", _at(file, header, 30))
        found.append(Member(name, header + 30 + own_name + own_extra, packed, method == zipfile.ZIP_STORED))
        at += 46 + name_size + extra_size + note_size
    return found


def _record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if refers_to is not None else http + html
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(html).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = lambda lines: {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines.decode().split("\r\n")[1:])}
    warc = fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> int:
    """Write pages (page_id, url, html) into packages in `folder`; returns how many records they hold.

    Of equal payloads of at least `REVISIT_BYTES` bytes, the one with the
    largest page_id is stored. A NULL html is an empty payload. Rows without a
    page_id and repeated page_ids are all written. A task that runs again replaces its own package."""
    html = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.sha1(html).alias("digest"))
    large = rows.where(F.length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    spread = rows.join(large.where("n > 1").drop("n"), "digest", "left").select("page_id", "url", "html", F.when(F.col("first") > F.col("page_id"), F.col("first")).alias("refers_to"))
    place, base = open_place(folder)
    place.create_dir(base)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_place(folder)
        context = TaskContext.get()
        name, index, offset = f"{base}/pages-{context.partitionId():06d}.wacz", [], 0
        part = f"{name}.{context.taskAttemptId()}"
        with fs.open_output_stream(part) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for row in zip(*(c.to_pylist() for c in batch.columns)):
                        records.write(data := _record(*row))
                        index.append(json.dumps({"page": row[0], "offset": offset, "length": len(data)}))
                        offset += len(data)
            package.writestr(INDEX, "\n".join(index))
        fs.move(part, name)
        yield pa.RecordBatch.from_pydict({"n": pa.array([len(index)], pa.int64())})

    return spread.mapInArrow(write, "n long").agg(F.sum("n")).first()[0] or 0


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the packages in `folder`: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    A revisit's payload is NULL; its size and digest are those of the page it
    refers to. Files are listed by Spark; then the index entries are spread
    over the cluster and every task reads its records by their ranges."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder).select("path", "length")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size in zip(batch["path"].to_pylist(), batch["length"].to_pylist()):
                fs, own = open_place(path)
                with fs.open_input_file(own) as file:
                    found = {m.name: m for m in members(file, size)}
                    records, index = found[RECORDS], found[INDEX]
                    if not (records.stored and index.stored):
                        raise ValueError(f"{path}: a compressed member cannot be read by ranges")
                    entries = [json.loads(line) for line in _at(file, index.start, index.size).splitlines()]
                columns = {"path": pa.array([path] * len(entries), pa.string()), "start": pa.array([records.start + e["offset"] for e in entries], pa.int64())}
                yield pa.RecordBatch.from_pydict(columns | {"size": pa.array([e["length"] for e in entries], pa.int64())})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, opened = None, None
        number = lambda urn: int(digits) if (digits := (urn or "").strip("<>").rpartition(":")[2]) else None
        for batch in batches:
            rows = []
            for path, start, size in zip(*(c.to_pylist() for c in batch.columns)):
                if path != opened:
                    fs, own = open_place(path)
                    file, opened = fs.open_input_file(own), path
                warc, http, payload = parse_record(_at(file, start, size))
                kind = warc["warc-type"]
                rows.append((
                    number(warc["warc-record-id"]), warc["warc-target-uri"], kind, number(warc.get("warc-refers-to")),
                    warc["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"]), payload if kind == "response" else None,
                ))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    ranges = files.repartition("path").mapInArrow(locate, "path string, start long, size long").repartitionByRange("path", "start")
    return ranges.sortWithinPartitions("path", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back from the packages."""
    place = new_work_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), place)
    return read_archives(spark, place).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
