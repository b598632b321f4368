"""Remove passages that already stood earlier in the corpus.

A byte goes if it lies in a string of `length` bytes that also starts earlier:
in a document with a smaller doc_id, or further up in the same one.

To find such strings without one index over everything, each window of
`length` bytes picks an anchor, the piece with the smallest hash inside it.
Equal windows pick equal anchors at the same place, so only text around
anchors that occur more than once has to be compared, anchor by anchor.
Neighbouring windows with the same anchor form one segment. Whole segments
that occur again are settled by their hash. The others, where documents share
only part of a segment, go into run-length compressed indexes (`run_index`),
whose matching statistics show the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.run_index import repeated_starts
from tierline.llm.text import documents, map_batches, stored

LENGTH = 100
#: Different segments of one anchor that are indexed together; beyond it their windows are compared by digest.
CROWD = 16384
_INDEX_BYTES = 1 << 20
_CHUNK = 1 << 22
_LOW = np.uint64((1 << 23) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def segments(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchor hash, start and end of each segment of a text; together they hold every window of `length` bytes once."""
    piece = 8 * max(1, min(4, length // 16))
    width, count = length - piece + 1, len(text) - length + 1
    for low in range(0, count, _CHUNK):
        high = min(count, low + _CHUNK)
        part = np.frombuffer(text, np.uint8, high - low + length - 1, low)
        words = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,)).astype(np.uint64)
        size = len(part) - piece + 1
        hashes = words[:size] * _MIX
        for at in range(8, piece, 8):
            hashes ^= hashes >> np.uint64(29)
            hashes += words[at : at + size]
            hashes *= _MIX
        hashes ^= hashes >> np.uint64(32)
        least = (hashes & ~_LOW) | np.arange(size, dtype=np.uint64)
        span = 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        at = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        yield hashes[at[first]].view(np.int64), low + first, low + np.append(first[1:], high - low) - 1 + length


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join touching and overlapping spans of the same owner."""
    if not len(start):
        return owner, start, end
    room = int(end.max()) + 1
    by = np.lexsort((start, owner))
    owner, low, high = owner[by], owner[by] * room + start[by], owner[by] * room + end[by]
    reach = np.maximum.accumulate(high)
    first = np.flatnonzero(np.concatenate(([True], low[1:] > reach[:-1])))
    return owner[first], low[first] - owner[first] * room, reach[np.append(first[1:], len(low)) - 1] - owner[first] * room


_KEY = "doc_id long, tie int"


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows are told apart by doc_id and text, so repeated rows count as one document."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("tie"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))


def _occurrences(docs: DataFrame, length: int) -> DataFrame:
    """Segments by anchor; those that a smaller document of the same batch holds as well are already settled."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        found: list[list[np.ndarray]] = [[], [], [], [], []]
        ids, ties = batch["doc_id"].fill_null(-(1 << 63)).to_numpy(False), batch["tie"].to_numpy()
        rows = np.lexsort((ties, ids))
        rows = rows[np.concatenate(([True], (np.diff(ids[rows]) != 0) | (np.diff(ties[rows]) != 0)))]
        for place, row in enumerate(rows.tolist()):
            text = batch["text"][row].as_py()
            for anchors, starts, ends in segments(text, length):
                digests = [xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                for column, values in zip(found, (np.full(len(starts), place), anchors, np.array(digests, np.uint64).view(np.int64), starts, ends)):
                    column.append(values)
        if not found[0]:
            return None
        place, anchor, digest, start, end = map(np.concatenate, found)
        by = np.lexsort((digest, anchor))  # stable: the earliest comes first
        again = np.zeros(len(by), bool)
        again[by[1:]] = (anchor[by[1:]] == anchor[by[:-1]]) & (digest[by[1:]] == digest[by[:-1]])
        settled = merged(place[again], start[again], end[again])
        fresh, count = ~again, len(settled[0])
        owner = pa.array(rows[np.concatenate((place[fresh], settled[0]))])
        columns = {
            "doc_id": batch["doc_id"].take(owner),
            "tie": batch["tie"].take(owner),
            "anchor": pa.array(np.concatenate((anchor[fresh], settled[1] * 7919 + settled[0]))),
            "digest": pa.array(np.concatenate((digest[fresh], np.zeros(count, np.int64)))),
            "start": pa.array(np.concatenate((start[fresh], settled[1])).astype(np.int64)),
            "end": pa.array(np.concatenate((end[fresh], settled[2])).astype(np.int64)),
            "settled": pa.array(np.concatenate((np.zeros(int(fresh.sum()), bool), np.ones(count, bool)))),
        }
        return pa.RecordBatch.from_pydict(columns)

    return map_batches(_keyed(docs), work, f"{_KEY}, anchor long, digest long, start long, end long, settled boolean")


def _indexed(parts: DataFrame, length: int) -> DataFrame:
    """Spans of the segments (anchor, doc_id, tie, start, piece) whose windows stand earlier under the same anchor."""

    def spans(rows: list[pa.RecordBatch]) -> pa.RecordBatch | None:
        table = pa.Table.from_batches(rows).combine_chunks()
        pieces = table["piece"].to_pylist()
        sizes = np.array([len(p) + 1 for p in pieces])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        hits = repeated_starts(pieces, length)
        owner = np.searchsorted(offsets, hits, "right") - 1
        inside = hits + length < offsets[owner + 1]
        hits, owner = hits[inside], owner[inside]
        start = table["start"].to_numpy()[owner] + hits - offsets[owner]
        owner, start, end = merged(owner, start, start + length)
        if not len(owner):
            return None
        own = table.take(pa.array(owner))
        return pa.RecordBatch.from_arrays([own["doc_id"].combine_chunks(), own["tie"].combine_chunks(), pa.array(start), pa.array(end)], ["doc_id", "tie", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = batch["anchor"].to_numpy()
            if held and sum(b.nbytes for b in held) >= _INDEX_BYTES:
                cut = int(np.searchsorted(anchors != held[-1]["anchor"][-1].as_py(), True))
                if cut < len(anchors):
                    if out := spans([*held, batch.slice(0, cut)]):
                        yield out
                    held, batch, anchors = [], batch.slice(cut), anchors[cut:]
            # Cut within a batch at the last change of the anchor, once enough is held.
            changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            if len(changes) and sum(b.nbytes for b in held) + batch.nbytes >= _INDEX_BYTES:
                low = 0
                step = max(1, int(batch.num_rows * _INDEX_BYTES / batch.nbytes))
                while (at := int(np.searchsorted(changes, low + step))) < len(changes):
                    if out := spans([*held, batch.slice(low, int(changes[at]) - low)]):
                        yield out
                    held, low = [], int(changes[at])
                batch = batch.slice(low)
            held.append(batch)
        if held and (out := spans(held)):
            yield out

    ordered = parts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "tie", "start")
    return ordered.mapInArrow(run, f"{_KEY}, start long, end long")


def repeated_spans(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Spans (doc_id, tie, start, end; in bytes) that cover every string of `length` bytes that also starts earlier.

    `tie` is Spark's hash of the text. Spans of a document may overlap."""
    same = Window.partitionBy("anchor", "digest").orderBy("doc_id", "tie", "start")
    every = Window.partitionBy("anchor")
    ranked = _occurrences(docs, length).repartition("anchor").withColumn("again", F.col("settled") | (F.rank().over(same) > 1))
    counted = ranked.withColumn("different", F.sum(F.when(F.col("again"), 0).otherwise(1)).over(every))
    known = stored(counted.where("again or different > 1").drop("digest", "settled"), "repeats")
    whole = known.where("again").select("doc_id", "tie", "start", "end")

    wanted = known.where("not again").groupBy("doc_id", "tie").agg(F.collect_set(F.struct("anchor", "different", "start", "end")).alias("cuts"))
    keyed = _keyed(docs)
    own = keyed.join(wanted, keyed.doc_id.eqNullSafe(wanted.doc_id) & (keyed.tie == wanted.tie))
    cut = own.select(keyed.doc_id, keyed.tie, "text", F.explode("cuts").alias("cut")).select(
        "doc_id", "tie", "cut.anchor", "cut.different", "cut.start", F.expr("substring(text, cast(cut.start + 1 as int), cast(cut.end - cut.start as int))").alias("piece")
    )
    parts = stored(cut.dropDuplicates(["anchor", "doc_id", "tie", "start"]), "repeats")
    windows = parts.where(F.col("different") > crowd).select(
        "anchor", "doc_id", "tie", "start", "piece", F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("skip")
    )
    text = F.md5(F.expr(f"substring(piece, skip + 1, {length})"))
    place = Window.partitionBy("anchor", "text").orderBy("doc_id", "tie", "start", "skip")
    crowded = windows.select("anchor", "doc_id", "tie", "start", "skip", text.alias("text")).withColumn("n", F.row_number().over(place)).where("n > 1")
    crowded = crowded.select("doc_id", "tie", (F.col("start") + F.col("skip")).alias("start"), (F.col("start") + F.col("skip") + length).alias("end"))
    return whole.union(_indexed(parts.where(F.col("different") <= crowd), length)).union(crowded)


def without_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """Each input row as struct `row`, with n_bytes, n_removed, n_spans and `kept`, the bytes that remain.

    Of the first document that holds a passage everything stays. A NULL text
    counts as empty; a NULL doc_id comes before all others; a row repeated with
    the same doc_id and text counts as one document and gets one result for
    each row. `kept` can begin or end inside a character of several bytes."""
    spans = repeated_spans(docs, length, crowd).groupBy("doc_id", "tie").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    own = rows.join(spans, F.col("row.doc_id").cast("long").eqNullSafe(spans.doc_id) & (F.hash("row.text") == spans.tie), "left").select("row", "spans")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["row"].field("text").to_pylist()
        counts, kept = [], []
        for text, cuts in zip(texts, batch["spans"].to_pylist()):
            text = (text or "").encode()
            starts, ends = np.array([[c["start"], c["end"]] for c in cuts or ()], np.int64).reshape(-1, 2).T
            _, starts, ends = merged(np.zeros(len(starts), np.int64), starts, ends)
            edges = [0, *np.stack((starts, ends), 1).ravel().tolist(), len(text)]
            kept.append(b"".join([text[a:b] for a, b in zip(edges[::2], edges[1::2])]))
            counts.append((len(text), len(text) - len(kept[-1]), len(starts)))
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)]
        return pa.RecordBatch.from_arrays([batch["row"], *columns, pa.array(kept, pa.binary())], ["row", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([T.StructField("row", docs.schema), *[T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")], T.StructField("kept", T.BinaryType())])
    return map_batches(own, work, schema)


def trim_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """`docs` with repeated passages cut from the text and n_chars counted anew; documents of which nothing is left go.

    Bytes of a character that was cut in two are dropped."""
    left = without_repeats(docs, length).where("n_removed = 0 or n_removed < n_bytes")
    whole_characters = F.udf(lambda kept: kept.decode(errors="ignore"), "string", useArrow=True)
    text = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(whole_characters("kept"))
    new = left.select("row", text.alias("text"))
    return new.select(*[new.text if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that stand earlier in the corpus."""
    done = without_repeats(documents(spark, folder).select("doc_id", "text"))
    return done.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
