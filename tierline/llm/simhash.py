"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums up a document's word shingles in 64 bits; similar texts
differ in few of them. Fingerprints within `max_bits` of each other are found
without comparing all pairs: cut into segments, two such fingerprints agree in
one segment up to a single bit. Each fingerprint is stored in one table per
segment and looks up its own segment value and those one bit away; every match
is then verified on the whole fingerprint.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.text import as_rows, documents, durable, map_batches, texts

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that share one segment value before they are linked through common points instead of pair by pair.
CROWD = 1024
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles; a bit is set if it is in more than half of the shingles' hashes.

    A-Z are lower-cased. A text shorter than one shingle counts as one; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = list(map(len, words))
    ends = list(accumulate(lengths, lambda end, size: end + size + 1))
    starts = [end - size for end, size in zip(ends, lengths)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], _SEED) for a, b in zip(starts[at : at + _BLOCK], ends[at : at + _BLOCK])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (a signed long holding the 64 bits) and a hash of the text of every row."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64)), batch["own"]], ["doc_id", "fingerprint", "own"])

    return map_batches(texts(docs, F.xxhash64("text").alias("own")), work, "doc_id long, fingerprint long, own long")


def _masks(bits: int, most: int) -> list[int]:
    """All masks of `bits` bits with at most `most` of them set, as signed 64-bit numbers."""
    found = [sum(1 << i for i in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in found]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints at most `max_bits` apart into the right groups.

    Every link is between fingerprints that near. Where more than `crowd`
    fingerprints share a segment value, they are not compared pair by pair:
    each visits the points close to it, and all that visit a point are linked
    to one fingerprint next to that point, which costs the same for every
    fingerprint however many there are."""
    count = max(2, max_bits // 2 + 1)
    cuts = [64 * i // count for i in range(count + 1)]
    parts = [F.shiftrightunsigned("fingerprint", lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]
    table = prints.select("fingerprint", F.posexplode(F.array(*parts)).alias("segment", "value"))
    # Of two values one bit apart, one lacks the bit: only that one looks the other up.
    flips = F.filter(F.lit(_masks(max(hi - lo for lo, hi in zip(cuts, cuts[1:])), 1)), lambda m: F.col("value").bitwiseAND(m) == 0)
    probes = table.select(F.col("fingerprint").alias("a"), "segment", "value", F.explode(flips).alias("flip"))
    probes = probes.select("a", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "flip")
    stored = table.withColumnRenamed("fingerprint", "b")
    near = (_apart("a", "b") <= max_bits) & ((F.col("flip") != 0) | (F.col("a") < F.col("b")))

    crowded = durable(table.groupBy("segment", "value").count().where(F.col("count") > crowd).select("segment", "value"))
    if crowded.isEmpty():
        return probes.join(stored, ["segment", "value"]).where(near).select("a", "b").distinct()
    calm = probes.join(crowded, ["segment", "value"], "left_anti").join(stored, ["segment", "value"]).where(near).select("a", "b")
    inside = probes.join(crowded, ["segment", "value"], "left_semi").select("a")
    inside = inside.union(stored.join(crowded, ["segment", "value"], "left_semi").select("b")).distinct()

    def points(radius: int) -> DataFrame:
        return inside.select("a", F.explode(F.lit(_masks(64, radius))).alias("m")).select("a", F.col("a").bitwiseXOR(F.col("m")).alias("point"))

    hubs = points(max_bits // 2).groupBy("point").agg(F.min("a").alias("b"))
    return calm.union(points(max_bits - max_bits // 2).join(hubs, "point").where("a <> b").select("a", "b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Each document's fingerprint and near-duplicate group: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest doc_id that can be reached over links of at
    most `max_bits` differing bits, the document's own included. One row
    returns per input row, repeated rows too. Texts that are NULL or have no
    words have fingerprint zero and link like any other. A NULL doc_id never
    names a group unless all of the group's are NULL."""
    return _grouped(docs, shingle_words, max_bits, crowd).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, crowd: int) -> DataFrame:
    """doc_id, fingerprint, and the first document of the group: its doc_id and the hash of its text."""
    own = durable(fingerprints(docs, shingle_words))
    # NULL is greater than any doc_id here, so it comes first only where there is no other.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "own"))
    prints = durable(own.groupBy("fingerprint").agg(first.alias("first")))
    roots = components(links(prints, max_bits, crowd)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("group")), "root")
    return own.select("doc_id", "fingerprint").join(groups.select("fingerprint", F.col("group").alias("first")), "fingerprint")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with only the document of smallest doc_id from each near-duplicate group, once if its row is repeated.

    Rows are told apart by doc_id and text, so different texts under one doc_id
    both stay. Rows without a doc_id cannot be told apart and stay."""
    firsts = _grouped(docs.where("doc_id is not null"), shingle_words, max_bits, CROWD).select(F.col("first.doc_id").alias("id"), F.col("first.own").alias("own")).distinct()
    rows = as_rows(docs.where("doc_id is not null")).select("row", F.col("row.doc_id").cast("long").alias("id"), F.xxhash64("row.text").alias("own"))
    chosen = rows.join(firsts, ["id", "own"], "left_semi").dropDuplicates(["id", "own"])
    return chosen.select("row.*").union(docs.where("doc_id is null"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder))
