"""Draw the documents that read most like a target collection.

Texts are compared by their runs of one to three words, hashed into buckets.
A bucket's gain is the logarithm of how much more often the target uses it
than the documents do; a document's weight is the sum of the gains of its
runs. Random noise of the Gumbel distribution is added, so that the highest
scores are a sample without replacement in which documents are drawn in
proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.llm.hashes import crc32_each, same_bytes, xxh64_each
from tierline.llm.text import as_rows, documents, map_batches, plain_words, stored
from tierline.sources.tables import read_table

LONGEST_RUN = 3
BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others this percentage is.
MIN_WORDS, DRAWN_PERCENT = 20, 5
SEED = 42
#: Words handled at once; bounds a task's memory, whatever the length of a text.
_PIECE_WORDS = 1 << 15


def intern(keys: np.ndarray, same: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Give equal things one slot of an open-addressed table.

    `keys` are their 64-bit hashes and `same(a, b)` compares things by position
    where hashes agree. Returns each thing's slot, and for every slot the thing
    that opened it, or -1. All things probe together, one place further in each
    round; equal ones always stand at the same place."""
    size = 1 << (2 * len(keys)).bit_length()
    opener, slots = np.full(size, -1), np.zeros(len(keys), np.int64)
    waiting, place = np.arange(len(keys)), (keys & np.uint64(size - 1)).astype(np.int64)
    while len(waiting):
        free = opener[place] < 0
        opener[place[free]] = waiting[free]
        there = opener[place]
        found = keys[there] == keys[waiting]
        found[found] = same(there[found], waiting[found])
        slots[waiting[found]] = place[found]
        waiting, place = waiting[~found], (place[~found] + 1) & (size - 1)
    return slots, opener


class Runs:
    """The runs of one to three words that start in some stretches of texts."""

    def __init__(self, parts: list[tuple[int, list[bytes], int]]) -> None:
        """`parts` are (number of the text, words, how many of them start runs)."""
        words = [word for _, part, _ in parts for word in part]
        line = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        starts = ends - np.fromiter(map(len, words), np.int64, len(words))
        sizes = [len(part) for _, part, _ in parts]
        stop = np.repeat(np.cumsum(sizes), sizes)
        inside = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        fresh = np.flatnonzero(inside < np.repeat([n for _, _, n in parts], sizes))
        firsts = [fresh[fresh + length <= stop[fresh]] for length in range(1, LONGEST_RUN + 1)]
        first, last = np.concatenate(firsts), np.concatenate([at + length for length, at in enumerate(firsts)])
        self.text = np.repeat([text for text, _, _ in parts], sizes)[first]
        start, end = starts[first], ends[last]
        self.slots, opener = intern(xxh64_each(line, start, end), lambda a, b: same_bytes(line, start, end, a, b))
        self.used = np.flatnonzero(opener >= 0)
        first_seen = opener[self.used]
        self.bucket = np.zeros(len(opener), np.int64)
        self.bucket[self.used] = crc32_each(line, start[first_seen], end[first_seen]) % BUCKETS

    def bucket_counts(self) -> np.ndarray:
        """How many runs fall into each bucket, from the count of every slot."""
        count = np.bincount(self.slots, minlength=len(self.bucket))
        return np.bincount(self.bucket[self.used], count[self.used], BUCKETS).astype(np.int64)


def runs_of(texts: Iterable[bytes]) -> Iterator[Runs]:
    """The runs of all texts, about `_PIECE_WORDS` words at a time; longer texts are continued in the next piece."""
    parts, held = [], 0
    for number, text in enumerate(texts):
        words = plain_words(text)
        for at in range(0, len(words), _PIECE_WORDS):
            fresh = min(_PIECE_WORDS, len(words) - at)
            parts.append((number, words[at : at + fresh + LONGEST_RUN - 1], fresh))
            held += fresh
            if held >= _PIECE_WORDS:
                yield Runs(parts)
                parts, held = [], 0
    if parts:
        yield Runs(parts)


def _utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, empty for NULL."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def count_buckets(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Only these fixed number of sums reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for runs in runs_of(_utf8(batch["text"])):
                total += runs.bucket_counts()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the documents, smoothed by one."""
    in_source, in_target = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((t + 1.0) * in_source / ((s + 1.0) * in_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Each input row as struct `row` with n_words, n_features and weight; all are 0 for a text without words."""
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    rows = as_rows(docs)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _utf8(batch["row"].field("text"))
        found, weight = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for runs in runs_of(texts):
            found += np.bincount(runs.text, minlength=len(texts))
            # Sums of whole numbers far below 2**53 are exact in doubles.
            weight += np.bincount(runs.text, gains[runs.bucket[runs.slots]], len(texts)).astype(np.int64)
        # n words have n runs of one word, n - 1 of two and n - 2 of three.
        words = np.where(found > 3, found // 3 + 1, (found + 1) // 2)
        return pa.RecordBatch.from_arrays([batch["row"], pa.array(words), pa.array(found), pa.array(weight)], ["row", "n_words", "n_features", "weight"])

    added = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return map_batches(rows, weigh, T.StructType([*rows.schema.fields, *added]))


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel-distributed number that follows from the seed and the doc_id alone."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296)))


def ranked(weights: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Add score and rank to rows with doc_id, n_words and weight.

    Ranks run from 1 in order of falling score, then doc_id, over `percent` of
    the rows with `min_words` words or more; the others have none. Rows that
    share a doc_id are ranked each for itself.

    They come from sorted ranges of rows, each numbered in its own task, and
    the number of rows in the ranges before."""
    scored = stored(weights.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)), "resampling")
    able = F.col("n_words") >= min_words
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = scored.where(able).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "resampling").withColumn("range", F.shiftright("at", 33))
    sizes = placed.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(Window.partitionBy()).alias("all"))
    rank = F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    numbered = placed.join(F.broadcast(starts), "range").withColumn("rank", F.when(rank <= F.floor(F.col("all") * percent / 100), rank))
    return numbered.select(*scored.columns, "rank").unionByName(scored.where(~able).withColumn("rank", F.lit(None).cast("long")))


def drawn(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weigh every document against the texts of `target` and draw the best.

    Returns each input row as struct `row` with doc_id, n_words, n_features,
    weight, score and rank; rows without a rank are not drawn. An empty target,
    or one without words, still ranks: it prefers rare runs."""
    return ranked(weighed(docs, target).withColumn("doc_id", F.col("row.doc_id")), percent, min_words, seed)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score against the benchmark texts, and its rank if it is drawn."""
    weights = weighed(documents(spark, folder).select(F.col("doc_id").cast("long").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return ranked(weights.select("row.doc_id", "n_words", "n_features", "weight")).select("doc_id", "n_features", "weight", "score", "rank")
