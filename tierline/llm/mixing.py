"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled, strung together and cut into blocks of
equally many words. The mix is a row of slots of one block each. Slot i looks
at the point i times the golden ratio, modulo 1, on a line where every source
holds a stretch as long as its share: such points fill every stretch evenly
from the start, so any part of the mix has nearly the wanted shares. The n-th
slot of a source takes its n-th block, and starts over when all are used.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.text import documents, durable, map_batches

WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the documents, and the most often that a source may repeat.
MIX_SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 32
_GOLDEN = 0.6180339887498949
_CHUNK = 1 << 16
_FAR = (_CHUNK * 0x9E3779B97F4A7C15 % (1 << 64)) / (1 << 64)
_CELLS = 4096
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes from each source: source, source_size, target.

    Sources take the weights in turn, in code point order with NULL last. A
    source gives at most `repeats` times its size; what it cannot give the
    others share by weight. All targets are then `level` times the weight or
    the source's limit; `level` is the largest of the levels that follow from
    taking the sources with the lowest limits as full."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = totals.withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), (place % len(weights) + 1).cast("int")))
    limited = weighed.withColumn("limit", F.col("source_size") * float(repeats))
    everything = Window.partitionBy()
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = limited.withColumn("level", wanted / open_weight)
    return levels.select("source", "source_size", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _running(df: DataFrame, value: Column, group: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """`df` with `before`, the sum of `value` over the group's earlier rows. Buckets are summed apart, so no group meets in one task."""
    parts = df.withColumn("bucket", bucket).withColumn("value", value)
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(*group, "bucket").agg(F.sum("value").alias("sum"))
    offsets = sums.select(*group, "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*group, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = parts.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0)))
    return counted.join(offsets, [*group, "bucket"]).withColumn("before", F.col("offset") + F.col("inside")).drop("bucket", "value", "inside", "offset")


def _slots(spark: SparkSession, targets: DataFrame, words: float, block_words: int) -> DataFrame:
    """slot, source_no and the block it takes, for every slot of the mix."""
    upto = Window.orderBy("source_no")
    lines = targets.where("target > 0").withColumn("high", F.sum("target").over(upto) / words).withColumn("low", F.lag("high", 1, 0.0).over(upto))
    cell = lambda x: F.least(F.floor(F.col(x) * _CELLS), F.lit(_CELLS - 1))
    cells = lines.select("source_no", "source_size", "low", F.when(F.col("high") > 1 - 1e-9, 2.0).otherwise(F.col("high")).alias("high"), F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    slot = F.col("id")
    # The point in two steps: a product of a large slot number alone would lose its digits after the point.
    point = F.floor(slot / _CHUNK) * _FAR % 1.0 + slot % _CHUNK * _GOLDEN
    points = spark.range(-int(-words // block_words)).select(slot.alias("slot"), (point % 1.0).alias("point")).withColumn("cell", F.floor(F.col("point") * _CELLS))
    dealt = points.join(cells, "cell").where("point >= low and point < high").select("slot", "source_no", F.ceil(F.col("source_size") / block_words).alias("blocks"))
    ranked = _running(dealt, F.lit(1), ["source_no"], F.floor(F.col("slot") / _CHUNK), ["slot"])
    return ranked.where(F.col("before") < MOST_REPEATS * F.col("blocks")).select("slot", "source_no", (F.col("before") % F.col("blocks")).alias("block"))


def mix(sizes: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Place documents (doc_id, source, size in words) and draw the mix.

    Returns the documents with source_size, target, source_no and `before`,
    the words before the document in its shuffled source; and the mix: slot,
    source_no, before, first_word and words, one row for each piece of a
    document that a slot takes. The same rows and seed give the same mix.
    Documents without words have no pieces."""
    targets = durable(source_targets(sizes).withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))))
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    joined = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    order = joined.withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    placed = durable(_running(order, F.col("size"), ["source_no"], F.shiftrightunsigned("order", 52), ["order", "doc_id", "size"]).drop("order"))
    block = F.explode(F.sequence(F.floor(F.col("before") / block_words), F.floor((F.col("before") + F.col("size") - 1) / block_words)))
    pieces = placed.where("size > 0").select("source_no", "before", "size", block.alias("block"))
    start = F.greatest(F.col("before"), F.col("block") * block_words)
    pieces = pieces.select(
        "source_no", "block", "before", (start - F.col("before")).alias("first_word"),
        (F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words) - start).alias("words"),
    )
    slots = _slots(sizes.sparkSession, targets, words, block_words)
    return placed, pieces.join(slots, ["source_no", "block"])


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", size.alias("size"), *more)


def mixed_words(sizes: DataFrame) -> DataFrame:
    """`sizes` with source_size, target and `taken`, the words that the mix takes from each document, repeats counted."""
    placed, pieces = mix(sizes)
    taken = pieces.groupBy("source_no", "before").agg(F.sum("words").alias("taken"))
    # Documents without words share their place with the next one and take nothing.
    with_words = placed.where("size > 0").join(taken, ["source_no", "before"], "left")
    return with_words.unionByName(placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))).fillna(0, ["taken"]).drop("source_no", "before")


def drawn_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes words from, with their columns and `taken`, the number of these words."""
    taken = mixed_words(_sized(docs, F.hash("text").alias("tie"))).where("taken > 0")
    taken = taken.groupBy(F.col("doc_id").alias("id"), "tie").agg(F.max("taken").alias("taken"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    found = rows.join(taken, F.col("row.doc_id").cast("long").eqNullSafe(F.col("id")) & (F.hash("row.text") == F.col("tie")))
    return found.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != "taken"], "taken")


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The text of every piece, with the white space between its words."""
    found = []
    for before, text, pieces in zip(*(batch[c].to_pylist() for c in ("before", "text", "pieces"))):
        words = [m.span() for m in _WORD.finditer(text)]
        found += [(p["slot"], before, text[words[p["first_word"]][0] : words[p["first_word"] + p["words"] - 1][1]]) for p in pieces]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.string()))], ["slot", "before", "piece"])


def mixed_text(docs: DataFrame) -> DataFrame:
    """The mix itself: slot and text, to be read in the order of the slots.

    Repeats stand as often as the mix takes them. An empty line parts documents that meet in a slot."""
    tie = F.xxhash64("text")
    placed, pieces = mix(_sized(docs, tie.alias("tie")))
    taken = pieces.groupBy("source_no", "before").agg(F.collect_list(F.struct("slot", "first_word", "words")).alias("pieces"))
    # Documents without words share their place with the next one and have no pieces.
    drawn = placed.where("size > 0").join(taken, ["source_no", "before"]).select("doc_id", "tie", "before", "pieces")
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), tie.alias("own"), "text").dropDuplicates(["id", "own"])
    rows = drawn.join(whole, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("own"))).select("before", "text", "pieces")
    parts = map_batches(rows, _cut, "slot long, before long, piece string").groupBy("slot").agg(F.array_sort(F.collect_list(F.struct("before", "piece"))).alias("parts"))
    return parts.select("slot", F.array_join("parts.piece", "\n\n").alias("text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return mixed_words(_sized(documents(spark, folder))).select("doc_id", "size", "source_size", "target", "taken")
