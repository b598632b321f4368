"""Find benchmark items inside training documents.

The items form an inverted index with BM25 weights, scaled so that an item's
weights add up to 1. Every passage of every document is a query against it:
its score for an item is the weighted share of the item's words it contains.
Posting lists are cut into blocks that know their largest weight, so lists and
blocks that cannot lift any item over the threshold are skipped, and no item
above it is missed. An item found this way counts only if the word sequences
of both its question and its answer stand in the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import partial
from itertools import batched
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import as_rows, documents, map_rows, plain_words
from tierline.sources.tables import read_table

MIN_SCORE = 0.6
MIN_OVERLAP = 0.5
SHINGLE_WORDS = 5
#: Words in a passage, or twice the longest item if that is more.
PASSAGE_WORDS = 512
#: Items that are indexed and sent to the executors at once; more are taken in turn.
ITEMS_AT_ONCE = 20_000
_K1, _B = 1.2, 0.75
_POSTINGS = 64
_HIT = "struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, first_word: long>"
_BREAK = re.compile(r"[?\n]|[.!](?=\s)")


def words_of(text: str) -> list[bytes]:
    """Lower-cased words as UTF-8; ASCII punctuation separates them."""
    return plain_words(text.lower().encode())


def question_and_answer(text: str) -> tuple[str, str]:
    """An item up to its last question mark and what follows; without one, cut at the sentence or line end nearest the middle."""
    if text.rstrip().rstrip("?") and "?" in text[:-1] and text[text.rindex("?", 0, len(text) - 1) + 1 :].strip():
        at = text.rindex("?", 0, len(text) - 1) + 1
    else:
        at = min((m.end() for m in _BREAK.finditer(text) if text[m.end() :].strip()), key=lambda e: abs(2 * e - len(text)), default=len(text))
    return text[:at], text[at:]


def _shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[i:] for i in range(size)]))


class ItemIndex:
    """Inverted index of benchmark items (item_id, text), weighed by BM25 with `found_in`, the number of all items with a word."""

    def __init__(self, items: list[tuple[int, str]], found_in: dict[bytes, int], count: int, mean_words: float, min_score: float = MIN_SCORE) -> None:
        self.items, self.weights, self.longest = [], [], 0
        lists: dict[bytes, list[tuple[float, int]]] = defaultdict(list)
        for item_id, text in items:
            words = words_of(text)
            if not words:
                continue
            parts = [p for p in map(words_of, question_and_answer(text)) if p] or [words]
            sizes = [min(SHINGLE_WORDS, len(p)) for p in parts]
            self.items.append((item_id, [(n, _shingles(p, n)) for p, n in zip(parts, sizes)]))
            self.longest = max(self.longest, len(words))
            norm = _K1 * (1 - _B + _B * len(words) / mean_words)
            raw = {w: (n / (n + norm)) * _idf(found_in[w], count) for w, n in Counter(words).items()}
            total = sum(raw.values())
            self.weights.append({w: x / total for w, x in raw.items()})
            for word, x in self.weights[-1].items():
                lists[word].append((x, len(self.items) - 1))
        self.blocks = {w: [(b[0][0], b) for b in batched(sorted(found, reverse=True), _POSTINGS)] for w, found in lists.items()}
        self.most = {w: blocks[0][0] for w, blocks in self.blocks.items()}

        self._split_off_common_words(min_score)

    def _split_off_common_words(self, min_score: float) -> None:
        """Call the words with the longest lists common, as long as they give no item more than half of `min_score`.

        An item above the threshold then owes at least `self.needed` to the
        other words, whose lists are the only ones that are ever opened."""
        self.min_score, self.needed = min_score, min_score / 2
        left = [min_score / 2] * len(self.items)
        for word in sorted(self.blocks, key=lambda w: (-sum(len(b) for _, b in self.blocks[w]), w)):
            held = [i for _, block in self.blocks[word] for _, i in block]
            if all(left[i] >= self.weights[i][word] for i in held):
                del self.blocks[word]
                for i in held:
                    left[i] -= self.weights[i][word]
        self.most = {w: blocks[0][0] for w, blocks in self.blocks.items()}
        self.rare = frozenset(self.blocks)

    def search(self, words: set[bytes]) -> list[tuple[int, float]]:
        """All items whose weights on `words` reach the threshold."""
        known = self.rare & words
        slack = sum(map(self.most.__getitem__, known)) - self.needed + 1e-9
        if slack < 0:
            return []
        found: dict[int, float] = {}
        for word in known:
            enough = self.most[word] - slack
            for block_most, block in self.blocks[word]:
                if block_most < enough:
                    break  # even with every other word, no item from here on owes enough to the rare words
                for weight, i in block:
                    found[i] = found.get(i, 0.0) + weight
        likely = [i for i, s in found.items() if s + 1e-9 >= self.needed]
        scores = [(i, sum(x for w, x in self.weights[i].items() if w in words)) for i in likely]
        return [(i, s) for i, s in scores if s >= self.min_score - 1e-9]

    def find(self, text: str, min_overlap: float) -> list[tuple]:
        """The items in a text, each with its best passage. Passages overlap so that every item fits into one."""
        words = words_of(text)
        best: dict[int, tuple] = {}
        size = max(PASSAGE_WORDS, 2 * self.longest)
        for at in range(0, max(1, len(words) - self.longest), size - self.longest):
            passage = words[at : at + size]
            for i, score in self.search(set(passage)):
                item_id, parts = self.items[i]
                overlaps = [len(wanted & _shingles(passage, n)) / len(wanted) for n, wanted in parts]
                if min(overlaps) >= min_overlap:
                    best[i] = max(best.get(i, (0,)), (min(1.0, score), overlaps[0], overlaps[-1], -at, item_id))
        return [(item_id, score, question, answer, -at) for score, question, answer, at, item_id in best.values()]


def _idf(found_in: int, count: int) -> float:
    return log(1 + (count - found_in + 0.5) / (found_in + 0.5))


def _judge(shared, min_overlap: float, text: str) -> tuple[list[dict]]:
    names = ("item_id", "score", "question_overlap", "answer_overlap", "first_word")
    return ([dict(zip(names, hit)) for hit in shared.value.find(text, min_overlap)],)


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """Each input row as struct `row` with `hits`, the benchmark items (item_id, text) found in its text.

    An item is reported once per document, from its best passage. Documents and
    items without text or words match nothing; equal items are all reported.
    Items are indexed `at_once` at a time, so any number of them can be used;
    word statistics always cover all items."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").withColumn("part", F.xxhash64("item_id", "text"))
    split = F.udf(words_of, "array<binary>")
    words = items.select(split("text").alias("words"))
    total = words.agg(F.count("words"), F.avg(F.size("words"))).first()
    found_in = words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    found = as_rows(docs).withColumn("hits", F.array().cast(f"array<{_HIT}>"))
    blocks = -(-total[0] // at_once)
    for block in range(blocks):
        part = items.where(F.pmod("part", F.lit(blocks)) == block)
        used = part.select(F.explode(split("text")).alias("word")).distinct()
        counts = {bytes(r.word): r["count"] for r in found_in.join(used, "word", "left_semi").toLocalIterator()}
        index = ItemIndex([(r.item_id, r.text) for r in part.orderBy("part").toLocalIterator()], counts, total[0], total[1] or 1.0, min_score)
        if index.items:
            shared = docs.sparkSession.sparkContext.broadcast(index)
            whole = found.select(F.struct("row.text", "row", "hits").alias("row"))
            found = map_rows(whole, partial(_judge, shared, min_overlap), f"new array<{_HIT}>").select("row.row", F.concat("row.hits", "new").alias("hits"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without those that hold a benchmark item."""
    return contaminated(docs, items).where(F.size("hits") == 0).select("row.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its score and overlaps."""
    found = contaminated(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("row.doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
