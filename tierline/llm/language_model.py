"""A bigram language model in a compact trie that tasks map into memory.

The first level holds every word of the training texts (as a hash) and its
count. The second holds, for each word, all words that followed it. Pointers
from the first level into the second only ascend and are kept in Elias-Fano
code; a follower is searched only within its context's range.
Probabilities are smoothed when the trie is built and stored as one byte that
picks one of 256 values.

Each level is built in shards, one per range of word hashes, by the tasks that
count the words, and lies in the cluster's shared folder. Scoring goes through
the shards one after another, so no task needs the whole model in memory.
"""

from __future__ import annotations

import io
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import elias_fano
from tierline.llm.archives import open_place
from tierline.llm.text import documents, map_batches, remainder, texts
from tierline.session import new_work_folder

#: Followers seen less often are left to the smoothing; 1 keeps every one.
MIN_COUNT = 1
#: What every follower's count gives up for words not seen after its context.
DISCOUNT = 0.75
_END = b"\n"


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write one array into the shared folder; a task that runs again replaces its own file."""
    fs, base = open_place(folder)
    data = io.BytesIO()
    np.save(data, array)
    part = f"{base}/{name}.{TaskContext.get().taskAttemptId()}"
    with fs.open_output_stream(part) as out:
        out.write(data.getbuffer())
    fs.move(part, f"{base}/{name}.npy")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray:
    fs, base = open_place(folder)
    return np.load(f"{base}/{name}.npy", mmap_mode="r")


def _load(folder: str, name: str) -> np.ndarray:
    """A saved array, mapped where the shared folder is mounted, else read for the time it is used."""
    fs, base = open_place(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        return _mapped(folder, name)
    with fs.open_input_stream(f"{base}/{name}.npy") as file:
        return np.load(io.BytesIO(file.read()))


def hashed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, each text closed by an end mark, and where each text starts."""
    found = []
    for text in batch["text"].to_pylist():
        words = text.lower().split()
        words.append(_END)
        found.append(np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8"))
    starts = np.cumsum([0, *map(len, found)])
    return np.concatenate(found).astype(np.uint64), starts


def _shard_starts(shards: int) -> np.ndarray:
    """The smallest hash of each shard."""
    return np.array([(s << 64) // shards for s in range(shards)], np.uint64)


def _split(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and their counts as one row for each shard."""
    cuts = [*np.searchsorted(keys, bounds).tolist(), len(keys)]
    rows = [(s, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))], ["shard", "keys", "counts"])


def _gathered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of one shard and their total counts."""
    keys = np.concatenate([np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in table["counts"].to_pylist()])
    by = np.argsort(keys, kind="stable")
    keys, counts = keys[by], counts[by].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values as one byte each, and the 256 values these stand for."""
    book = np.quantile(values, np.linspace(0, 1, 256)) if len(values) else np.zeros(256)
    return np.searchsorted((book[1:] + book[:-1]) / 2, values).astype(np.uint8), book


class LanguageModel:
    """Where the trie lies and its totals: words of each shard, all tokens."""

    def __init__(self, folder: str, sizes: list[int], tokens: int) -> None:
        self.folder, self.tokens = folder, tokens
        self.offsets = np.cumsum([0, *sizes])
        self.unseen = 1 / (tokens + self.offsets[-1] + 1)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number (-1: not in the training texts) and count."""
        distinct, back = np.unique(hashes, return_inverse=True)
        number, count = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        cuts = [*np.searchsorted(distinct, _shard_starts(len(self.offsets) - 1)).tolist(), len(distinct)]
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a and self.offsets[shard + 1] > self.offsets[shard]:
                words = _load(self.folder, f"words-{shard}")
                at = np.minimum(np.searchsorted(words, distinct[a:b]), len(words) - 1)
                known = words[at] == distinct[a:b]
                number[a:b] = np.where(known, at + self.offsets[shard], -1)
                count[a:b] = np.where(known, _load(self.folder, f"counts-{shard}")[at], 0)
        return number[back], count[back]

    def pairs(self, number: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Context and word as one sortable number for every token; a text's first word follows an end mark."""
        before = np.concatenate(([0], number[:-1]))
        before[starts[:-1]] = number[starts[1] - 1]
        return np.where((before >= 0) & (number >= 0), before << 32 | number, -1)

    def log_probabilities(self, number: np.ndarray, count: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 probability of every token after the one before it."""
        alone = np.log10((count + 1) * self.unseen)
        before = np.concatenate(([-1], number[:-1]))
        before[starts[:-1]] = number[starts[1] - 1]
        by = np.argsort(before, kind="stable")
        cuts = np.searchsorted(before[by], self.offsets)
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                rows = by[a:b]
                alone[rows] = self._after(shard, before[rows] - self.offsets[shard], number[rows], alone[rows])
        return alone

    def _after(self, shard: int, context: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
        part = lambda name: _load(self.folder, f"{name}-{shard}")
        distinct, back = np.unique(context, return_inverse=True)
        pointers = {k: part(k) for k in ("high", "rank", "low")}
        low, end = elias_fano.get(pointers, distinct)[back], elias_fano.get(pointers, distinct + 1)[back]
        left, high, followers = part("backoff_book")[part("backoff")[distinct]][back], end.copy(), part("followers")
        if not len(followers):
            return left + alone
        open_ = np.flatnonzero(low < high)
        while len(open_):  # halve every context's range until it is empty
            middle = (low[open_] + high[open_]) // 2
            smaller = followers[middle] < word[open_]
            low[open_[smaller]], high[open_[~smaller]] = middle[smaller] + 1, middle[~smaller]
            open_ = open_[low[open_] < high[open_]]
        at = np.minimum(low, len(followers) - 1)
        found = (low < end) & (followers[at] == word)
        return np.where(found, part("book")[part("codes")[at]], left + alone)


def _build(counted: DataFrame, write: Callable[[int, np.ndarray, np.ndarray], int]) -> dict[int, tuple[int, int]]:
    """Gather each shard's counts in one task that writes its files; returns what `write` returns and the total by shard."""

    def build(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        keys, counts = _gathered(table)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": pa.array([write(shard, keys, counts)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64())})

    return {r.shard: (r.size, r.total) for r in counted.groupBy("shard").applyInArrow(build, "shard int, size long, total long").collect()}


def train(docs: DataFrame, shards: int | None = None) -> LanguageModel | None:
    """A model of all texts of `docs`, in `shards` parts (as many as shuffle partitions unless given); None without rows."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_work_folder(spark, "language-model")
    fs, base = open_place(folder)
    fs.create_dir(base)
    rows = texts(docs).select("text")

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _split(*np.unique(hashed_words(batch)[0], return_counts=True), _shard_starts(shards))

    def write_words(shard: int, words: np.ndarray, counts: np.ndarray) -> int:
        _save(folder, f"words-{shard}", words)
        _save(folder, f"counts-{shard}", counts)
        return len(words)

    found = _build(map_batches(rows, count_words, "shard int, keys binary, counts binary"), write_words)
    if not found:
        return None
    model = LanguageModel(folder, [found.get(s, (0, 0))[0] for s in range(shards)], sum(total for _, total in found.values()))

    def count_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, starts = hashed_words(batch)
        pairs, counts = np.unique(model.pairs(model.look_up(hashes)[0], starts), return_counts=True)
        return _split(pairs.astype(np.uint64), counts, model.offsets[:-1].astype(np.uint64) << np.uint64(32))

    def write_pairs(shard: int, pairs: np.ndarray, counts: np.ndarray) -> int:
        kept = counts >= MIN_COUNT
        pairs, counts = pairs[kept], counts[kept]
        context = (pairs >> np.uint64(32)).astype(np.int64) - model.offsets[shard]
        word = (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        totals = np.array(_load(folder, f"counts-{shard}"))
        seen = (counts - DISCOUNT) / totals[context]
        left = 1 - np.bincount(context, seen, len(totals))
        alone = np.empty(len(word))
        by = np.argsort(word)
        cuts = np.searchsorted(word[by], model.offsets)
        for other, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if b > a:
                alone[by[a:b]] = (_load(folder, f"counts-{other}")[word[by[a:b]] - model.offsets[other]] + 1) * model.unseen
        codes, book = _coded(np.log10(seen + left[context] * alone))
        backoff, backoff_book = _coded(np.log10(left))
        pointers = elias_fano.encode(np.concatenate(([0], np.cumsum(np.bincount(context, minlength=len(totals))))))
        for name, array in {**pointers, "followers": word.astype(np.uint32), "codes": codes, "book": book, "backoff": backoff, "backoff_book": backoff_book}.items():
            _save(folder, f"{name}-{shard}", array)
        return len(word)

    _build(map_batches(rows, count_pairs, "shard int, keys binary, counts binary"), write_pairs)
    return model


def score(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """For every row: doc_id, n_tokens, n_known, train_tokens, base_score (words alone) and score (each word after the one before).

    Scores are log10 probabilities of the whole text and its end. A NULL text
    is only an end. Words that the training texts lack count as one more word
    that was never seen. Without a model every word is such a word."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, starts = hashed_words(batch)
        if model:
            number, count = model.look_up(hashes)
            base, full = np.log10((count + 1) * model.unseen), model.log_probabilities(number, count, starts)
        else:
            count, base = np.zeros(len(hashes), np.int64), np.zeros(len(hashes))
            full = base
        sums = lambda values: np.add.reduceat(values, starts[:-1])
        columns = [np.diff(starts), sums((count > 0).astype(np.int64)), np.full(batch.num_rows, model.tokens if model else 0), sums(base), sums(full)]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return map_batches(texts(docs), work, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    scored = score(docs, train(docs.where(remainder(7) != 2)))
    return scored.select("doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
