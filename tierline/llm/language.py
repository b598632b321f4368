"""Language identification by words first, character n-grams for words never seen.

The model holds, for each language, how often it uses each word. A text's
known words vote with the logarithms of these frequencies. An unseen word is
cut into character n-grams, the longest first; the first length with known
n-grams votes in its place.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierline.llm.text import documents, map_batches, map_rows, remainder

UNDETERMINED = "und"
#: About how many documents of each language the model is fitted on.
SAMPLE_DOCS = 4000
LONGEST_GRAM = 5
#: Rows that a task counts at a time, which bounds its memory.
_DOCS_AT_ONCE, _WORDS_AT_ONCE = 500, 2000
_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Log frequencies of words and character n-grams per language.

    They stand in one table of votes for the words and one for each length of
    n-gram, whose rows are found by hash; every worker holds a copy. No text is
    kept, so the tables take little more than eight bytes an entry and four for
    each language."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]) -> None:
        """A model of the counts (language, word, n)."""
        counts = list(counts)
        languages = sorted({lang for lang, _, _ in counts})
        found: Counter = Counter()
        for lang, word, n in counts:
            for size, key in _entries(word):
                found[size, key, lang] += n
        rows = sorted({entry[:2] for entry in found})
        table = np.array([[found[size, key, lang] for lang in languages] for size, key in rows]).reshape(len(rows), len(languages))
        self._learn(languages, np.array([size for size, _ in rows]), np.array([key for _, key in rows], np.uint64), table)

    @classmethod
    def of_tables(cls, languages: list[str], sizes: np.ndarray, keys: np.ndarray, table: np.ndarray) -> LanguageModel:
        """A model of counts by entry (row) and language (column); an entry is its size, 0 for words, and hash."""
        model = cls.__new__(cls)
        model._learn(languages, sizes, keys, table)
        return model

    def _learn(self, languages: list[str], sizes: np.ndarray, keys: np.ndarray, table: np.ndarray) -> None:
        used = table.any(0)  # a language without any word says nothing about frequencies
        self.languages, table = [lang for lang, has_words in zip(languages, used) if has_words], table[:, used]

        def votes(size: int) -> tuple[np.ndarray, np.ndarray]:
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(keys[own])]
            return keys[own], _logs(table[own])

        self.words, self.votes = votes(0)
        self.grams = [(size, *votes(size)) for size in range(LONGEST_GRAM, 0, -1)]

    def _back_off(self, words: list[str]) -> np.ndarray:
        """The sum of the unseen words' votes; each is the mean over the word's known n-grams of the greatest length that has any."""
        total = np.zeros(len(self.languages))
        for size, keys, votes in self.grams:
            if not words:
                break
            grams = [_grams(word, size) for word in words]
            owner = np.repeat(np.arange(len(words)), [len(g) for g in grams])
            own = np.array([g for of_word in grams for g in of_word], np.uint64)
            at, known = _find(keys, own)
            found = np.bincount(owner[known], minlength=len(words))
            total += (1 / found[owner[known]]) @ votes[at[known]]
            words = [word for word, n in zip(words, found.tolist()) if not n]
        return total

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood; `und` and 0 for a text without letters or an empty model."""
        words = _WORD.findall(text.lower())
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        rows, known = _find(self.words, np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
        total = self.votes[rows[known]].sum(0, dtype=float)
        total += self._back_off([words[at] for at in np.flatnonzero(~known).tolist()])
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _logs(table: np.ndarray) -> np.ndarray:
    """log((n + 1/2) / (all + half the number of entries)) for every entry and language."""
    return np.log((table + 0.5) / (table + 0.5).sum(0)).astype(np.float32)


def _grams(word: str, size: int) -> list[int]:
    """Hashes of a word's n-grams between marks for its start and end; single letters without the marks."""
    word = word if size == 1 else f"<{word}>"
    return [xxh64_intdigest(word[i : i + size]) for i in range(len(word) - size + 1)]


def _entries(word: str) -> Iterator[tuple[int, int]]:
    """Size and hash of a word (size 0) and of all its n-grams."""
    yield 0, xxh64_intdigest(word)
    for size in range(1, LONGEST_GRAM + 1):
        for key in _grams(word, size):
            yield size, key


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted `keys` hold the wanted ones, and whether they do."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """A model of the rows' text and lang, from about `sample_docs` documents of each language.

    Rows without a lang or text are not used. The model keeps every word of the
    sample, so its size, also on the driver, follows from `sample_docs`. Words
    and n-grams are counted by Spark; the driver gets hashes and counts."""
    labelled = labelled.where("lang is not null and text is not null")
    rates = {r.lang: min(1.0, sample_docs / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return LanguageModel([])
    rate = F.create_map(*[F.lit(x) for pair in rates.items() for x in pair])[F.col("lang")]
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < rate * (1 << 20))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts.update((lang, word) for word in _WORD.findall(text.lower()))
        columns = [pa.array([lang for lang, _ in counts], pa.string()), pa.array([word for _, word in counts], pa.string()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    counts = map_batches(sample.select("lang", "text"), count, "lang string, word string, n long", _DOCS_AT_ONCE).groupBy("lang", "word").agg(F.sum("n").alias("n"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [list(_entries(word)) for word in batch["word"].to_pylist()]
        of_word = np.repeat(np.arange(len(found)), [len(f) for f in found])
        sizes, keys = np.array([e for f in found for e in f], np.uint64).T
        return pa.RecordBatch.from_arrays([pa.array(sizes.astype(np.int32)), pa.array(keys.view(np.int64)), batch["lang"].take(of_word), batch["n"].take(of_word)], ["size", "key", "lang", "n"])

    languages = sorted(rates)
    entries = map_batches(counts, cut, "size int, key long, lang string, n long", _WORDS_AT_ONCE)
    sums = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)) for lang in languages]
    found = entries.groupBy("size", "key").agg(*[n.alias(f"n{i}") for i, n in enumerate(sums)]).toArrow()
    if not found.num_rows:
        return LanguageModel([])
    table = np.column_stack([found[f"n{i}"].to_numpy() for i in range(len(languages))])
    return LanguageModel.of_tables(languages, found["size"].to_numpy(), found["key"].to_numpy().view(np.uint64), table)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each input row as struct `row` with lang_pred and score (0 to 1). Only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs, partial(_predict, shared), "lang_pred string, score double")


def _predict(shared, text: str) -> tuple[str, float]:
    return shared.value.predict(text)


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`docs` without those whose language cannot be told; learned from the labels in `docs` themselves.

    Without any labelled words there is nothing to learn from; then every
    document whose text has a letter is kept."""
    model = fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, folder)
    found = identify(docs.select("doc_id", "text"), fit(docs.where(remainder(4) != 2)))
    return found.select("row.doc_id", "lang_pred", "score").withColumn("held_out", remainder(4) == 2).select("doc_id", "held_out", "lang_pred", "score")
