"""Find licence notices by a positional index of their rarest words.

Every template lists its words in order. Its rarest words, by how many
documents of the corpus hold them, are its entries in the index, each with the
word's place. A text looks up only those words, and their places are
intersected: two of them have to agree, up to a few words, on where the
template begins. Only there are the other words compared, in order, with words
added or left out allowed. The template's key phrases have to stand word for word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import partial
from math import ceil, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import documents, map_batches, map_rows, plain_words, texts


class Template(NamedTuple):
    label: str
    words: str
    key_phrases: tuple[str, ...]


#: Short names that must stand in full.
NAMES = tuple(
    Template(label, words, (words,))
    for label, words in (("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license"))
)
#: Notices as the licences and their usual file headers word them; a fifth of the words may differ.
NOTICES = (
    Template("gpl-2.0", "under the gnu general public license version 2", ("gnu general public license", "version 2")),
    Template("gpl-3.0", "under the gnu general public license version 3", ("gnu general public license", "version 3")),
    Template("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license", ("gnu general public license", "version 2")),
    Template("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", ("gnu general public license", "version 3")),
    Template("lgpl", "under the gnu lesser general public license", ("lesser general public license",)),
    Template("agpl", "under the gnu affero general public license", ("affero general public license",)),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("license version 2 0", "apache")),
    Template("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("free of charge",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("source and binary forms",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("public domain",)),
)
MIN_MATCH = 0.8
#: How far words may stand from their place, counted from the first key phrase.
SHIFT = 3
_PLACE = "struct<label: string, start: long, words: long, score: double>"


def document_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[str, int]:
    """How many documents hold each word of the templates; only these words reach the driver."""
    wanted = frozenset(w for t in templates for w in t.words.encode().split())

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = Counter(w for text in batch["text"].to_pylist() for w in wanted.intersection(plain_words(text)))
        return pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = map_batches(texts(docs).select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counts.collect()}


def _place(words: list[bytes], phrase: list[bytes]) -> int:
    return next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def _in_order(wanted: list[bytes], words: list[bytes]) -> tuple[int, int]:
    """How many of the wanted words stand in `words` in order, each at most SHIFT from its place, and how many words these reach over."""
    best = [(0, 0)] * (len(words) + 1)
    for i, want in enumerate(wanted):
        row = [(0, 0)]
        for j, word in enumerate(words):
            found = (best[j][0] + 1, -j - 1) if word == want and abs(i - j) <= SHIFT else (0, 0)
            row.append(max(row[j], best[j + 1], found))
        best = row
    return best[-1][0], -best[-1][1]


class _Entry(NamedTuple):
    """A template in the index: the first key phrase and its place, the other ones with theirs, and the rarest words' places."""

    label: str
    words: list[bytes]
    key: list[bytes]
    at: int
    others: list[tuple[int, list[bytes]]]
    least: int
    first: int
    rarest: list[int]


class LicenceIndex:
    """Templates by their rarest words. `found_in` counts the documents with each word."""

    def __init__(self, templates: tuple[Template, ...], found_in: dict[str, int], min_match: float = MIN_MATCH) -> None:
        self.entries = []
        most = max(found_in.values(), default=0) + 1
        for template in templates:
            words = template.words.encode().split()
            key, *others = [phrase.encode().split() for phrase in template.key_phrases]
            at, least = _place(words, key), ceil(min_match * len(words))
            idf = lambda i: log(most / (found_in.get(words[i].decode(), 0) + 1))
            by_rarity = sorted(range(len(words)), key=lambda i: (-idf(i), i))
            # The key phrase must stand in full, so its rarest word finds every place of the template.
            first = next(i for i in by_rarity if at <= i < at + len(key))
            # One more than may be missing: at least one of them stands in every notice.
            missing = min(len(words) - least, len(words) - len(key))
            rarest = [i for i in by_rarity if i != first][: missing + 1]
            self.entries.append(_Entry(template.label, words, key, at, [(_place(words, o), o) for o in others], least, first, rarest))
        self.rare = frozenset(e.words[i] for e in self.entries for i in (e.first, *e.rarest))

    def find(self, text: str) -> tuple[int, list[dict]]:
        """The number of words and all places of templates, in order."""
        words = plain_words(text.encode())
        postings: dict[bytes, list[int]] = {word: [] for word in self.rare.intersection(words)}
        if postings:
            for i, word in enumerate(words):
                if word in postings:
                    postings[word].append(i)
        places = [p for e in self.entries for i in postings.get(e.words[e.first], ()) if (p := self._compare(e, i - e.first, words, postings))]
        return len(words), sorted(places, key=lambda p: (p["start"], p["label"]))

    def _compare(self, e: _Entry, start: int, words: list[bytes], postings: dict[bytes, list[int]]) -> dict | None:
        """The template's place if it would begin at `start`, or None."""

        def near(i: int) -> bool:
            found = postings.get(e.words[i], ())
            at = bisect_left(found, start + i - SHIFT)
            return at < len(found) and found[at] <= start + i + SHIFT

        low = start + e.at
        high = low + len(e.key)
        if low < 0 or e.rarest and not any(map(near, e.rarest)) or words[low:high] != e.key:
            return None
        for at, phrase in e.others:
            if not any(words[i : i + len(phrase)] == phrase for i in range(max(0, start + at - SHIFT), start + at + SHIFT + 1)):
                return None
        after = e.words[e.at + len(e.key) :]
        left, before = _in_order(e.words[: e.at][::-1], words[max(0, start - SHIFT) : low][::-1])
        right, behind = _in_order(after, words[high : high + len(after) + SHIFT])
        same = left + len(e.key) + right
        if same < e.least:
            return None
        return {"label": e.label, "start": low - before, "words": before + len(e.key) + behind, "score": same / len(e.words)}


def _find(shared, text: str) -> tuple[int, list[dict]]:
    return shared.value.find(text)


def scan(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """Each row as struct `row` with n_words and `places`: label, start, length in words and matched share of every notice.

    A NULL text has no words and no places."""
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(templates, document_frequencies(docs, templates)))
    return map_rows(docs, partial(_find, index), f"n_words long, places array<{_PLACE}>")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    found = scan(documents(spark, folder).select("doc_id", "text"))
    names = F.filter("places", lambda p: p.label.isin([t.label for t in NAMES]))
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    starts = F.transform("names", lambda p: p.start)
    return found.withColumn("names", names).select(
        "row.doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined("names").alias("base_labels"), joined("places").alias("labels"), F.coalesce(F.array_max(F.transform("places", lambda p: p.score)), F.lit(0.0)).alias("score"),
    )
