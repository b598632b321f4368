"""Importance weights and the draw against a plain version."""

import hashlib
import os
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import xxhash

from tierline.llm.hashes import crc32_each, same_bytes, xxh64_each
from tierline.llm.resampling import drawn, intern, resampled_documents

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall((text or "").encode().lower())
    return [b" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)], len(words)


def plain(docs, target, percent=5, least=20):
    s, t = (Counter(zlib.crc32(run) % 10000 for text in texts for run in runs(text)[0]) for texts in ([text for _, text in docs], target))
    S, T = sum(s.values()), sum(t.values())
    gain = [floor(1000 * log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000)))) for b in range(10000)]
    rows = []
    for doc_id, text in docs:
        found, n = runs(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(run) % 10000] for run in found)
        rows.append([doc_id, len(found), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_documents_against_a_plain_version(spark, sf01):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()]
    target = [r.text for r in spark.read.parquet(os.path.join(sf01, "benchmark.parquet")).collect()]
    assert Counter(map(tuple, resampled_documents(spark, sf01).collect())) == plain(docs, target)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "a"), (4, "A b"), (5, "a b c"), (6, "é_ü 1 " * 30), (7, "w" * 5000 + " x" * 40), (8, "a b c " * 40_000), (None, "a b c " * 9), (6, "é_ü 1 " * 30)]
    target = ["a b c", None, "", "é ü"]
    rows = spark.createDataFrame([(*d, 9) for d in docs], "doc_id long, text string, weight int")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    picked = drawn(rows, items, percent=50)
    assert Counter((r["row"].doc_id, r.n_features, r["weight"], r.score, r["rank"]) for r in picked.collect()) == plain(docs, target, 50)
    assert drawn(rows.limit(0), items).count() == 0
    assert drawn(rows, items.limit(0)).where("rank = 1").count() == 0 and drawn(rows, items.limit(0)).count() == len(docs)


def test_equal_hashes_of_different_bytes_get_their_own_slots():
    data, starts = b"aabbaacc", np.array([0, 2, 4, 6])
    slots, opener = intern(np.zeros(4, np.uint64), lambda a, b: same_bytes(data, starts, starts + 2, a, b))
    assert slots[0] == slots[2] and len(set(slots.tolist())) == 3 and (opener >= 0).sum() == 3


def test_hashes_of_many_stretches():
    data = os.urandom(3000)
    starts = np.arange(2900)
    ends = starts + starts % 90
    assert xxh64_each(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(data[i:j]) for i, j in zip(starts, ends)]
    assert crc32_each(data, starts, ends).tolist() == [zlib.crc32(data[i:j]) for i, j in zip(starts, ends)]
