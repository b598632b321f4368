"""The language model against plain counts, and on texts it has not seen."""

import os
import random
from collections import Counter
from math import isclose, log10
from zlib import crc32

import numpy as np

from tierline.llm import elias_fano
from tierline.llm.language_model import DISCOUNT, MIN_COUNT, document_scores, score, train


def tokens(text):
    return (text or "").encode().lower().split() + [None]


def test_monotone_numbers_return():
    pick = np.random.default_rng(0)
    for size, most in ((1, 0), (5, 3), (1000, 10), (1000, 1 << 30), (3000, 1 << 40)):
        values = np.sort(pick.integers(0, most + 1, size))
        assert (elias_fano.get(elias_fano.encode(values), np.arange(size)) == values).all()


def test_scores_equal_plain_counts(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices(["the", "The", "cat", "sat", "mat", "é", "on"], k=pick.randint(0, 40))) for _ in range(60)] + [None, "", " \n"]
    single, pairs = Counter(), Counter()
    for text in texts:
        words = tokens(text)
        single.update(words)
        pairs.update(zip([None, *words], words))
    total, distinct = single.total(), len(single)
    alone = lambda w: (single[w] + 1) / (total + distinct + 1)
    pairs = {p: n for p, n in pairs.items() if n >= MIN_COUNT}

    def after(context, word):
        left = 1 - sum((n - DISCOUNT) / single[context] for (c, _), n in pairs.items() if c == context) if single[context] else 1
        return left * alone(word) + (pairs[context, word] - DISCOUNT) / single[context] if (context, word) in pairs else left * alone(word)

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    asked = docs.union(spark.createDataFrame([(900, "the dog sat", "x"), (None, "zebra", "x"), (901, "cat " * 50000, "x")], docs.schema))
    found = score(asked, train(docs, shards=3)).collect()
    assert len(found) == len(texts) + 3
    wanted = dict(enumerate(texts)) | {900: "the dog sat", None: "zebra", 901: "cat " * 50000}
    for r in found:
        words = tokens(wanted[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in single for w in words), total)
        assert isclose(r.base_score, sum(log10(alone(w)) for w in words), rel_tol=1e-9)
        chain = {p: log10(after(*p)) for p in set(zip([None, *words], words))}
        assert isclose(r.score, sum(chain[p] for p in zip([None, *words], words)), rel_tol=0.01)
    assert {r.train_tokens for r in score(docs, train(docs.limit(0))).collect()} == {0}


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue owl")], "doc_id long, text string")
    asked = spark.createDataFrame([(3, "red fox"), (4, "red owl")], docs.schema)
    found = {r.doc_id: r for r in score(asked, train(docs, shards=2)).collect()}
    assert isclose(found[3].base_score, found[4].base_score) and found[3].score > found[4].score + 0.3


def test_context_makes_held_out_texts_likelier(spark, sf01):
    rows = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()}
    known = Counter(w for i, t in rows.items() if crc32(str(i).encode()) % 7 != 2 for w in tokens(t))
    total = known.total()
    found = {r.doc_id: r for r in document_scores(spark, sf01).collect()}
    assert found.keys() == rows.keys()
    for i, text in rows.items():
        words, r = tokens(text), found[i]
        base = sum(log10((known[w] + 1) / (total + len(known) + 1)) for w in words)
        assert r.held_out == (crc32(str(i).encode()) % 7 == 2) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words)) and isclose(r.base_score, base, rel_tol=1e-9)
    sums = [(r.score, r.base_score) for r in found.values() if r.held_out]
    assert sum(s for s, _ in sums) > sum(b for _, b in sums)
