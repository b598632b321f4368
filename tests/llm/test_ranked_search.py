"""The dual-tree search against scoring every pair."""

import os
import random
import re
from collections import Counter
from math import floor, log

import pytest

from tierline.llm.ranked_search import documents_for_benchmark, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain(docs, items, best=10):
    found = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(term for _, c in found for term in c)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in found:
            length = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            weigh = lambda t: floor(1000 * log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weigh(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best], 1)]
    return Counter(rows)


def test_benchmark_against_scoring_every_pair(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).collect()]
    assert Counter(map(tuple, documents_for_benchmark(spark, sf001).collect())) == plain(docs, items)


@pytest.mark.parametrize("at_once", [20_000, 30])
def test_ties_copies_and_odd_rows(spark, at_once):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ſ", "A", "b2"]
    prose = lambda n: " ".join(words[min(int(pick.expovariate(0.02)), 303)] for _ in range(n))
    docs = [(i, prose(pick.choice([0, 3, 40, 200]))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(300)] + [(None, docs[5][1]), (None, None), (7000, ""), (7001, "w1 " * 60_000), docs[3], docs[3]]
    items = [(i, prose(pick.randint(1, 30))) for i in range(80)] + [(90, None), (91, "?!"), (92, "nowhere"), (None, "w1 w2"), (3, "w7"), (4, docs[5][1]), (4, docs[5][1])]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert Counter(map(tuple, search(table, asked, at_once=at_once).collect())) == plain(docs, [i for i in items if i[1]])
    assert search(table.limit(0), asked).count() == 0 and search(table, asked.limit(0)).count() == 0
