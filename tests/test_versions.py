"""Versions of customers, and terms of feedback, against plain loops."""

import random
import re
import unicodedata
from itertools import groupby

from pyspark.sql import functions as F

from tierline.operators.versions import state_versions
from tierline.plans.feedback import feedback_terms_of


def test_versions_equal_a_plain_loop(spark):
    dice = random.Random(5)
    rows = {(dice.choice([1, 1, 1, 2, 3]), dice.randrange(60), i // 2, dice.choice("ab")) for i in range(400)}
    df = spark.createDataFrame(sorted(rows, key=hash), "k long, t long, id long, s string")
    found = state_versions(df, "k", ["t", "id", "s"], ["s"], F.col("t"), F.floor(F.col("t") / 7))
    expected = []
    for k, own in groupby(sorted(rows), key=lambda r: r[0]):
        runs = [(s, next(run)[1]) for s, run in groupby(own, key=lambda r: r[3])]
        expected += [(k, n, s, at, runs[n][1] if n < len(runs) else None) for n, (s, at) in enumerate(runs, 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str) and len(expected) > 100
    assert found.columns == ["k", "version", "s", "valid_from", "valid_to"]


def plain_terms(text):
    text = unicodedata.normalize("NFC", text.lower())
    kinds = [(c.isspace() and "space") or (unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd") and "word" or "other" for c in text]
    runs = [(kind, "".join(c for c, _ in run)) for kind, run in groupby(zip(text, kinds), key=lambda p: p[1])]
    return {f"{a[1]} {c[1]}" for a, b, c in zip(runs, runs[1:], runs[2:]) if (a[0], b[0], c[0]) == ("word", "space", "word")}


def test_terms_equal_a_plain_search(spark):
    good = "Hàng rất Tốt"
    texts = [  # feedback made up for this test
        (good, 5), (unicodedata.normalize("NFD", good.upper()), 4), ("hàng  rất tốt, rất tốt", 1), ("hàng, rất. tốt", 2), ("rất \U0001f600 tốt", 2),
        ("", 3), ("một", 3), ("  5 sao 5 sao 5  ", 2), ("H̱a b", 3), ("ẖa b", 4), ("a-b c_d e", 1), ("a\u2028b\tc\u0085d", 1),
    ]
    found = {r.term: (r.facts, r.avg_rating, r.low_share) for r in feedback_terms_of(spark.createDataFrame(texts, "phan_hoi string, danh_gia long")).collect()}
    expected = {}
    for text, rating in texts:
        for term in plain_terms(text):
            expected.setdefault(term, []).append(rating)
    assert found == {t: (len(r), sum(r) / len(r), sum(x <= 2 for x in r) / len(r)) for t, r in expected.items()}
    assert found["rất tốt"] == (3, 10 / 3, 1 / 3) and re.sub(r"\s", "", "".join(found)).islower()
