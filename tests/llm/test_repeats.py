"""Repeated passages against a scan of every window."""

import hashlib
import random

import numpy as np
import pytest

from tierline.llm.repeats import trim_repeats, without_repeats
from tierline.llm.run_index import matching_statistics, suffix_array


def expected(rows, length):
    """What stays of each row if windows are compared one by one; repeated rows count once."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - length + 1):
            window = raw[at : at + length]
            gone[at : at + length] |= window in seen
            seen.add(window)
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        runs = int(np.sum(gone & ~np.concatenate(([False], gone[:-1])))) if len(raw) else 0
        out[doc_id, text] = (len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return [(doc_id, *out[doc_id, text]) for doc_id, text in rows]


def corpus(seed):
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices("abcé", k=pick.randint(1, 5)))
    passages = [" ".join(word() for _ in range(pick.randint(5, 60))) for _ in range(6)]
    texts = [" ".join(pick.choice([word(), pick.choice(passages)]) for _ in range(pick.randint(0, 12))) for _ in range(40)]
    texts += [texts[3], texts[3], "a" * 300, "ab" * 200, "a" * 299 + "b", "", None, "short"]
    rows = list(enumerate(texts)) + [(500, "x" + passages[0] * 3)]
    return rows + [rows[5], rows[5]]


@pytest.mark.parametrize("length,crowd", [(100, 16384), (20, 16384), (20, 1)])
def test_every_repeated_window_goes_and_nothing_else(spark, length, crowd):
    rows = corpus(length + crowd)
    docs = spark.createDataFrame([(t, i, i) for i, t in rows], "text string, doc_id long, anchor long").repartition(5)
    got = [(r.row.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in without_repeats(docs, length, crowd).collect()]
    assert sorted(got) == sorted(expected(rows, length))


def test_trimmed_documents_keep_their_columns(spark):
    passage = "é".join(map(str, range(60)))
    rows = [(1, passage, 9, "a"), (2, "new " + passage, 9, None), (3, passage, 9, "a"), (None, None, None, None), (4, "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, start string")
    got = {r.doc_id: tuple(r)[1:] for r in trim_repeats(docs).collect()}
    assert got == {1: (passage, len(passage), "a"), 2: ("new ", 4, None), None: (None, None, None), 4: ("", 0, "")}
    assert trim_repeats(docs.limit(0)).count() == 0


def test_characters_cut_in_two_are_dropped(spark):
    passage = "".join(map(str, range(80)))
    docs = spark.createDataFrame([(1, passage + "é"), (2, "\ufffd " + passage + "è end")], "doc_id long, text string")  # é and è begin with the same byte
    assert {r.doc_id: r.text for r in trim_repeats(docs).collect()} == {1: passage + "é", 2: "\ufffd  end"}


def test_matching_statistics_follow_from_run_samples():
    pick = random.Random(3)
    for _ in range(30):
        text = bytes(pick.choices(b"ab", k=pick.randint(1, 80))) * pick.randint(1, 3)
        data = np.frombuffer(text, np.uint8)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(data).tolist() == order
        neighbour, match = matching_statistics(data)
        for above, at in zip(order, order[1:]):
            common = next((n for n, (x, y) in enumerate(zip(text[above:], text[at:])) if x != y), min(len(text) - above, len(text) - at))
            assert (neighbour[at], match[at]) == (above, common)
