"""Source mix: targets against step-by-step sharing, and what each document gives."""

import random
from collections import Counter, defaultdict

from tierline.llm.mixing import BLOCK_WORDS, _sized, drawn_documents, mix, mixed_text, mixed_words


def shared(sizes):
    """Give out the words by weight, cut at twice the size, and share the excess again until nothing is cut."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(full.values())
        target = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: 2.0 * sizes[s] for s in rest if target[s] > 2 * sizes[s]}
        if not over:
            return full | target
        full |= over


def test_sources_reach_their_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["a", "b", "é", "Z", None, "big", "big", "big"]), pick.choice([0, 1, 7, 150, 900, 5000])) for i in range(900)]
    rows += [(None, "b", 10), rows[3], rows[3], (2000, "empty", 0)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, size long, block int").drop("block").repartition(7)
    found = mixed_words(table).collect()
    assert sorted(map(str, ((r.doc_id, r.source, r.size) for r in found))) == sorted(map(str, rows))
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r.size
    target = shared(dict(sizes))
    for r in found:
        assert abs(r.target - target[r.source]) < 1e-3 and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - target[s]) <= 200 for s in sizes)
    again = mixed_words(table.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_any_part_of_the_mix_has_the_wanted_shares(spark):
    table = spark.createDataFrame([(i, "abc"[i % 3], 100) for i in range(600)], "doc_id long, source string, size long")
    placed, pieces = mix(table)
    target = {r.source_no: r.target for r in placed.select("source_no", "target").distinct().collect()}
    early = pieces.where("slot < 500").groupBy("source_no").sum("words").collect()
    for no, words in early:
        assert abs(words / (500 * 32) - target[no] / sum(target.values())) < 0.01


def test_drawn_documents_keep_their_columns(spark):
    rows = [(i, "w " * (i % 40), "s" if i % 2 else None, i) for i in range(200)] + [(None, "a b", "s", 0), (500, None, "s", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    drawn = drawn_documents(docs)
    assert drawn.columns == docs.columns
    assert all(0 < r.taken <= 2 * len(r.text.split()) for r in drawn.collect())
    assert drawn_documents(docs.limit(0)).count() == 0


def test_mixed_text_holds_the_words_taken(spark):
    rows = [(i, None if i == 5 else " ".join(f"{i}:{w}" for w in range(i * 7 % 90)), "abc"[i % 3]) for i in range(40)]
    docs = spark.createDataFrame(rows + rows[8:9], "doc_id long, text string, source string")
    slots = {r.slot: r.text.split() for r in mixed_text(docs).collect()}
    found, wanted = Counter(w.split(":")[0] for words in slots.values() for w in words), Counter()
    for r in mixed_words(_sized(docs)).collect():
        wanted[str(r.doc_id)] += r.taken
    assert found == +wanted and max(map(len, slots.values())) <= BLOCK_WORDS
    for words in slots.values():  # inside a slot each document's words follow one another
        pairs = [tuple(map(int, w.split(":"))) for w in words]
        assert all(b[1] in (0, a[1] + 1) for a, b in zip(pairs, pairs[1:]))
