"""SimHash groups against a comparison of all pairs."""

import random

import pytest
import xxhash

from tierline.llm.simhash import fingerprint, keep_one_per_group, links, near_duplicates


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def groups(nodes, near):
    """Smallest node that each can reach."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a in nodes:
            for b in nodes:
                if near(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_documents_group_by_close_fingerprints(spark):
    pick = random.Random(1)
    base = [" ".join(pick.choices("the cat SAT on a Mat é\t\n".split(" "), k=pick.randint(0, 60))) for _ in range(12)]
    texts = [t + pick.choice(["", " x", " y z"]) for t in base for _ in range(3)] + [None, "", " \n", "one", "ONE", "two words"]
    rows = [(i * 3 % 97, t, 0) for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[4], 1), (None, "alone here", 1)]
    prints = {t: plain_fingerprint(t) for _, t, _ in rows}
    assert all(fingerprint((t or "").encode()) == f for t, f in prints.items())
    root = groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[root[prints[t]]] = min(i, first.get(root[prints[t]], i))
    expected = [(i, f"{prints[t]:016x}", first.get(root[prints[t]])) for i, t, _ in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=key) == sorted(expected, key=key)

    kept = keep_one_per_group(docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == sorted(set(first.values()))
    assert sum(r.doc_id is None for r in kept) == 2
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("max_bits,crowd", [(3, 1024), (3, 2), (5, 1024), (1, 1024)])
def test_links_join_exactly_the_close_fingerprints(spark, max_bits, crowd):
    pick = random.Random(max_bits)
    centres = [pick.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(12)})
    found = links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long"), max_bits, crowd).collect()
    pairs = {frozenset((a % (1 << 64), b % (1 << 64))) for a, b in found}
    assert all((min(p) ^ max(p)).bit_count() <= max_bits for p in pairs)
    assert groups(prints, lambda a, b: frozenset((a, b)) in pairs) == groups(prints, lambda a, b: (a ^ b).bit_count() <= max_bits)


def test_different_texts_under_one_doc_id_both_stay(spark):
    rows = [(1, "one text about the sea and its ships", 0), (1, "quite another about mountains in the snow", 0), (2, "one text about the sea and its ships", 0), (1, "one text about the sea and its ships", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int")
    assert sorted(r.text for r in keep_one_per_group(docs).collect()) == [rows[0][1], rows[1][1]]
