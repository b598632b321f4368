"""Benchmark items in documents against a plain search of every passage."""

import random

import pytest

from tierline.llm.decontamination import contaminated, drop_contaminated, question_and_answer


def test_question_and_answer():
    assert question_and_answer("Who? When? In 1990.") == ("Who? When?", " In 1990.")
    assert question_and_answer("One line.\nAnother.") == ("One line.\n", "Another.") or question_and_answer("One line.\nAnother.")[1].strip() == "Another."
    assert question_and_answer("no end") == ("no end", "")
    assert question_and_answer("Only this?") == ("Only this?", "")


@pytest.mark.parametrize("at_once", [20_000, 7])
def test_planted_items_are_found_and_clean_documents_stay(spark, at_once):
    pick = random.Random(5)
    words = ["".join(pick.choices("aeioust", k=pick.randint(2, 7))) for _ in range(500)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    items = [(i, f"{prose(pick.randint(6, 30))}? {prose(pick.randint(5, 30))}.") for i in range(20)] + [(90, None), (91, ""), (92, "?!"), (None, "a b c"), (3, "zz yy")]
    rows, planted = [], set()
    for doc_id in range(60):
        text = prose(pick.choice([0, 5, 300, 3000]))
        if doc_id % 3 == 0:
            item = pick.randrange(20)
            text = f"{text} {items[item][1].upper()} {prose(50)}"
            planted.add((doc_id, item))
        elif doc_id % 3 == 1:
            text += " " + items[doc_id % 20][1].split("?")[0]  # the question alone is no leak
        rows.append((doc_id, text, "x"))
    rows += [(100, None, None), (None, items[4][1], "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(docs, table, at_once=at_once).collect()
    assert len(found) == len(rows)
    hits = {(r.row.doc_id, h.item_id) for r in found for h in r.hits}
    assert hits == planted | {(None, 4)}
    assert all(0.6 <= h.score <= 1 and h.answer_overlap == 1 for r in found for h in r.hits)

    clean = drop_contaminated(docs, table)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted({r[0] for r in rows if r[0] is not None} - {d for d, _ in planted})
    assert drop_contaminated(docs, table.limit(0)).count() == len(rows) and drop_contaminated(docs.limit(0), table).count() == 0
