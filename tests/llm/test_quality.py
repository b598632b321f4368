"""Quality counts against plain Python, and the compiled rules."""

import os
import re
from collections import Counter

from tierline.llm.quality import Rule, compile_rules, document_quality, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_of_documents(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "text").collect()}
    found = {r.doc_id: r for r in document_quality(spark, sf01).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        r, counts = found[i], plain(text)
        assert tuple(r)[1:6] == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0]) and not (r.kept and r.base_failed)
    assert sum(r.kept for r in found.values()) > 0.5 * len(found)


def test_odd_texts(spark):
    texts = [None, "", " \t\r\n\n", "a", "a b c d e a b c d e", "a a a a a a", "a a a a a", "é𝄞 # *\x00 b", "x\nx\r\nx\n \n", "\x0bone\x0ctwo", "w1 w2 w3 w4 w5 w6 w7 " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts + texts[:2])], "doc_id long, text string, n_words int")
    rows = measured(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.row.text)
    assert measured(docs.limit(0)).count() == 0


def test_rules_become_one_condition(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a # #"), (3, "a"), (4, None)], "doc_id long, text string")
    rules = [Rule("n_words", 1, 9), Rule("symbols_per_word", 0, 0.5, from_words=2)]
    assert [r.row.doc_id for r in measured(docs).where(compile_rules(rules)).collect()] == [1, 3]
    assert measured(docs).where(compile_rules([])).count() == 4


def test_only_built_in_functions(spark, sf01):
    plan = document_quality(spark, sf01)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_running_text_of_many_languages_is_kept(spark):
    texts = [  # written for this test
        "Утром мы вышли из дома и пошли к реке. На берегу уже стояли лодки, а рыбаки чинили сети и говорили о погоде. Старый сосед сказал, что ветер скоро переменится. Мы сели в лодку и поплыли вниз по течению, потому что там не было волн. К вечеру небо стало тёмным, но дождь так и не начался.",
        "Rano wyszliśmy z domu i poszliśmy nad rzekę. Na brzegu stały już łodzie, a rybacy naprawiali sieci i rozmawiali o pogodzie. Stary sąsiad powiedział, że wiatr wkrótce się zmieni. Wsiedliśmy do łodzi i popłynęliśmy w dół rzeki, bo tam nie było fal. Wieczorem niebo było ciemne, ale deszcz nie spadł.",
        "Buổi sáng chúng tôi ra khỏi nhà và đi đến bờ sông. Ở đó có nhiều chiếc thuyền của người dân trong làng. Một ông lão nói gió sẽ đổi hướng, không nên đi xa. Chúng tôi ngồi trong thuyền và trôi theo dòng nước cho đến chiều.",
        "WE LEFT THE HOUSE IN THE MORNING AND WALKED TO THE RIVER. BOATS LAY ON THE BANK, AND MEN SAT MENDING NETS AND TALKED OF RAIN. AN OLD NEIGHBOUR SAID THAT WIND WOULD TURN SOON. SO WE TOOK A BOAT AND WENT DOWN THE STREAM UNTIL IT WAS DARK.",
        " ".join(f"item{i} price{i} code{i}" for i in range(30)),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.row.doc_id for r in measured(docs).where(compile_rules()).collect()] == [0, 1, 2, 3]
