"""Quality rules: a table of thresholds compiled into one projection.

Only built-in functions are used, so a text is judged where it is read. The
thresholds are data; `compile_rules` turns any such table into one condition.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import SPACES, as_rows, documents

REPEAT_WORDS = 5
#: Frequent words of running text, in lower case.
STOP_WORDS = {
    "en": "the of and to in a is that it for on was be with as by".split(),
    "de": "der die und den von zu das mit sich des auf ist im dem nicht ein eine".split(),
    "fr": "de la le et les des en un du une que est pour qui dans sur".split(),
    "es": "de la que el en y los se del las por con para una su al lo".split(),
    "it": "di e il che la non per un sono con".split(),
    "pt": "de que e o do da em um para não".split(),
    "nl": "de van het een en in is dat op te".split(),
    "sv": "och i att det som en på är av för".split(),
    "pl": "i w nie na się z do to że jest".split(),
    "cs": "a v se na je že o s do to".split(),
    "ru": "и в не на что я с он как это".split(),
    "uk": "і в на не що з та до у це".split(),
    "tr": "ve bir bu da için ile de çok daha olarak".split(),
    "vi": "và của là có không được cho một các trong".split(),
    "id": "yang dan di itu dengan untuk ini dari dalam tidak".split(),
}


class Rule(NamedTuple):
    """A measure must lie between two bounds, in texts of at least `from_words` words."""

    measure: str
    least: float
    most: float
    from_words: int = 0


RULES = (
    Rule("n_words", 10, 200_000),
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", 0, 0.25),
    Rule("stop_word_share", 0.02, 0.9, 40),
    Rule("repeated_line_share", 0, 0.3, 40),
    Rule("repeated_word_share", 0, 0.2),
)


def measured(docs: DataFrame) -> DataFrame:
    """Each row as struct `row` with its counts: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_stop_words, n_repeat_words.

    Words are separated by ASCII white space. A line counts if it has a word;
    it repeats if it equals an earlier one. Repeated words are those within
    windows of five words that stand in the text at least twice. A NULL text
    has no words and counts 0 throughout."""
    text = F.coalesce("row.text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    split = as_rows(docs).select("row", words.alias("words"), lines.alias("lines"), F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    counted = split.select(
        "row",
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(sorted({w for words in STOP_WORDS.values() for w in words})))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (REPEAT_WORDS - 1), F.lit(0)))
    window = lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, REPEAT_WORDS)])
    counts = [c for c in counted.columns if c != "hashes"]
    windows = counted.select(*counts, F.transform(starts, window).alias("windows"))
    # Only texts that repeat a window at all are sorted to find where.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windows.select(*counts, F.when(repeats, placed).alias("ordered"))
    twice = lambda x, j: (x.h == F.get("ordered", j - 1).h) | (x.h == F.get("ordered", j + 1).h)
    at = ordered.select(*counts, F.sort_array(F.transform(F.filter("ordered", twice), lambda x: x.i)).alias("at"))
    covered = F.transform("at", lambda i, j: F.least(F.coalesce(F.get("at", j + 1) - i, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return at.select(*counts, F.coalesce(total, F.lit(0)).alias("n_repeat_words"))


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
    }


def compile_rules(rules: Iterable[Rule] = RULES) -> Column:
    """One condition over the counts of `measured` that is true if every rule holds."""
    measures, passed = _measures(), F.lit(True)
    for rule in rules:
        passed &= measures[rule.measure].between(rule.least, rule.most) | (F.col("n_words") < rule.from_words)
    return passed


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document, and whether it passes the minimum and all rules."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured(documents(spark, folder).select("doc_id", "text")).withColumn("base_failed", failed)
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & compile_rules()).alias("kept")
    )
