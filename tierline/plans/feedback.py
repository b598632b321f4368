"""Expressions in customers' free-text feedback and the ratings they go with."""

from __future__ import annotations

from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.plans.common import HISTORY_SILVER_SQL, history_silver

#: Characters of words (letters, combining marks, digits) and white space, for a regular expression's brackets.
WORD = r"\p{L}\p{M}\p{Nd}"
SPACE = r"\t-\r\x{85}\p{Z}"


def composed(text: Column) -> Column:
    """Text in Unicode's composed form (NFC), in which one letter has one spelling."""

    @F.arrow_udf("string")
    def compose(texts: pa.Array) -> pa.Array:
        # Not by pyarrow's utf8_normalize, whose NFC leaves letters decomposed.
        return pa.array([t and normalize("NFC", t) for t in texts.to_pylist()], pa.string())

    return compose(text)


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words with only white space between them."""
    passages = F.split(text, f"[^{WORD}{SPACE}]+")
    words = F.transform(passages, lambda p: F.filter(F.split(p, f"[{SPACE}]+"), lambda w: w != ""))
    pairs = F.transform(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))
    return F.array_distinct(F.filter(F.flatten(pairs), lambda p: p.isNotNull()))


def feedback_terms_of(facts: DataFrame) -> DataFrame:
    """Per term of two words: the facts whose feedback has it, their mean rating and the share rated 2 or less.

    Case and the way accents are encoded make no difference."""
    # Lower case first: some letters have a composed form only there.
    terms = facts.select("danh_gia", composed(F.lower("phan_hoi")).alias("text")).select("danh_gia", F.explode(word_pairs(F.col("text"))).alias("term"))
    low = F.when(F.col("danh_gia") <= 2, 1.0).otherwise(0.0)
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("facts"), F.avg("danh_gia").alias("avg_rating"), F.avg(low).alias("low_share"))


def feedback_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback terms over the whole landed history (see ``feedback_terms_of``)."""
    return feedback_terms_of(history_silver(spark, folder))


FEEDBACK_TERMS_SQL = rf"""
WITH {HISTORY_SILVER_SQL},
passages AS (
  SELECT row_number() OVER () AS fact, danh_gia, unnest(regexp_split_to_array(nfc_normalize(lower(phan_hoi)), '[^{WORD}{SPACE}]+')) AS passage FROM silver
),
words AS (SELECT fact, danh_gia, list_filter(regexp_split_to_array(passage, '[{SPACE}]+'), lambda w: w <> '') AS w FROM passages),
terms AS (SELECT DISTINCT fact, danh_gia, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM words)
SELECT term, count(*)::BIGINT AS facts, avg(danh_gia) AS avg_rating, avg(CASE WHEN danh_gia <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM terms GROUP BY 1
"""
