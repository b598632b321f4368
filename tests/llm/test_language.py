"""Language identification on documents it has not learned from, and on odd texts."""

import os

from pyspark.sql import functions as F

from tierline.llm.language import LanguageModel, document_languages, fit, identify, keep_identified


def test_held_out_documents_get_their_language(spark, sf01):
    truth = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf01).join(truth, "doc_id").where("held_out")
    row = found.agg(F.count("*"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 200 and row[1] > 0.97 and 0 <= row[2] <= row[3] <= 1


def test_unseen_words_fall_back_to_ngrams():
    model = LanguageModel([("en", "thing", 5), ("en", "the", 9), ("de", "schreiben", 5), ("de", "die", 9)])
    assert model.predict("things")[0] == "en" and model.predict("beschreibung")[0] == "de"
    assert model.predict("") == model.predict("12 _ !") == ("und", 0.0)
    assert LanguageModel([]).predict("the") == ("und", 0.0)
    assert model.predict("漢字")[1] == 0.5  # nothing known: all languages alike


def test_odd_rows(spark):
    rows = [(1, "the cat is on the mat", "en", 1), (2, "die katze ist auf der matte", "de", 2), (3, None, "en", 3), (4, "123", None, 4), (None, "the mat", None, 5)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, score int")
    assert sorted(str(r.doc_id) for r in keep_identified(docs).collect()) == ["1", "1", "2", "None"]
    assert keep_identified(docs).columns == docs.columns
    assert keep_identified(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in identify(docs, LanguageModel([])).collect()} == {"und"}


def test_every_word_of_a_small_language_is_learned(spark):
    """Made-up words: one language has over 200,000 used twice each, the other three used once."""
    large = spark.range(2100).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(id * 100, id * 100 + 99), i -> repeat(translate(i, '0123456789', 'abcdefghij') || ' ', 2))) as text", "'aa' as lang")
    small = spark.createDataFrame([(9999, "xylo vexu zuwy", "zz")], large.schema)
    model = fit(large.union(small))
    assert len(model.words) == 210_003 and model.languages == ["aa", "zz"]
    assert model.predict("vexu zuwy")[0] == "zz"


def test_documents_with_letters_stay_without_labels(spark):
    rows = [(1, "the cat", None), (2, "漢字", None), (3, "12 _ !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    wordless = docs.union(spark.createDataFrame([(6, "34", "en")], docs.schema))
    for given in (docs, wordless):
        assert sorted(r.doc_id for r in keep_identified(given).collect()) == [1, 2]
