"""Toxicity on labelled documents the model has not learned from, and on odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import toxicity
from tierline.llm.toxicity import ToxicityModel, document_toxicity, fit, score_toxicity


def test_held_out_labels_are_found(spark, sf01):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).select("doc_id", "toxic")
    found = document_toxicity(spark, sf01)
    assert found.count() == spark.read.parquet(os.path.join(sf01, "documents.parquet")).count()
    rows = found.join(labels, "doc_id").where("held_out and toxic in (0, 1)").collect()
    toxic, clean = ([r for r in rows if r.toxic == label] for label in (1, 0))
    assert len(toxic) > 5 and len(clean) > 50
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.05 * len(clean)


def test_odd_rows(spark):
    # The words are made up for the test.
    rows = [(i, f"a {'vile grubbo' if i % 4 == 0 else 'fine'} day number {i}", i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels = labels.union(spark.createDataFrame([(1, None), (None, 1), (2, 7)], labels.schema))
    model = fit(docs, labels)
    asked = spark.createDataFrame([(1, "such a vile grubbo"), (2, "a fine day"), (3, None), (4, ""), (None, "fine " * 200_000 + "vile grubbo")], "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in score_toxicity(asked, model).collect()}
    assert scores[1] >= 0.7 and scores[None] >= 0.7 and max(scores[2], scores[3], scores[4]) < 0.7
    in_portions = fit(docs, labels, 10)  # more portions than one task averages
    assert model.learned == in_portions.learned == 200
    scores = {r.row.doc_id: r.score for r in score_toxicity(asked, in_portions).collect()}
    assert scores[1] > max(scores[2], scores[3], scores[4])
    assert score_toxicity(asked.limit(0), model).count() == 0
    untrained = fit(docs, labels.where("toxic = 0"))
    assert isinstance(untrained, ToxicityModel) and all(r.score < 0.7 for r in score_toxicity(asked, untrained).collect())


def test_texts_are_dealt_alike_at_every_size(spark, monkeypatch):
    """A small table of labels is not sent to all tasks either, and no task trains on two portions."""
    plans, tasks = [], []
    deal, follow = toxicity.map_batches, type(spark.range(1)).mapInArrow
    monkeypatch.setattr(toxicity, "map_batches", lambda df, *rest: plans.append(df._jdf.queryExecution().executedPlan().toString()) or deal(df, *rest))
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda df, *rest: tasks.append(df) or follow(df, *rest))
    monkeypatch.setattr(toxicity, "_STEPS", 90)
    docs = spark.range(90).select(F.col("id").alias("doc_id"), F.concat(F.lit("day "), "id").alias("text"))
    fit(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")), 10)
    assert "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
    held = tasks[-1].groupBy(F.spark_partition_id()).agg(F.countDistinct("portion").alias("n")).collect()
    assert len(held) == 9 and all(r.n == 1 for r in held)


@pytest.mark.parametrize("words", [0, 1, 2, 3, 7, 8, 9, 50])
def test_training_and_scoring_see_the_whole_text(monkeypatch, words):
    """Parts of seven words give the same strongest responses, at the same places, as the text in one piece."""
    codes, model = np.random.default_rng(words).integers(0, 1 << 32, words), ToxicityModel()
    whole, places = model._strongest(codes)
    monkeypatch.setattr(toxicity, "_PART", 7)
    by_part, found = model._strongest(codes)
    assert np.allclose(whole, by_part, atol=1e-5) and (places == found).all()
