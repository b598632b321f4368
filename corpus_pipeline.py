"""Clean a document table for language-model training, stage by stage.

Each stage takes what the one before kept. Its result is written as Parquet
and read again, so a lost executor never takes more than one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.llm import decontamination, language, mixing, repeats, simhash
from tierline.llm.text import documents, stored
from tierline.sources.tables import read_table


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that stand earlier in the corpus."""
    return repeats.trim_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in the training mix and the words it takes from each.

    Every document stands once, with its whole text. To keep the sources'
    shares, use it `taken` / (its number of words) times: repeat it for each
    whole time and use that share of its words for the rest. `mixing.mixed_text`
    returns the mixed text itself."""
    return mixing.drawn_documents(docs)


STAGES = [
    ("language identification", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", draw_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
