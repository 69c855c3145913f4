"""A training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return the columns of documents. ``run`` stores every stage's result under
``spark.checkpoint.dir``, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm.exact_duplicates import keep_first_copies
from marketlens.llm.language_id import keep_known_languages
from marketlens.llm.mixing import mixed
from marketlens.llm.near_duplicates import keep_one_of_each_group
from marketlens.llm.sentencepiece_tokens import read_model, tokenised
from marketlens.llm.tables import corpus_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language is not recognised."""
    return keep_known_languages(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first of equal texts."""
    return keep_first_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents until each source has its share of words."""
    return mixed(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return tokenised(docs, read_model())


STAGES = [
    ("language identification", known_languages),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
