"""A training corpus out of raw documents, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one adds how often the training mix
takes each document. ``run`` writes every stage to the shared work folder
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import decontaminate, language, mixing, ngram_join, quality
from mailsift.llm.text import rows_with, rows_without, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return quality.satisfactory(docs, "v1")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in none of the languages that the labelled documents teach.

    Without labelled documents there is nothing to go by, and all stay.
    """
    labelled = stored(language.sample(docs), "labelled")
    texts = language.learn(labelled)
    if not texts:
        return docs
    detect = language.detector(texts, language.limits(labelled))
    return docs.filter(detect("text")["lang_pred"] != language.UNDETERMINED)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies.

    A row that stands several times in the table is kept once. Documents
    without an id stay, and so do different ones that share an id.
    """
    groups = stored(ngram_join.near_duplicates(docs), "groups")
    kept = rows_without(docs, groups.filter(F.col("doc_id") != F.col("component_id")), "doc_id")
    repeated = stored(groups.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    once = rows_with(kept, repeated, "doc_id").select(*docs.columns).distinct()
    return rows_without(kept, repeated, "doc_id").unionByName(once)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    question, answer = decontaminate.question_and_answer(F.col("text"))
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select("item_id", question.alias("question"), answer.alias("answer"))
    return rows_without(docs, decontaminate.leaks(docs, items), "doc_id")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, with their number of copies, in the order of the queue."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark items", free_of_benchmarks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
