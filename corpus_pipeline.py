"""Prepare a text corpus for training: five stages from raw documents to packed sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder with the other tables. ``run`` writes every stage's result as Parquet in the
session's shared work folder and reads it back, so a lost executor costs a stage's
tasks at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcart.llm import decontamination, languages, near_duplicates, packing, toxicity
from clickcart.session import materialize


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return languages.in_known_language(docs, languages.learn_filter(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain, trained on the labelled ones, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    chain = toxicity.train_chain(toxicity.labelled_documents(docs, labels))
    return toxicity.without_toxic(docs, chain)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark."""
    return decontamination.without_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(packing.measured(docs))


STAGES = [
    ("language", recognise_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_questions", drop_benchmark_questions),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result places every remaining document in a sequence."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
