"""From raw documents to training tokens: filter, remove duplicates and test items, encode.

Each stage gets what the one before kept. ``run`` writes the result of every stage
and reads it again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm import bpe, decontamination, exact_dedup, quality, simhash
from tracewise.llm.common import read, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels table, does not reject."""
    model = quality.train_quality_model(docs, read(spark, tables_dir, "labels"))
    return quality.good_documents(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=2)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; their length follows the new text.

    Documents that consist of such passages for the most part are left out.
    """
    clean = decontamination.without_passages(docs, read(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of each document, and whether they decode to the same text."""
    return docs.select("doc_id", bpe.encoded_and_checked(spark, "text").alias("result")).select(
        "doc_id", F.size("result.tokens").cast("long").alias("n_tokens"), "result.*")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
