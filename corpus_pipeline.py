"""Prepare a document table for language-model training, stage by stage.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brindle.llm.corpus import read_corpus_table, saved
from brindle.llm.decontamination import benchmark_matches
from brindle.llm.near_duplicates import near_duplicate_components
from brindle.llm.packing import pack_documents, token_lengths
from brindle.llm.quality import learn_quality, score_quality
from brindle.llm.repeated_lines import remove_repeated_lines
from brindle.llm.token_counts import default_model_file

MIN_QUALITY = 0.3


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    model = learn_quality(docs, read_corpus_table(spark, sf_dir, "labels"))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= MIN_QUALITY).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that came before, and documents of which nothing is left."""
    left = remove_repeated_lines(docs).where("n_removed = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    copies = near_duplicate_components(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of ``benchmark``."""
    found = benchmark_matches(docs, read_corpus_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_found"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(token_lengths(docs, default_model_file()))


STAGES = [
    ("quality", keep_good_text),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
