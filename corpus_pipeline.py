"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns what is left. Its
result is written to the shared folder and read again by the next stage, so a
lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casegrid.llm.decontamination import without_benchmark
from casegrid.llm.languages import UNKNOWN, held_out, language, learn_prototypes
from casegrid.llm.near_duplicates import keep_first_of_group
from casegrid.llm.packing import packed_documents
from casegrid.llm.toxicity import THRESHOLD, learn_toxicity, toxicity
from casegrid.sources.workspace import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in which a language can be told; those without a letter go."""
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return docs.where(language(F.col("text"), prototypes)["lang"] != UNKNOWN)


def not_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return docs.where(toxicity(F.col("text"), learn_toxicity(docs, labels)) < THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_first_of_group(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in which no benchmark item occurs."""
    return without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each),
    ("decontamination", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
