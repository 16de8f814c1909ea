"""Preparation of a text corpus for model training, from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step before it kept
and returns those that stay, with the same columns; the last returns the packed pieces.
``run`` writes each result to the session's shared folder and hands on what it reads back, so
a lost executor never repeats an earlier step.

    import corpus_pipeline
    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")

The folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import without_contaminated
from ledgerloom.llm.near_duplicates import without_near_duplicates
from ledgerloom.llm.packing import packed_documents
from ledgerloom.llm.repeated_lines import without_repeated_lines
from ledgerloom.llm.toxicity import SCORE, THRESHOLD, toxicity_scores
from ledgerloom.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    scored = toxicity_scores(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col(SCORE) < THRESHOLD).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of three or more lines that occurred earlier; those left without text go."""
    cut = without_repeated_lines(docs)
    if "n_chars" in docs.columns:
        shorter = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("__removed") > 0, shorter).otherwise(F.col("n_chars")))
    return cut.where((F.col("__removed") == 0) | (F.trim("text") != "")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
