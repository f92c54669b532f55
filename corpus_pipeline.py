"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept.  `run` writes every stage's result to the
shared checkpoint folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jaccard_join, line_quality, packing, passages
from shelfwise.llm.storage import stored, unused


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line classifier, fitted on the labelled ones, finds more likely good than bad."""
    field = line_quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = unused(docs, "quality_score")
    return line_quality.score_quality(docs, field, score).where(F.col(score) >= 0.5).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8 or more."""
    return jaccard_join.keep_one(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has too."""
    return passages.cut_repeats(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document's words in training sequences of several permitted lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below `sf_dir`; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
