"""From raw documents to token files: five stages, each over all that the one before it kept.

``STAGES`` lists them in order.  A stage takes the session, its documents and
the folder with the other tables; all but the last return documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apuracao.llm import benchmark_leaks, jaccard_join, jobs, mixing, quality
from apuracao.llm.shared import new_shared_folder

# Documents that score lower are rejected.
MIN_QUALITY = 0.7
# How many times as often the smallest source is passed through as the largest.
REPETITION_LIMIT = 1.25
# Words that token workers remember: few, as the workers also served earlier stages.
KNOWN_WORDS = 100_000


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents which the quality model, learnt from all labels, doesn't reject."""
    model = quality.fit_quality(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, model).where(f"score >= {MIN_QUALITY}").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return jaccard_join.one_of_each_group(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return benchmark_leaks.remove_leaks(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of small sources repeated up to the limit."""
    return mixing.mix_sources(docs, repetition_limit=REPETITION_LIMIT).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and returns each document's place in them."""
    return jobs.write_and_read_tokens(spark, docs, KNOWN_WORDS)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is written before the next stage reads it."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
