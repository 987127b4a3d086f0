"""Entry points of the text operators: ``(spark, folder) -> DataFrame``.

``folder`` holds the tables ``documents``, ``labels``, ``pages``, ``benchmark``
and ``embeddings`` as Parquet, one file or folder each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.llm import (
    benchmark_leaks,
    jaccard_join,
    labelled,
    line_dedup,
    minhash_dedup,
    mixing,
    page_text,
    quality,
    ranked_search,
    token_files,
    top_search,
    toxicity,
    urls,
)
from apuracao.llm.shared import new_shared_folder

TOKENIZER = "word_bpe_49k.json"
END_OF_TEXT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=85)


def minhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles, and which one of each to keep."""
    return minhash_dedup.minhash_groups(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def write_and_read_tokens(spark: SparkSession, documents: DataFrame,
                          known_words: int = token_files.KNOWN_WORDS) -> DataFrame:
    """Writes ``documents`` as token files in a new shared folder and returns what they hold for each."""
    files = token_files.write_token_files(documents, new_shared_folder(spark, "token-files"),
                                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_TEXT,
                                          known_words=known_words)
    return token_files.read_token_files(files)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back."""
    return write_and_read_tokens(spark, read_table(spark, folder, "documents"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each passage that several of them hold kept in the first one only."""
    return line_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which training passes through all documents, no source more than twice as often as another."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), repetition_limit=2.0)
    return mixed.select("doc_id", "source", "copy", "n_tokens", "position")


def benchmark_leaks_found(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote or paraphrase an item of the benchmark, with the item."""
    return benchmark_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = labelled.doc_remainder(4) == 2
    model = quality.fit_quality(documents, labels.where(~held_out))
    return quality.score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = labelled.doc_remainder(5) == 0
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_search.search_top(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for hosts and else by its host's reputation."""
    return urls.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), PAGE_RULES) \
        .select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))
