"""The corpus operators applied to the stored tables.

Every job takes a SparkSession and the folder that holds the tables
(``<name>.parquet``) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.llm import (
    decontaminate,
    jaccard,
    licenses,
    mixing,
    passages,
    quality,
    simhash,
    token_counts,
    topk,
    toxicity,
    urls,
)
from postlake.sources.tables import read_table


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its shingle count and its group of near copies."""
    return jaccard.near_duplicate_components(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents that carry a benchmark item, and where."""
    docs = read_table(spark, base_dir, "documents")
    return decontaminate.benchmark_matches(docs, read_table(spark, base_dir, "benchmark"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability to be toxic, from a model trained on four fifths of the labels."""
    return toxicity.scored_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one (by id), over all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return topk.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document."""
    docs = mixing.mixed(read_table(spark, base_dir, "documents"))
    return docs.select("doc_id", "size", "source_size", "target", "taken")


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence texts and notices that documents hold."""
    return licenses.license_matches(read_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL, allowed or blocked."""
    return urls.judged_urls(read_table(spark, base_dir, "pages"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of tokens; the environment's TOKENIZER_DIR holds the vocabulary."""
    return token_counts.token_counts(read_table(spark, base_dir, "documents"), token_counts.unigram_vocabulary())


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score."""
    return quality.quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def fingerprint_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near copies by that."""
    return simhash.fingerprint_components(read_table(spark, base_dir, "documents"))
