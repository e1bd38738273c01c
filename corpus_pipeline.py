"""Clean and mix a text corpus: five stages, each a Spark job over what the one before kept.

``run(spark, folder)`` applies them to the ``documents`` table in a folder that
also holds ``labels`` and ``benchmark``. Every stage's result is written to the
shared checkpoint folder and read back as the next one's documents, so a lost
executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm import decontaminate, jaccard, mixing, passages, toxicity
from postlake.llm.graph import stored
from postlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity classifier rejects."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the least id.

    Documents without an id stay, as do those without words.
    """
    groups = jaccard.near_duplicate_components(docs)
    copies = groups.filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds too.

    The first document with a passage keeps it. Documents of which nothing is left go.
    """
    return passages.without_passages(docs, passages.repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that carry an item of the benchmark."""
    leaks = decontaminate.benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each source its share: the documents taken, with ``repeats``, how often each one is.

    Documents that share an id, or have none, are taken together if any of them is. A column
    ``repeats`` that the documents already have is replaced.
    """
    taken = mixing.mixed(docs).filter("taken > 0")
    repeats = taken.groupBy(F.col("doc_id").alias("__id")).agg(F.max(F.expr("taken div size")).alias("repeats"))
    return docs.drop("repeats").join(repeats, F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of the final mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
