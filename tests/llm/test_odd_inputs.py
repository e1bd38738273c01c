"""Corpus operators and pipeline stages on empty tables, clashing column names, and null or repeated ids.

All texts are made up for the test.
"""

from __future__ import annotations

import random

import corpus_pipeline
import numpy as np

from postlake.llm import quality

from test_corpus import prose, table

LABELS = "doc_id long, quality int, toxic int"
#: Names that the operators use for columns of their own.
CLASHES = {name: "x" for name in ("score", "repeats", "id", "size", "bucket", "start", "other", "component", "taken", "least")}


def corpus(spark, tmp_path, rows):
    folder = str(tmp_path)
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(50)], LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(prose(900, 40)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return table(spark, rows), folder


def test_stages_keep_foreign_columns_and_documents_without_id(spark, tmp_path):
    rows = [(i, " ".join(prose(i, 60 + i))) for i in range(40)] + [(None, " ".join(prose(99, 70))), (7, " ".join(prose(98, 80)))]
    docs, folder = corpus(spark, tmp_path, rows)
    docs = docs.selectExpr("*", *[f"'{v}' `{k}`" for k, v in CLASHES.items()])
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert set(out.columns) == set(docs.columns), name
        kept = out.select("doc_id", "text").collect()
        assert {(r["doc_id"], r["text"]) for r in kept} == set(rows) and len(kept) == len(rows), name


def test_stages_take_an_empty_table(spark, tmp_path):
    docs, folder = corpus(spark, tmp_path, [])
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
    assert quality.quality_scores(docs, spark.createDataFrame([], LABELS)).count() == 0


