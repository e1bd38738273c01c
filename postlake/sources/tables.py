"""Readers for the stored tables.

Each table is one Parquet dataset under a base folder (``<base>/<name>.parquet``).
Readers return lazy DataFrames so projections and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.schemas import POSTINGS_COLUMNS

TABLE_NAMES = ("search_terms", "search_pages", "load_runs", "load_rows", "postings")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored postings, in the canonical column order."""
    return read_table(spark, base_dir, "postings").select(*POSTINGS_COLUMNS)


def read_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_pages")


def read_search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_terms")


def read_load_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_runs")


def read_load_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_rows")
