"""Completing fetch runs that broke off: fetch what their terms miss, then stage their hits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.hits import ingest_search_pages
from postlake.operators.pages import resume_stopped_runs
from postlake.plans.refresh import staged_records
from postlake.sources.staging_csv import write_staging_csv


def pages_to_keep(search_pages: DataFrame, points: DataFrame) -> DataFrame:
    """The pages of the runs in ``points`` (run_id, term_id, next_page), without those from where a term resumes."""
    of_runs = search_pages.join(points.select("run_id").distinct(), "run_id", "left_semi")
    kept = of_runs.join(points.select("run_id", "term_id", "next_page"), ["run_id", "term_id"], "left")
    return kept.filter("next_page IS NULL OR page < next_page").select(search_pages.columns)


def resume_fetch_runs(
    spark: SparkSession,
    search_pages: DataFrame,
    search_terms: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    out_dir: str,
) -> DataFrame:
    """Resume all stopped runs; return the unique hits of those that are now complete.

    ``fetch`` gets one row per unfinished term (run_id, term_id, next_page) and returns the
    requested pages, from ``next_page`` on, in the layout of ``search_pages`` and each with a
    fetch id of its own. They are stored in ``<out_dir>/pages`` before anything else happens: if the
    board breaks off again, resuming with both tables together goes on from there. Each
    completed run gets its staging file in ``<out_dir>/staging/run_id=<id>/``.
    """
    points = resume_stopped_runs(search_pages, search_terms).select("run_id", "term_id", "next_page")
    points.write.parquet(f"{out_dir}/resumed")
    points = spark.read.parquet(f"{out_dir}/resumed")
    fetch(points).select(search_pages.columns).write.parquet(f"{out_dir}/pages")
    fetched = spark.read.schema(search_pages.schema).parquet(f"{out_dir}/pages")
    hits = ingest_search_pages(pages_to_keep(search_pages, points).union(fetched), search_terms)
    write_staging_csv(staged_records(hits), f"{out_dir}/staging", "run_id")
    return hits
