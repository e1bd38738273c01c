"""Physical plans: rankings, pushdown, pruning, shuffles and the absence of Python UDFs."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import hits, pages, report
from postlake.operators.clean import clean_postings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Jobs whose returned DataFrame is read back from what they wrote, or that run a stream.
WRITING_JOBS = {
    "staging_csv_roundtrip",
    "market_report",
    "daily_refresh",
    "stream_hits_per_hour",
    "stream_new_ads",
    "stream_upsert_postings",
}
# Full Unicode case folding runs as an Arrow-batched function over distinct values.
PANDAS_JOBS = {"text_variant_groups"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def lazy_jobs():
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "base_dir"] and not name.startswith("_") and name not in WRITING_JOBS:
            yield name, fn


@pytest.mark.parametrize("name", [n for n, _ in lazy_jobs()])
def test_no_python_in_plans(spark, tables_dir, name):
    text = plan(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    if name in PANDAS_JOBS:
        assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
    else:
        assert not any(node in text for node in PYTHON_NODES)


def test_rankings_take_ordered_top_k(spark, tables_dir):
    cleaned = clean_postings(spark.read.parquet(f"{tables_dir('sf0.001')}/postings.parquet"))
    for df in (report.top_cities(cleaned), report.top_titles(cleaned), report.summary_top_cities(cleaned)):
        assert "TakeOrderedAndProject" in plan(df)


def formatted(df) -> str:
    mode = df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def scan_lines(df, prefix: str) -> list[str]:
    return [line for line in formatted(df).split("\n") if line.startswith(prefix)]


def test_report_scan_reads_only_needed_columns(spark, tables_dir):
    read = scan_lines(jobs.top_cities(spark, tables_dir("sf0.001")), "ReadSchema")
    assert read == ["ReadSchema: struct<location:string>"]


def test_trend_window_filter_reaches_the_scan(spark, tables_dir):
    base = tables_dir("sf0.001")
    postings = spark.read.parquet(f"{base}/postings.parquet")
    df = report.daily_trend(clean_postings(postings), jobs.default_as_of(postings))
    pushed = scan_lines(df, "PushedFilters")
    assert pushed and "posted_at" in pushed[0] and "created_at" in pushed[0]


def test_walk_collapses_copies_then_shuffles_pages_once_by_run(spark, tables_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        base = tables_dir("sf0.001")
        df = jobs.ingest_search_pages(spark, base)
        text = plan(df)
        # Copies of a fetch meet a partial aggregate before any shuffle; the distinct fetches
        # then move once by run, and every walk window and the first-hit pick reuse that layout.
        assert text.count("Exchange") == 2
        lines = text.splitlines()
        by_run = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(run_id#" in line and "REPARTITION" in line)
        below = "\n".join(lines[by_run + 1 :])
        assert "partial_first" in below
        assert below.index("partial_first") > below.index("Exchange")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_one_run_refresh_reads_only_that_run(spark, tables_dir):
    from postlake.plans import refresh

    base = tables_dir("sf0.001")
    pages = spark.read.parquet(f"{base}/search_pages.parquet")
    terms = spark.read.parquet(f"{base}/search_terms.parquet")
    postings = spark.read.parquet(f"{base}/postings.parquet")
    df = refresh.refresh_one_run(postings, pages, terms, 123, "2026-01-01 00:00:00")
    assert any("EqualTo(run_id,123)" in line for line in scan_lines(df, "PushedFilters"))


def test_first_hit_per_id_adds_no_shuffle_to_the_walk(spark, tables_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        base = tables_dir("sf0.001")
        pages = spark.read.parquet(f"{base}/search_pages.parquet")
        terms = spark.read.parquet(f"{base}/search_terms.parquet")
        walked = hits.walk_hits(pages, terms)
        assert plan(walked).count("Exchange") == plan(hits.first_hit_per_id(walked)).count("Exchange")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_upsert_broadcasts_small_batches(spark, tables_dir):
    from postlake.operators import staging, upsert

    base = tables_dir("sf0.001")
    postings = spark.read.parquet(f"{base}/postings.parquet")
    rows = spark.read.parquet(f"{base}/load_rows.parquet")
    runs = spark.read.parquet(f"{base}/load_runs.parquet")
    load_id = jobs.first_load_id(runs)
    batch = staging.collapse_batch_last(rows.filter(F.col("load_id") == load_id), runs.filter(F.col("load_id") == load_id))
    updated = upsert.upsert_postings(postings, batch)
    updated.collect()
    final = updated._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_reposts_are_joined_without_a_broadcast(spark, tables_dir):
    df = jobs.reposted_vacancies(spark, tables_dir("sf0.001"))
    df.collect()
    assert "SortMergeJoin" in plan(df) and "Broadcast" not in plan(df)


def test_per_group_top_k_limits_rows_before_the_shuffle(spark, tables_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleaned = clean_postings(spark.read.parquet(f"{tables_dir('sf0.001')}/postings.parquet"))
        text = plan(report.top_companies_per_city(cleaned))
        assert text.count("WindowGroupLimit") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_company_city_share_shuffles_counts_not_postings(spark, tables_dir):
    cleaned = clean_postings(spark.read.parquet(f"{tables_dir('sf0.001')}/postings.parquet"))
    text = plan(report.company_city_share(cleaned))
    # A partial aggregate runs before the first shuffle; the window's shuffle comes after the final one.
    assert "partial_count" in text
    assert text.count("Exchange") == 2
    assert "ReadSchema: struct<company:string,location:string>" in text


def test_title_salary_coverage_counts_before_the_title_shuffle(spark, tables_dir):
    base = tables_dir("sf0.001")
    pages_df = spark.read.parquet(f"{base}/search_pages.parquet")
    terms = spark.read.parquet(f"{base}/search_terms.parquet")
    text = plan(pages.title_salary_coverage(pages_df, terms))
    assert "partial_count" in text
    assert "hashpartitioning(title" in text
