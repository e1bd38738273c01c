"""One run's refresh with its side effects, and a rebuild from landed pages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import pages as P
from postlake.plans import refresh
from postlake.plans.resume import resume_fetch_runs
from postlake.schemas import POSTINGS_COLUMNS
from postlake.sources.staging_csv import read_staging_csv
from postlake.sources.versions import VersionedTable

from test_pages import Log, body


def _inputs(spark, base):
    return (
        spark.read.parquet(f"{base}/postings.parquet").select(*POSTINGS_COLUMNS),
        spark.read.parquet(f"{base}/search_pages.parquet"),
        spark.read.parquet(f"{base}/search_terms.parquet"),
    )


def test_daily_refresh_writes_staging_quarantine_version_and_report(spark, tables_dir, scratch):
    base = tables_dir("sf0.01")
    postings, pages, terms = _inputs(spark, base)
    run_id, load_ts = jobs.latest_complete_run(pages, terms)
    out = f"{scratch}/daily-refresh"
    result = refresh.daily_refresh(spark, postings, pages, terms, run_id, load_ts, out, report_as_of=load_ts)
    lazy = refresh.refresh_one_run(postings, pages, terms, run_id, load_ts)
    assert sorted(result.collect()) == sorted(lazy.collect())
    header = spark.read.text(f"{out}/staging").first()[0]
    assert header == "id,title,company,location,created,redirect_url"
    staged = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/staging")
    ingested = jobs.ingest_search_pages(spark, base).filter(F.col("run_id") == run_id)
    assert staged.count() == ingested.count()
    assert VersionedTable(spark, f"{out}/postings").versions() == [1]
    assert spark.read.parquet(f"{out}/report/top_cities").count() > 0
    assert spark.read.parquet(f"{out}/quarantine").count() >= 0


def test_a_failing_report_leaves_the_load_committed(spark, tables_dir, scratch, monkeypatch):
    base = tables_dir("sf0.001")
    postings, pages, terms = _inputs(spark, base)
    run_id, load_ts = jobs.latest_complete_run(pages, terms)

    def broken(*args, **kwargs):
        raise RuntimeError("report storage unavailable")

    monkeypatch.setattr(refresh, "publish_market_report", broken)
    out = f"{scratch}/refresh-broken-report"
    result = refresh.daily_refresh(spark, postings, pages, terms, run_id, load_ts, out)
    assert VersionedTable(spark, f"{out}/postings").latest() == 1
    assert result.count() >= postings.count()


def test_an_incomplete_run_loads_nothing(spark, tables_dir, scratch):
    base = tables_dir("sf0.01")
    postings, pages, terms = _inputs(spark, base)
    outcomes = P.run_outcomes(pages, terms).filter(F.col("outcome") != P.RUN_COMPLETE).first()
    assert outcomes is not None
    out = f"{scratch}/refresh-incomplete"
    result = refresh.daily_refresh(spark, postings, pages, terms, outcomes["run_id"], "2026-01-01 00:00:00", out)
    assert sorted(result.collect()) == sorted(postings.collect())
    assert VersionedTable(spark, f"{out}/postings").latest() is None


def test_rebuild_equals_refreshing_run_by_run(spark, tables_dir):
    base = tables_dir("sf0.001")
    postings, pages, terms = _inputs(spark, base)
    table = postings
    for row in refresh.complete_runs(pages, terms).orderBy("seq").collect():
        table = refresh.refresh_one_run(table, pages, terms, row["run_id"], row["load_ts"])
    assert sorted(table.collect()) == sorted(refresh.refresh_from_pages(postings, pages, terms).collect())


def test_versioned_rebuild_commits_one_version_per_complete_run(spark, tables_dir, scratch):
    base = tables_dir("sf0.001")
    postings, pages, terms = _inputs(spark, base)
    table = refresh.refresh_versioned(spark, postings, pages, terms, f"{scratch}/rebuild-versioned")
    runs = refresh.complete_runs(pages, terms).count()
    assert table.versions() == list(range(1, runs + 2))
    assert sorted(table.read().collect()) == sorted(refresh.refresh_from_pages(postings, pages, terms).collect())


def test_run_load_summary_laws(spark, tables_dir):
    base = tables_dir("sf0.01")
    postings, pages, terms = _inputs(spark, base)
    summary = jobs.run_load_summary(spark, base).orderBy("seq").collect()
    assert [r["run_id"] for r in summary] == [r["run_id"] for r in refresh.complete_runs(pages, terms).orderBy("seq").collect()]
    staged = {r["run_id"]: r["count"] for r in jobs.ingest_search_pages(spark, base).groupBy("run_id").count().collect()}
    before = postings.count()
    for r in summary:
        assert r["staged"] == staged[r["run_id"]]
        assert r["accepted"] + r["missing_required"] + r["bad_id"] == r["staged"]
        assert r["invalid_dates"] <= r["accepted"]
        assert r["inserted"] + r["updated"] <= r["accepted"]
        assert r["updated"] <= before
        before += r["inserted"]
    assert before == refresh.refresh_from_pages(postings, pages, terms).count()


def test_a_resumed_run_asks_only_for_missing_pages_and_can_stop_again(spark, scratch):
    """A made-up run whose first term broke off after page 1 and whose second one was never fetched."""
    log = Log()
    log.add(1, 0, 1, body("1", "2"))
    log.add(1, 0, 3, body("ignored"))
    log.add(2, 0, 1, json.dumps({"results": []}))
    log.add(2, 1, 1, json.dumps({"results": []}))
    pages, terms = log.frames(spark)
    asked = []

    def board(*answers):
        def fetch(points):
            asked.append({(r["run_id"], r["term_id"]): r["next_page"] for r in points.collect()})
            fetched = Log()
            fetched.next_id = 100 * len(asked)
            for term, page, text in answers:
                fetched.add(1, term, page, text, minutes=60)
            return fetched.frames(spark)[0]

        return fetch

    # The board breaks off after one page: the run stays incomplete, but that page is kept.
    first = f"{scratch}/resume-1"
    assert resume_fetch_runs(spark, pages, terms, board((0, 2, body("2", "3"))), first).collect() == []
    pages = pages.filter("NOT (run_id = 1 AND page = 3)").union(spark.read.parquet(f"{first}/pages"))
    second = f"{scratch}/resume-2"
    end = json.dumps({"results": []})
    hits = resume_fetch_runs(spark, pages, terms, board((0, 3, end), (1, 1, body("3", "4")), (1, 2, end)), second)
    assert asked == [{(1, 0): 2, (1, 1): 1}, {(1, 0): 3, (1, 1): 1}]
    assert [(r["term_id"], r["page"], r["id"]) for r in hits.orderBy("term_id", "page", "pos").collect()] == [
        (0, 1, "1"), (0, 1, "2"), (0, 2, "3"), (1, 1, "4"),
    ]
    staged = read_staging_csv(spark, f"{second}/staging", "run_id").orderBy("row_no").collect()
    assert [(r["run_id"], r["id"]) for r in staged] == [(1, "1"), (1, "2"), (1, "3"), (1, "4")]
