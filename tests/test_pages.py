"""Page walks and hits on small hand-built fetch logs.

Every page, body and ad below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from postlake.operators import hits, pages
from postlake.plans import refresh

T0 = dt.datetime(2026, 1, 1, 5, 0, tzinfo=dt.timezone.utc)

TERMS = [(0, "alpha", "it", 50, 3, True), (1, "beta", "it", 50, 300, True), (2, "gamma", "it", 50, 300, False)]
TERMS_SCHEMA = "term_id int, query string, country string, results_per_page int, max_pages int, active boolean"
PAGES_SCHEMA = (
    "fetch_id bigint, run_id bigint, term_id int, query string, country string, page int, "
    "fetched_at timestamp, received_at timestamp, status int, body string"
)


def body(*ids, results_key=True):
    if not results_key:
        return json.dumps({"count": 0})
    ads = []
    for i in ids:
        ads.append(
            {
                "id": i,
                "title": f"title {i}",
                "company": {"display_name": f"co {i}"},
                "location": {"display_name": "Roma, Lazio", "area": ["Italia"]},
                "created": "2026-01-01T10:00:00Z",
                "redirect_url": f"https://jobs.example.net/{i}",
                "description": "long text " * 20,
            }
        )
    return json.dumps({"results": ads})


class Log:
    def __init__(self):
        self.rows = []
        self.next_id = 1

    def add(self, run, term, page, body_text, status=200, minutes=0, copies=1):
        fid = self.next_id
        self.next_id += 1
        t = T0 + dt.timedelta(minutes=minutes)
        for _ in range(copies):
            self.rows.append((fid, run, term, "q", "it", page, t, t, status, body_text))
        return fid

    def frames(self, spark):
        return spark.createDataFrame(self.rows, PAGES_SCHEMA), spark.createDataFrame(TERMS, TERMS_SCHEMA)


def complete_run_log():
    log = Log()
    # Run 10: term 0 ends at its cap (page 3); term 1 ends at an empty page 2.
    log.add(10, 0, 1, body("1", "2"), copies=2)
    log.add(10, 0, 2, body("3", 2))
    log.add(10, 0, 3, body("4"), minutes=1)
    log.add(10, 0, 4, body("99"), minutes=2)  # past the cap: ignored
    log.add(10, 1, 1, body("2", " 5", None, None), minutes=3)
    log.add(10, 1, 2, json.dumps({"results": []}), minutes=4)
    log.add(10, 1, 3, body("98"), minutes=5)  # stray page after the end
    # Run 20: term 0 stops at a missing page 2; term 1 was never fetched.
    log.add(20, 0, 1, body("7"), minutes=60)
    log.add(20, 0, 3, body("8"), minutes=61)
    # Run 30: term 0 fine, term 1 fails on truncated JSON.
    log.add(30, 0, 1, json.dumps({"results": None}), minutes=120)
    log.add(30, 1, 1, '{"results": [{"id": "9"', minutes=121)
    # Run 40: term 0 ends on a missing results key, term 1 on a 503.
    log.add(40, 0, 1, body(results_key=False), minutes=180)
    log.add(40, 1, 1, None, status=503, minutes=181)
    return log


def test_run_outcomes(spark):
    sp, st = complete_run_log().frames(spark)
    got = {r["run_id"]: r["outcome"] for r in pages.run_outcomes(sp, st).collect()}
    assert got == {10: "complete", 20: "stopped", 30: "failed", 40: "failed"}


def test_ingest_keeps_first_hit_per_id_text_of_complete_runs(spark):
    sp, st = complete_run_log().frames(spark)
    rows = sorted(
        (r["run_id"], r["term_id"], r["page"], r["pos"], r["id"]) for r in hits.ingest_search_pages(sp, st).collect()
    )
    # The JSON number 2 on page 2 is the id text '2', already met on page 1;
    # the two NULL ids of term 1 are one id.
    assert rows == [
        (10, 0, 1, 0, "1"),
        (10, 0, 1, 1, "2"),
        (10, 0, 2, 0, "3"),
        (10, 0, 3, 0, "4"),
        (10, 1, 1, 1, " 5"),
        (10, 1, 1, 2, None),
    ]


def test_walk_reports(spark):
    sp, st = complete_run_log().frames(spark)
    cap = [tuple(r) for r in pages.page_cap_reached(sp, st).collect()]
    assert cap == [(10, 0, 3, 5)]
    resume = sorted(tuple(r)[:4] for r in pages.resume_stopped_runs(sp, st).collect())
    assert resume == [(20, 0, 2, 1), (20, 1, 1, 0)]
    last = {(r["run_id"], r["term_id"]): r["last_fetched_at"] for r in pages.resume_stopped_runs(sp, st).collect()}
    assert last[(20, 1)] is None and last[(20, 0)] is not None
    tally = {(r["run_id"], r["term_id"]): (r["hits"], r["unique_hits"]) for r in hits.term_yield(sp, st).collect()}
    assert tally == {(10, 0): (5, 4), (10, 1): (4, 2)}
    pairs = [tuple(r) for r in hits.term_overlap(sp, st).collect()]
    assert pairs == [(0, 1, 1)]


def test_page_counts_and_failures(spark):
    sp, st = complete_run_log().frames(spark)
    counts = {r["fetch_id"]: (r["parsed"], r["n_results"]) for r in pages.page_result_counts(sp).collect()}
    assert len(counts) == 13
    assert counts[1] == (True, 2)
    failed = sorted((r["run_id"], r["reason"], r["body_chars"]) for r in pages.failed_fetches(sp).collect())
    assert failed == [(30, "bad_json", len('{"results": [{"id": "9"')), (40, "http_status", None)]


def test_page_cutoff_ignores_gaps_and_status(spark):
    sp, st = complete_run_log().frames(spark)
    kept = sorted((r["run_id"], r["term_id"], r["page"]) for r in pages.page_cutoff(sp, st).collect())
    assert kept == [(10, 0, 1), (10, 0, 2), (10, 0, 3), (10, 1, 1), (20, 0, 1), (20, 0, 3), (30, 1, 1), (40, 1, 1)]
    dedup = hits.dedup_first_hits(sp, st)
    per_run = {r["run_id"]: r["count"] for r in dedup.groupBy("run_id").count().collect()}
    assert per_run == {10: 6, 20: 2}


def test_refresh_loads_complete_runs_only(spark):
    sp, st = complete_run_log().frames(spark)
    empty = spark.createDataFrame(
        [], "ad_id bigint, source string, title string, company string, location string, url string, posted_at date, created_at timestamp_ntz"
    )
    table = refresh.refresh_from_pages(empty, sp, st)
    got = sorted(r["ad_id"] for r in table.collect())
    # ' 5' trims to 5; the NULL id has no value and is rejected as missing.
    assert got == [1, 2, 3, 4, 5]
    created = {r["created_at"] for r in table.collect()}
    assert created == {dt.datetime(2026, 1, 1, 5, 5)}


def test_failed_fetches_are_quarantined_with_their_bodies(spark, scratch):
    sp, _ = complete_run_log().frames(spark)
    pages.quarantine_failed_fetches(sp, f"{scratch}/quarantined-fetches")
    table = spark.read.parquet(f"{scratch}/quarantined-fetches")
    got = sorted((r["run_id"], r["reason"], r["body"]) for r in table.collect())
    assert got == [(30, "bad_json", '{"results": [{"id": "9"'), (40, "http_status", None)]


def test_title_salary_coverage_counts_kept_hits_once_per_fetch(spark):
    def ad(i, title, **extra):
        return {"id": i, "title": title, "company": {"display_name": "co"}, "location": {"display_name": "Roma"}, **extra}

    log = Log()
    page1 = json.dumps(
        {
            "results": [
                ad("1", "analyst", salary_min=30000.0),
                ad("2", "analyst", salary_min=None),
                ad("3", "analyst"),
                ad("4", None, salary_min=25000),
                ad("5", "scientist", salary_min="n/a"),
            ]
        }
    )
    log.add(1, 0, 1, page1, copies=3)
    log.add(1, 0, 2, json.dumps({"results": [ad("6", "analyst", salary_min=41000.5)]}))
    log.add(1, 0, 3, json.dumps({"results": []}))
    # Past the empty page: not kept.
    log.add(1, 0, 4, json.dumps({"results": [ad("7", "analyst", salary_min=50000)]}))
    # A failed fetch: not usable.
    log.add(1, 1, 1, json.dumps({"results": [ad("8", "analyst", salary_min=50000)]}), status=500)
    search_pages, terms = log.frames(spark)
    rows = pages.title_salary_coverage(search_pages, terms).collect()
    got = {r["title"]: (r["hits"], r["with_salary"], r["salary_share"]) for r in rows}
    assert got == {"analyst": (4, 2, 0.5), None: (1, 1, 1.0), "scientist": (1, 1, 1.0)}


def test_bodies_are_judged_as_json_and_odd_fields_cost_only_themselves(spark):
    """Invented bodies, some of them broken on purpose."""
    cases = {
        '{"results":[{"id":1,"company":"x","title":"t"}]}': [("1", "t", None)],
        '{"results":[{"id":"2","company":{"display_name":"c"}}, 5]}': [("2", None, "c"), (None, None, None)],
        '{"results":[]}': [],
        '{"other":1}': None,
        '{"results":[]} trailing': "bad",
        "{'results':[]}": "bad",
        '{"results":[': "bad",
        "[]": "bad",
        "<html></html>": "bad",
        "": "bad",
        # A body that was encoded twice is a JSON string, and so is one that only starts like an object.
        '"{}"': "bad",
        '"{oops"': "bad",
        '{"results":[]}]': "bad",
        '{"results":[]},{}': "bad",
        ' \n{"results":[]}\t': [],
        '{"results":[{"id":"3","company":[1],"title":"t"},{"id":4}]}': [("3", "t", None), ("4", None, None)],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "n int, body string").withColumn("j", pages.parse_body(F.col("body")))
    for row in rows.collect():
        expected = cases[row["body"]]
        if expected == "bad":
            assert row["j"] is None, row["body"]
        elif expected is None:
            assert row["j"]["results"] is None
        else:
            got = [
                (r and r["id"], r and r["title"], r and r["company"] and r["company"]["display_name"])
                for r in row["j"]["results"]
            ]
            assert got == expected, row["body"]


def test_a_long_term_list_resumes_as_a_short_one_does(spark, monkeypatch):
    log = Log()
    log.add(1, 0, 1, body("1"))
    log.add(1, 1, 1, body("2"))
    search_pages, terms = log.frames(spark)
    short = sorted(pages.resume_stopped_runs(search_pages, terms).collect())
    assert [(r["term_id"], r["next_page"]) for r in short] == [(0, 2), (1, 2)]
    monkeypatch.setattr(pages, "MAX_TERMS_INLINE", 1)
    assert sorted(pages.resume_stopped_runs(search_pages, terms).collect()) == short
    more = spark.range(10, 10_011).selectExpr("int(id) term_id", "'q' query", "'it' country", "50", "300 max_pages", "true active")
    monkeypatch.undo()
    got = pages.resume_stopped_runs(search_pages, terms.union(more))
    assert got.count() == 2 + 10_001 and got.filter("next_page = 1").count() == 10_001
