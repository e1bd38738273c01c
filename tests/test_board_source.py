"""The board data source, driven by an in-memory board made up for the test."""

from __future__ import annotations

import json

from postlake.operators import hits
from postlake.sources.board import fetch_run


def test_fetching_a_run_stops_at_empty_pages_caps_and_failures(spark):
    terms = spark.createDataFrame(
        [(0, "alpha", "it", 50, 300, True), (1, "beta", "it", 50, 2, True), (2, "gamma", "it", 50, 300, True), (3, "off", "it", 50, 300, False)],
        "term_id int, query string, country string, results_per_page int, max_pages int, active boolean",
    )
    # A made-up board: alpha has two pages then an empty one, beta never ends, gamma fails on page 2.
    board = {
        ("alpha", 1): (200, json.dumps({"results": [{"id": "1"}, {"id": 2}]})),
        ("alpha", 2): (200, json.dumps({"results": [{"id": "3"}]})),
        ("alpha", 3): (200, json.dumps({"results": []})),
        ("gamma", 1): (200, json.dumps({"results": [{"id": "1"}]})),
        ("gamma", 2): (503, None),
    }

    def fetch(query, country, page, per_page):
        if query == "beta":
            return 200, json.dumps({"results": [{"id": f"b{page}"}]})
        return board.get((query, page), (200, json.dumps({"results": None})))

    pages = fetch_run(spark, fetch, terms, run_id=7, pause_seconds=0.0)
    got = sorted((r["term_id"], r["page"], r["status"]) for r in pages.collect())
    assert got == [(0, 1, 200), (0, 2, 200), (0, 3, 200), (1, 1, 200), (1, 2, 200), (2, 1, 200), (2, 2, 503)]
    assert pages.select("fetch_id").distinct().count() == 7
    assert hits.ingest_search_pages(pages, terms).count() == 0  # gamma's failure fails the run


def test_a_complete_fetched_run_yields_its_unique_hits(spark):
    terms = spark.createDataFrame(
        [(0, "alpha", "it", 50, 300, True), (1, "beta", "it", 50, 2, True)],
        "term_id int, query string, country string, results_per_page int, max_pages int, active boolean",
    )

    def fetch(query, country, page, per_page):
        if query == "alpha":
            return 200, json.dumps({"results": [{"id": "1"}, {"id": "2"}] if page == 1 else []})
        return 200, json.dumps({"results": [{"id": "2"}, {"id": f"b{page}"}]})

    pages = fetch_run(spark, fetch, terms, run_id=8, pause_seconds=0.0)
    ids = sorted(r["id"] for r in hits.ingest_search_pages(pages, terms).collect())
    assert ids == ["1", "2", "b1", "b2"]


def test_landed_page_files_read_as_search_pages(spark, scratch):
    import os

    from postlake.sources.board import read_landed_pages

    root = f"{scratch}/landed-files"
    bodies = {(5, 0, 1): {"results": [{"id": "11"}]}, (5, 0, 2): {"results": []}}
    for (run, term, page), body in bodies.items():
        folder = f"{root}/run_id={run}/term_id={term}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/page={page}.json", "w") as f:
            json.dump(body, f)
    pages = read_landed_pages(spark, f"{root}/*/*/*.json")
    assert sorted((r["run_id"], r["term_id"], r["page"]) for r in pages.collect()) == [(5, 0, 1), (5, 0, 2)]
    terms = spark.createDataFrame([(0, "alpha", "it", 50, 300, True)], "term_id int, query string, country string, results_per_page int, max_pages int, active boolean")
    assert [r["id"] for r in hits.ingest_search_pages(pages, terms).collect()] == ["11"]
