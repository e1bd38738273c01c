"""History, vacancies, demand, fields, turnover and pay on small hand-built tables.

Every posting, page and ad below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter, defaultdict

import pytest

from postlake import jobs
from postlake.operators import history, vacancies
from postlake.operators.clean import clean_postings
from postlake.schemas import POSTINGS_SCHEMA

from test_loads import ROWS_SCHEMA, RUNS_SCHEMA
from test_pages import TERMS_SCHEMA

DAY = dt.date(2026, 1, 1)


def postings(spark, rows):
    """Rows of (ad_id, title, company, location, posting day or None[, load day])."""
    filled = []
    for ad_id, title, company, place, day, *loaded in rows:
        posted = None if day is None else DAY + dt.timedelta(day)
        created = dt.datetime(2026, 1, 1, 9) + dt.timedelta(loaded[0] if loaded else 0)
        filled.append((ad_id, "board_it", title, company, place, "u", posted, created))
    return spark.createDataFrame(filled, POSTINGS_SCHEMA)


def test_history_follows_every_version(spark):
    runs = [(n, f"f{n}", dt.datetime(2026, 1, n, 6), "board_it", "committed") for n in (1, 2, 3, 20)]
    runs += [(4, "f4", dt.datetime(2026, 1, 4, 6), "board_it", "aborted")]
    rows = [
        # Load 1 renames the only posting of Old; load 3 blanks its company; load 20 brings it back.
        (1, 1, 6, "1", "t", "New", "Roma", "2025-12-30T00:00:00Z", "u"),
        (3, 1, 6, "1", "t", " ", "Roma", "", "u"),
        (3, 2, 6, "2", "t", "Other", "Roma", "2026-01-13T00:00:00Z", "u"),
        (4, 1, 6, "9", "t", "Aborted", "Roma", "2026-01-03T00:00:00Z", "u"),
        (20, 1, 6, "1", "t", "Old", "Roma", "2026-01-20T00:00:00Z", "u"),
        (20, 2, 6, "3", "t", "Old ", "Roma", "2025-12-21T00:00:00Z", "u"),
    ]
    stored = postings(spark, [(1, "t", "Old", "Roma", 0), (5, "t", "New", "Roma", None)])
    found = history.report_history(stored, spark.createDataFrame(rows, ROWS_SCHEMA), spark.createDataFrame(runs, RUNS_SCHEMA))
    got = {r["load_id"]: tuple(r)[2:] for r in found.collect()}
    assert got == {1: (2, 1, 1, 1), 2: (2, 1, 1, 1), 3: (3, 2, 1, 1), 20: (4, 3, 2, 1)}


def test_history_ends_at_the_summary_of_the_final_table(spark, tables_dir):
    from postlake.operators import report

    folder = tables_dir("sf0.01")
    rows = jobs.report_history(spark, folder).orderBy("as_of", "load_id").collect()
    final = clean_postings(jobs.replay_committed_loads(spark, folder))
    kpis = report.summary_kpis(final, rows[-1]["as_of"]).first()
    assert all(rows[-1][c] == kpis[c] for c in ("total_jobs", "companies_distinct", "jobs_last_30_days", "jobs_last_7_days"))
    inserted = {r["load_id"]: r["inserted"] for r in jobs.load_change_counts(spark, folder).collect()}
    assert all(b["total_jobs"] - a["total_jobs"] == inserted[b["load_id"]] for a, b in zip(rows[:-1], rows[1:], strict=True))


def test_reposts_chain_over_short_gaps_and_break_at_long_ones(spark):
    rows = [(i, "Data  Analyst" if i % 2 else "DATA ANALYST", "Straße", "Roma, Lazio", 30 * i) for i in range(1, 8)]
    rows += [(20, "data analyst", "STRASSE", "Roma", 30 * 7 + 31), (21, "data analyst", "strasse", "ROMA", 30 * 7 + 31)]
    rows += [(30, "data analyst", "Strasse", "Milano", 5), (31, "", "Strasse", "Roma", 5), (32, "", "Strasse", "Roma", 5)]
    rows += [(40, "x", "", "Roma", 1), (41, "x", "", "Roma", 1), (50, "y", "A", "Bari", None, 9), (49, "y", "A", "Bari", 1, 20)]
    found = vacancies.reposted_vacancies(clean_postings(postings(spark, rows))).collect()
    got = {r["ad_id"]: (r["vacancy_id"], r["ads"], (r["first_date"] - DAY).days) for r in found}
    expected = {i: (1, 7, 30) for i in range(1, 8)} | {20: (20, 2, 241), 21: (20, 2, 241)} | {49: (49, 2, 1), 50: (49, 2, 1)}
    assert got == expected and len(found) == len(got)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_reposts_match_groups_built_in_memory(spark, tables_dir, table_set):
    def norm(text):
        return re.sub(r"\s+", " ", text.casefold())

    groups = defaultdict(list)
    for r in jobs.clean_postings(spark, tables_dir(table_set)).collect():
        if r["company"] and r["title"]:
            day = r["posted_at"] or r["created_at"].date()
            groups[norm(r["company"]), norm(r["title"]), norm(r["city"])].append((day, r["ad_id"]))
    expected = set()
    for ads in groups.values():
        ads.sort()
        start = 0
        for i in range(1, len(ads) + 1):
            if i == len(ads) or (ads[i][0] - ads[i - 1][0]).days > 30:
                if i - start > 1:
                    part = ads[start:i]
                    expected |= {(ad, min(a for _, a in part), len(part), part[0][0]) for _, ad in part}
                start = i
    assert {tuple(r) for r in jobs.reposted_vacancies(spark, tables_dir(table_set)).collect()} == expected


def test_demand_matches_a_comparison_of_every_title_with_every_profile(spark):
    rng = random.Random(4)
    parts = ["Power", "BI", "data", "Analyst", "2", "C#", "perché", "-", "Powerful", "ÉCOLE"]
    titles = [rng.choice([" ", "-", "/"]).join(rng.sample(parts, rng.randint(1, 5))) for _ in range(300)] + ["BI bi power"] * 50
    rows = [(i, t, "c", "Roma", None if i % 9 == 0 else i % 90) for i, t in enumerate(titles)]
    queries = ["power bi", "data analyst", "BI", "école 2", "!!", "", "bi power bi", "power bi", "missing word"]
    terms = spark.createDataFrame([(n, q, "it", 50, 3, n % 2 == 0) for n, q in enumerate(queries)], TERMS_SCHEMA)
    cleaned = clean_postings(postings(spark, rows))

    def words(text):
        return {w.lower() for w in re.findall(r"[^\W_]+", text)}

    months = defaultdict(list)
    for r in cleaned.filter("month IS NOT NULL").collect():
        months[r["month"]].append(words(r["title"]))
    expected = set()
    for n, query in enumerate(queries):
        for month, all_ in months.items():
            count = sum(bool(words(query)) and words(query) <= title for title in all_)
            if count:
                expected.add((n, query, month, count, count / len(all_)))
    assert {tuple(r) for r in vacancies.profile_demand(cleaned, terms).collect()} == expected


def test_turnover_adds_up_from_run_to_run(spark, tables_dir):
    for table_set in ("sf0.01", "sf0.1"):
        rows = jobs.listing_turnover(spark, tables_dir(table_set)).orderBy("started_at", "run_id").collect()
        assert rows[0]["opened"] == rows[0]["listed"] and rows[0]["returned"] == rows[0]["closed"] == 0
        for a, b in zip(rows[:-1], rows[1:], strict=True):
            assert b["listed"] == a["listed"] - b["closed"] + b["opened"] + b["returned"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_term_ranks_match_a_greedy_choice_in_memory(spark, tables_dir, table_set):
    folder = tables_dir(table_set)
    found = defaultdict(set)
    for r in jobs.explode_hits(spark, folder).select("term_id", "id").collect():
        text = (r["id"] or "").strip("".join(map(chr, range(33))))
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63:
            found[r["term_id"]].add(int(text))
    fetches = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/search_pages.parquet").select("term_id", "fetch_id").collect():
        fetches[r["term_id"]].add(r["fetch_id"])
    known = {r["term_id"] for r in spark.read.parquet(f"{folder}/search_terms.parquet").select("term_id").collect()}
    open_, seen, expected, total = known & set(fetches), set(), [], len(set().union(*found.values()))
    while open_:
        term = min(open_, key=lambda t: (-len(found[t] - seen), t))
        new = len(found[term] - seen)
        seen |= found[term]
        open_.remove(term)
        expected.append((term, len(expected) + 1, new, len(seen) / total, len(fetches[term])))
    assert [tuple(r) for r in jobs.shorten_term_list(spark, folder).orderBy("rank").collect()] == expected


def test_new_views_of_empty_tables_are_empty(spark):
    none = postings(spark, [])
    terms = spark.createDataFrame([], TERMS_SCHEMA)
    assert vacancies.reposted_vacancies(clean_postings(none)).count() == 0
    assert vacancies.profile_demand(clean_postings(none), terms).count() == 0
    empty = history.report_history(none, spark.createDataFrame([], ROWS_SCHEMA), spark.createDataFrame([], RUNS_SCHEMA))
    assert Counter(empty.collect()) == Counter()
