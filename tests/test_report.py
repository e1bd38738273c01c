"""Report aggregates: boundaries, ties, empty input, laws, and brute-force checks."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import approx, report
from postlake.operators.clean import clean_postings
from postlake.plans.report import publish_market_report
from postlake.schemas import POSTINGS_SCHEMA

NBSP = "\u00a0"


def postings_df(spark, rows):
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def posting(ad_id, title="T", company="C", location="Milano", posted_at=None, created_at=dt.datetime(2026, 1, 1)):
    return (ad_id, "board_it", title, company, location, "u", posted_at, created_at)


def test_recent_counts_compare_midnight_dates_with_as_of(spark):
    as_of = dt.datetime(2026, 3, 31, 12, 0)
    rows = [
        posting(1, posted_at=dt.date(2026, 3, 1)),  # exactly 30 days back: before noon cutoff
        posting(2, posted_at=dt.date(2026, 3, 2)),
        posting(3, posted_at=dt.date(2026, 3, 24)),  # exactly 7 days back: outside
        posting(4, posted_at=dt.date(2026, 3, 25)),
        posting(5, posted_at=dt.date(2026, 4, 30)),  # future dates count
        posting(6, posted_at=None, created_at=dt.datetime(2026, 3, 31)),  # no date never counts
    ]
    row = report.summary_kpis(clean_postings(postings_df(spark, rows)), as_of).first()
    assert (row["total_jobs"], row["jobs_last_30_days"], row["jobs_last_7_days"]) == (6, 4, 2)
    assert row["generated_at"] == "2026-03-31 12:00:00"


def test_recent_counts_at_midnight_include_the_boundary_day(spark):
    as_of = dt.datetime(2026, 3, 31, 0, 0)
    rows = [posting(1, posted_at=dt.date(2026, 3, 1)), posting(2, posted_at=dt.date(2026, 3, 24))]
    row = report.summary_kpis(clean_postings(postings_df(spark, rows)), as_of).first()
    # 1 March is exactly 30 days back and 24 March exactly 7: both boundaries count at midnight.
    assert (row["jobs_last_30_days"], row["jobs_last_7_days"]) == (2, 1)


def test_daily_trend_falls_back_to_load_time(spark):
    as_of = dt.datetime(2026, 6, 30, 6, 0)
    rows = [
        posting(1, posted_at=dt.date(2026, 4, 1), created_at=dt.datetime(2026, 4, 5)),  # 90 days back at 06:00: out
        posting(2, posted_at=dt.date(2026, 4, 2)),
        posting(3, posted_at=None, created_at=dt.datetime(2026, 4, 1, 6, 0)),  # exactly at the cutoff: in
        posting(4, posted_at=None, created_at=dt.datetime(2026, 4, 1, 5, 59)),
        posting(5, posted_at=dt.date(2026, 7, 15)),
    ]
    got = {r["day"]: r["count"] for r in report.daily_trend(clean_postings(postings_df(spark, rows)), as_of).collect()}
    assert got == {dt.date(2026, 4, 2): 1, dt.date(2026, 4, 1): 1, dt.date(2026, 7, 15): 1}


def test_rankings_break_ties_by_key_in_code_point_order(spark):
    rows = [posting(i, title=t) for i, t in enumerate(["b", "a", "B", "é", "a", "b", f"{NBSP}", ""])]
    got = [(r["rank"], r["title"], r["count"]) for r in report.top_titles(clean_postings(postings_df(spark, rows)), 4).collect()]
    assert got == [(1, "", 2), (2, "a", 2), (3, "b", 2), (4, "B", 1)]


def test_summary_maps_hold_the_top_ten_in_rank_order(spark):
    rows = [posting(i, location=loc) for i, loc in enumerate(["Italia"] * 3 + ["Roma, Lazio"] * 2 + ["Fiumicino, Provincia di Roma"])]
    cleaned = clean_postings(postings_df(spark, rows))
    summary = report.summary_kpis(cleaned, dt.datetime(2026, 1, 1))
    # The map keeps rank order, as its JSON text shows.
    assert summary.select(F.to_json("top_cities")).first()[0] == '{"Italia":3,"Roma":2,"Fiumicino":1}'
    assert [r["city"] for r in report.top_cities(cleaned).collect()] == ["Roma"]


def test_empty_table_gives_zero_kpis_and_empty_maps(spark, scratch):
    empty = postings_df(spark, [])
    row = report.summary_kpis(clean_postings(empty), dt.datetime(2026, 1, 1)).first()
    assert (row["total_jobs"], row["companies_distinct"], row["jobs_last_30_days"], row["jobs_last_7_days"]) == (0, 0, 0, 0)
    assert row["top_cities"] == {} and row["top_titles"] == {}
    region = report.region_summary_kpis(clean_postings(empty), dt.datetime(2026, 1, 1)).first()
    assert tuple(region) == (0, 0, 0, 0)
    counts = {r["dataset"]: r["rows"] for r in publish_market_report(spark, empty, f"{scratch}/empty-report", "2026-01-01 00:00:00").collect()}
    assert counts.pop("summary") == 1
    assert set(counts.values()) == {0}
    assert approx.approx_distinct_companies(clean_postings(empty)).first()[0] == 0.0
    assert approx.approx_posting_lag_quantiles(empty).count() == 0


def test_market_report_exports(spark, tables_dir, scratch):
    postings = spark.read.parquet(f"{tables_dir('sf0.001')}/postings.parquet")
    out = f"{scratch}/report-sf0.001"
    as_of = jobs.default_as_of(postings)
    counts = {r["dataset"]: r["rows"] for r in publish_market_report(spark, postings, out, as_of).collect()}
    assert counts["cleaned"] == postings.count()
    cleaned_csv = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{out}/cleaned_csv")
    assert cleaned_csv.count() == counts["cleaned"]
    assert len(cleaned_csv.columns) == 14
    undated = postings.filter(F.col("posted_at").isNull()).count()
    assert cleaned_csv.filter(F.col("month") == "NaT").count() == undated
    summary = spark.read.option("header", True).option("escape", '"').csv(f"{out}/summary_csv").first()
    assert summary["top_cities"].startswith("{") and int(summary["total_jobs"]) == counts["cleaned"]
    assert spark.read.parquet(f"{out}/top_cities").count() == counts["top_cities"]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_report_laws(spark, tables_dir, table_set):
    base = tables_dir(table_set)
    cleaned = clean_postings(spark.read.parquet(f"{base}/postings.parquet"))
    total = cleaned.count()
    months = {r["month"]: r["count"] for r in report.jobs_by_month(cleaned).collect()}
    undated = cleaned.filter(F.col("month").isNull()).count()
    assert sum(months.values()) + undated == total
    assert sum(r["count"] for r in report.geo_level_counts(cleaned).collect()) == total
    by_geo = defaultdict(int)
    for r in report.monthly_by_geo_level(cleaned).collect():
        by_geo[r["month"]] += r["count"]
    assert dict(by_geo) == months
    as_of = jobs.default_as_of(spark.read.parquet(f"{base}/postings.parquet"))
    summary = report.summary_kpis(cleaned, as_of).first()
    assert summary["top_cities"] == {r["city"]: r["count"] for r in report.summary_top_cities(cleaned).collect()}
    top10 = [(r["title"], r["count"]) for r in report.summary_top_titles(cleaned).orderBy("rank").collect()]
    assert summary["top_titles"] == dict(top10)
    assert [(r["title"], r["count"]) for r in report.top_titles(cleaned).orderBy("rank").collect()][:10] == top10
    new = report.monthly_new_companies(cleaned)
    distinct = cleaned.filter(F.col("month").isNotNull() & (F.col("company") != "")).select("company").distinct().count()
    assert new.agg(F.sum("new_companies")).first()[0] == distinct


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_text_variant_groups_match_python_case_folding(spark, tables_dir, table_set):
    base = tables_dir(table_set)
    got = {
        (r["field"], r["norm"]): (r["variants"], r["rows"], r["top_value"])
        for r in jobs.text_variant_groups(spark, base).collect()
    }
    table = pq.read_table(f"{base}/postings.parquet", columns=["title", "company"]).to_pylist()
    # Python's \s is the same set as the report's white space: U+0009..U+000D,
    # U+001C..U+0020, U+0085 and the Unicode space separators.
    strip = re.compile(r"^\s+|\s+$")
    inner = re.compile(r"\s+")
    want = {}
    for field in ("company", "title"):
        counts = Counter()
        for row in table:
            value = strip.sub("", row[field] or "")
            if field == "company" and value == "":
                continue
            counts[value] += 1
        groups = defaultdict(dict)
        for value, n in counts.items():
            groups[inner.sub(" ", value.casefold())][value] = n
        for norm, values in groups.items():
            if len(values) >= 2:
                top = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[0][0]
                want[(field, norm)] = (len(values), sum(values.values()), top)
    assert got == want


def test_approximations_stay_within_their_bounds(spark, tables_dir):
    base = tables_dir("sf0.1")
    cleaned = clean_postings(spark.read.parquet(f"{base}/postings.parquet"))
    exact = cleaned.filter(F.col("company") != "").select("company").distinct().count()
    est = jobs.approx_distinct_companies(spark, base).first()["companies_estimate"]
    assert abs(est - exact) <= 0.02 * exact

    n = cleaned.count()
    exact_titles = {r["title"]: r["count"] for r in cleaned.groupBy("title").count().collect()}
    got = {r["title"]: r["est_count"] for r in jobs.approx_top_titles(spark, base).collect()}
    for title, c in exact_titles.items():
        if c >= 0.01 * n:
            assert title in got
        if c < 0.009 * n:
            assert title not in got
    for title, e in got.items():
        assert abs(e - exact_titles[title]) <= 0.05 * exact_titles[title]

    lags = sorted(
        r[0]
        for r in spark.read.parquet(f"{base}/postings.parquet")
        .filter(F.col("posted_at").isNotNull())
        .select(F.datediff(F.to_date("created_at"), F.col("posted_at")))
        .collect()
    )
    quantiles = {r["q"]: r["lag_days"] for r in jobs.approx_posting_lag_quantiles(spark, base).collect()}
    assert set(quantiles) == {0.5, 0.9, 0.99}
    m = len(lags)
    for q, v in quantiles.items():
        target = -(-int(q * m * 1000) // 1000) if q * m != int(q * m) else int(q * m)
        ranks = [i + 1 for i, x in enumerate(lags) if x == v]
        assert any(abs(r - target) <= 0.01 * m for r in ranks)


def test_daily_distinct_ads_estimate_within_two_percent(spark, tables_dir):
    base = tables_dir("sf0.1")
    from postlake.operators.hits import sightings
    from postlake.functions.parse import utc_date

    pages = spark.read.parquet(f"{base}/search_pages.parquet")
    exact = {
        r["day"]: r["n"]
        for r in sightings(pages).groupBy(utc_date("fetched_at").alias("day")).agg(F.count_distinct("ad_id").alias("n")).collect()
    }
    est = {r["day"]: r["ads_estimate"] for r in jobs.approx_daily_distinct_ads(spark, base).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, tables_dir):
    base = tables_dir("sf0.01")
    postings = spark.read.parquet(f"{base}/postings.parquet")
    as_of = jobs.default_as_of(postings)
    baseline = sorted(map(tuple, report.daily_trend(clean_postings(postings), as_of).collect()))
    shuffled = sorted(map(tuple, report.daily_trend(clean_postings(postings.repartition(7)), as_of).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other_zone = sorted(map(tuple, report.daily_trend(clean_postings(postings), as_of).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert baseline == shuffled == other_zone


def test_company_city_share_matches_brute_force_on_city_level_rows(spark):
    rows = [
        posting(1, company="Acme", location="Milano, Lombardia"),
        posting(2, company="Acme", location="Milano"),
        posting(3, company="  Acme ", location="Roma, Lazio"),
        posting(4, company="Acme", location="Provincia di Roma, Lazio"),
        posting(5, company="Acme", location="Provincia, Provincia di Torino"),
        posting(6, company="Acme", location="Italia"),
        posting(7, company="", location="Milano"),
        posting(8, company="   ", location="Milano"),
        posting(9, company="acme", location="Torino"),
        posting(10, company="Beta", location=" Napoli "),
    ]
    cleaned = clean_postings(postings_df(spark, rows))
    shares = report.company_city_share(cleaned).collect()
    got = {(r["company"], r["city"]): (r["count"], r["company_total"], r["share"]) for r in shares}
    kept = [(r["company"], r["city"]) for r in cleaned.filter((F.col("geo_level") == "city") & (F.col("company") != "")).collect()]
    per_pair, per_company = Counter(kept), Counter(c for c, _ in kept)
    want = {(c, city): (n, per_company[c], n / per_company[c]) for (c, city), n in per_pair.items()}
    assert got == want
    assert got[("Acme", "Milano")] == (2, 4, 0.5)
    assert ("Acme", "Italia") not in got and ("", "Milano") not in got


def test_rankings_count_only_the_rows_they_are_about(spark):
    january, february = dt.date(2026, 1, 5), dt.date(2026, 2, 1)
    places = [("B", "Milano", january), ("A", "Milano", january), ("B", "Milano, Provincia di Milano", january)]
    places += [("", "Milano", february), ("C", "Roma, Provincia di Roma", None), ("C", "Lecco, provincia di Roma", None)]
    places += [("C", "Italia", None), ("b", "Milano", february), ("B", "Milano", None)]
    rows = [posting(i, "T" if i % 2 else "S", c, place, day) for i, (c, place, day) in enumerate(places)]
    cleaned = clean_postings(postings_df(spark, rows))

    def got(ranking):
        return sorted(tuple(r) for r in ranking.collect())

    assert got(report.top_provinces(cleaned, 2)) == [(1, "Provincia di Milano", 1), (2, "Provincia di Roma", 1)]
    assert got(report.top_companies(cleaned, 2)) == [(1, "B", 3), (2, "C", 3)]
    assert got(report.top_companies_per_city(cleaned, 2)) == [("Milano", 1, "B", 2), ("Milano", 2, "A", 1)]
    assert got(report.top_titles_per_month(cleaned, 1)) == [("2026-01", 1, "S", 2), ("2026-02", 1, "T", 2)]


def test_weeks_start_on_monday_and_lags_may_be_negative(spark):
    loaded = dt.datetime(2026, 1, 5, 23, 59)  # a Monday
    days = [dt.date(2026, 1, 4), dt.date(2025, 12, 29), dt.date(2026, 1, 6), None, dt.date(2026, 1, 4)]
    rows = postings_df(spark, [posting(i, posted_at=day, created_at=loaded) for i, day in enumerate(days)])
    weeks = {tuple(r) for r in report.weekly_trend(clean_postings(rows)).collect()}
    assert weeks == {(dt.date(2025, 12, 29), 3), (dt.date(2026, 1, 5), 2)}
    assert {tuple(r) for r in report.posting_lag_days(rows).collect()} == {(1, 2), (7, 1), (-1, 1)}


def test_trends_of_a_region_of_seven_days_and_of_the_top_cities(spark):
    as_of = dt.datetime(2026, 1, 20, 12)
    rows = [("Roma, Lazio", 1), ("Romagna", 1), ("Frosinone, LAZIO", 7), ("Milano", 8), ("Milano", 1), ("Milano", None)]
    rows = [
        posting(i, location=place, posted_at=day and dt.date(2026, 1, day), created_at=dt.datetime(2026, 1, 8, 9))
        for i, (place, day) in enumerate(rows)
    ]
    cleaned = clean_postings(postings_df(spark, rows))

    def got(trend):
        return {r[0].day: tuple(r)[1:] for r in trend.collect()}

    assert got(report.daily_trend_region(cleaned, as_of)) == {1: (1,), 7: (1,)}
    assert got(report.rolling_7day_trend(cleaned, as_of)) == {1: (3, 3), 7: (1, 4), 8: (2, 3)}
    assert [tuple(r) for r in report.top_city_monthly(cleaned, 1).collect()] == [("Milano", "2026-01", 2)]
