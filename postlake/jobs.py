"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the stored tables from ``base_dir`` (``<name>.parquet``),
runs one operator over the whole of them and returns a lazy DataFrame.
Parameters that a report needs but the tables do not fix get defaults that
Spark derives from the data itself:

* ``as_of`` - the report time - is the latest ``created_at`` in postings,
  i.e. "as of the last load into the table";
* a single load is the first load in load order (load_ts, load_id), or
  the committed load in the middle of that order for ``postings_as_of_load``;
* a single fetch run is the latest complete run, loaded at its latest fetch
  time (naive UTC).

Jobs that write (staging files, table versions, report datasets, stream
sinks) write under a fresh folder in the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators import approx, board, clean, history, hits, pages, report, staging, upsert, vacancies
from postlake.plans import refresh
from postlake.plans.load import load_records
from postlake.plans.report import publish_market_report
from postlake.session import scratch_path
from postlake.sources import tables as T
from postlake.sources.load_journal import LoadJournal
from postlake.sources.staging_csv import staging_csv_roundtrip as csv_roundtrip
from postlake.streaming import loads as stream_loads
from postlake.streaming import pages as stream_pages


# --------------------------------------------------------------------------
# Defaults derived from the data
# --------------------------------------------------------------------------


def default_as_of(postings: DataFrame) -> dt.datetime:
    """The latest load time in the table (now, for an empty table)."""
    latest = postings.agg(F.max("created_at").alias("m")).first()["m"]
    return latest if latest is not None else dt.datetime.now().replace(microsecond=0)


def first_load_id(load_runs: DataFrame) -> int | None:
    """The first load in load order (load_ts, then load_id), whatever its status."""
    row = load_runs.orderBy("load_ts", "load_id").select("load_id").first()
    return None if row is None else int(row["load_id"])


def middle_committed_load_id(load_runs: DataFrame) -> int | None:
    """The committed load in the middle of load order (position ceil(n / 2))."""
    committed = upsert.committed_loads(load_runs)
    n = committed.count()
    if n == 0:
        return None
    row = committed.filter(F.col("seq") == (n + 1) // 2).select("load_id").first()
    return int(row["load_id"])


def _cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_postings(T.read_postings(spark, base_dir))


def _report_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dt.datetime]:
    postings = T.read_postings(spark, base_dir)
    return clean.clean_postings(postings), default_as_of(postings)


# --------------------------------------------------------------------------
# Search pages
# --------------------------------------------------------------------------


def page_result_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results on every distinct fetch, empty end pages included, and whether its body is a JSON object."""
    return pages.page_result_counts(T.read_search_pages(spark, base_dir))


def failed_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches a run cannot use (HTTP failure, no body, not a JSON object), with the first reason and body length."""
    return pages.failed_fetches(T.read_search_pages(spark, base_dir))


def page_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and term, the fetches before the first empty page and within the term's page cap."""
    return pages.page_cutoff(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def explode_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ad on the usable fetches that the page cut-off keeps, raw text, with run, term, page and position."""
    return pages.explode_hits(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def title_salary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw title, how many hits on the kept pages carried a salary_min: how well the board covers pay."""
    return pages.title_salary_coverage(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def dedup_first_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first hit per raw id text within each run, across its terms, before any trimming or validation."""
    return hits.dedup_first_hits(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def page_cap_reached(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term walks that ended at the page cap rather than at an empty page: possibly truncated terms."""
    return pages.page_cap_reached(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def resume_stopped_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For runs that stopped without failing, the page where each unfinished term must resume."""
    return pages.resume_stopped_runs(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def ingest_search_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complete run's unique hits in hit order: the staging file the loader reads."""
    return hits.ingest_search_pages(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def term_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete run and term, hits fetched and unique hits contributed after de-duplication across terms."""
    return hits.term_yield(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def term_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each pair of terms, how many (run, id) pairs both returned: how redundant the term list is."""
    return hits.term_overlap(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def ad_listing_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ad seen in search results, when it was first and last listed, in how many runs and hits."""
    return hits.ad_listing_span(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def failed_fetch_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The failed fetches with their raw bodies: the quarantine table for unusable pages."""
    return pages.failed_fetch_bodies(T.read_search_pages(spark, base_dir))


def late_landed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, pages landed more than an hour late and the longest delay, to size streaming watermarks."""
    return pages.late_landed_pages(T.read_search_pages(spark, base_dir))


def approx_daily_distinct_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC fetch day, an estimate (within 2%) of the distinct ads the search results showed."""
    return hits.approx_daily_distinct_ads(T.read_search_pages(spark, base_dir))


def ad_field_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field the board's ads carry, with the JSON types seen, how often and when: shows changed responses."""
    return board.ad_field_types(T.read_search_pages(spark, base_dir))


def listing_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete run, the ads that opened, returned and closed since the run before."""
    return board.listing_turnover(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def pay_by_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search term, the quartiles of the minimum salaries that its ads show."""
    return board.pay_by_term(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def vacancy_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search term, the share of vacancies still open after so many days, open ones weighed properly."""
    return board.vacancy_lifetime(T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir))


def place_drilldown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ads and companies in every region and town of the board's own place hierarchy."""
    return board.place_drilldown(T.read_search_pages(spark, base_dir))


def shorten_term_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search terms, ranked by the ads that each adds to those before it: the last ones can go."""
    search_pages, terms = T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir)
    return board.shorten_term_list(search_pages, terms, scratch_path(spark, "term-sets"))


# --------------------------------------------------------------------------
# Staged records and loads
# --------------------------------------------------------------------------


def validate_staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged record of every load with its parsed posting id or its rejection reason."""
    return staging.validate_staged_rows(T.read_load_rows(spark, base_dir))


def quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected staged records with their raw fields and reason: the quarantine table a load writes."""
    return staging.quarantine_rows(T.read_load_rows(spark, base_dir))


def posted_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each accepted record's posting date in its own offset, flagging unparsable non-empty dates."""
    return staging.posted_date_parse(T.read_load_rows(spark, base_dir))


def collapse_batch_last(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's accepted records reduced to one typed, stamped row per posting id, the last record winning."""
    return staging.collapse_batch_last(T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir))


def load_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load, the counters the loader prints: records read, accepted, invalid rows, invalid dates."""
    return staging.load_quality_counts(T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir))


def reject_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load, rejected records by reason."""
    return staging.reject_reason_counts(T.read_load_rows(spark, base_dir))


def id_alias_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting ids one load received under several id texts, where only the last record survives."""
    return staging.id_alias_groups(T.read_load_rows(spark, base_dir))


def staged_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load and staged field: nulls, blanks and longest value, for data-quality monitoring."""
    return staging.staged_field_profile(T.read_load_rows(spark, base_dir))


def repeated_load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged records a load read more than once, with their number of copies."""
    return staging.repeated_load_lines(T.read_load_rows(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five staged records of the first load, exactly as read."""
    load_runs = T.read_load_runs(spark, base_dir)
    return staging.preview_rows(T.read_load_rows(spark, base_dir), first_load_id(load_runs))


def restart_aborted_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each aborted load, the committed load that re-ran its file, or a flag that the file still needs one."""
    return staging.restart_aborted_loads(T.read_load_runs(spark, base_dir))


def _loaded(spark: SparkSession, base_dir: str, loads: DataFrame) -> DataFrame:
    """The stored postings with some loads committed to a new journal: records, quarantine, counters and batches."""
    journal = LoadJournal(spark, scratch_path(spark, "loads"))
    load_records(journal, T.read_load_rows(spark, base_dir), loads)
    return journal.table(T.read_postings(spark, base_dir))


def load_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table after applying the first load in load order: validate, keep the last row per id, upsert."""
    load_runs = T.read_load_runs(spark, base_dir)
    return _loaded(spark, base_dir, load_runs.filter(F.col("load_id") == F.lit(first_load_id(load_runs))))


def replay_committed_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table after every committed load, applied in load order."""
    return _loaded(spark, base_dir, T.read_load_runs(spark, base_dir).filter("status = 'committed'"))


def postings_as_of_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table as it stood right after the middle committed load, for audits and reruns."""
    load_runs = T.read_load_runs(spark, base_dir)
    return upsert.postings_as_of_load(
        T.read_postings(spark, base_dir),
        T.read_load_rows(spark, base_dir),
        load_runs,
        middle_committed_load_id(load_runs),
    )


def posting_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change feed of the upserts: postings each committed load inserted, and columns it changed."""
    return upsert.posting_change_log(
        T.read_postings(spark, base_dir), T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir)
    )


def postings_database_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each committed load's new version pushes to the dashboard database, in 500-row batches."""
    return upsert.database_sync_rows(
        T.read_postings(spark, base_dir), T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir)
    )


def load_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per committed load, postings inserted, updated and left untouched."""
    return upsert.load_change_counts(
        T.read_postings(spark, base_dir), T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir)
    )


def report_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's totals as they stood after each committed load: how the market developed."""
    return history.report_history(
        T.read_postings(spark, base_dir), T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir)
    )


def blank_overwrites(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per committed load, stored dates and companies it overwrites with a blank."""
    return upsert.blank_overwrites(
        T.read_postings(spark, base_dir), T.read_load_rows(spark, base_dir), T.read_load_runs(spark, base_dir)
    )


# --------------------------------------------------------------------------
# Report
# --------------------------------------------------------------------------


def clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored postings cleaned for reporting: stripped text, city and province, geographic level, month."""
    return _cleaned(spark, base_dir)


def geo_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per geographic level of their location: city, province or country."""
    return report.geo_level_counts(_cleaned(spark, base_dir))


def jobs_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting volume per calendar month over all history."""
    return report.jobs_by_month(_cleaned(spark, base_dir))


def monthly_by_geo_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting volume per month and geographic level."""
    return report.monthly_by_geo_level(_cleaned(spark, base_dir))


def top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 cities with most postings among city-level locations."""
    return report.top_cities(_cleaned(spark, base_dir))


def top_provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 provinces with most postings among province-level locations."""
    return report.top_provinces(_cleaned(spark, base_dir))


def top_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 companies with most postings, ignoring postings without a company."""
    return report.top_companies(_cleaned(spark, base_dir))


def top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 most frequent exact job titles."""
    return report.top_titles(_cleaned(spark, base_dir))


def summary_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent cities over all geographic levels, as the summary's city map holds them."""
    return report.summary_top_cities(_cleaned(spark, base_dir))


def summary_top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent titles, as the summary's title map holds them."""
    return report.summary_top_titles(_cleaned(spark, base_dir))


def top_companies_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every city-level city, its five companies with most postings."""
    return report.top_companies_per_city(_cleaned(spark, base_dir))


def company_city_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per company, the share of its city-level postings in each city, for spotting regional employers."""
    return report.company_city_share(_cleaned(spark, base_dir))


def top_titles_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every posting month, its three most frequent titles."""
    return report.top_titles_per_month(_cleaned(spark, base_dir))


def top_city_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly posting counts for each of the 15 top cities."""
    return report.top_city_monthly(_cleaned(spark, base_dir))


def text_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company names and titles counted apart though they differ only in letter case or inner spacing."""
    return report.text_variant_groups(_cleaned(spark, base_dir))


def reposted_vacancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings of vacancies that a company posted again under new ids, which every count repeats."""
    return vacancies.reposted_vacancies(_cleaned(spark, base_dir))


def profile_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per searched job profile and month, the postings whose title asks for it."""
    return vacancies.profile_demand(_cleaned(spark, base_dir), T.read_search_terms(spark, base_dir))


def posting_lag_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of days from a posting's date to its first load."""
    return report.posting_lag_days(T.read_postings(spark, base_dir))


def monthly_new_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting month, companies posting for the first time and companies posting at all."""
    return report.monthly_new_companies(_cleaned(spark, base_dir))


def weekly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per calendar week over all history, by posting date or else load time."""
    return report.weekly_trend(_cleaned(spark, base_dir))


def summary_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report's one-row summary: totals, distinct companies, recent postings, top cities and titles."""
    cleaned, as_of = _report_inputs(spark, base_dir)
    return report.summary_kpis(cleaned, as_of)


def region_summary_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary's totals and recent counts for the Rome and Lazio area."""
    cleaned, as_of = _report_inputs(spark, base_dir)
    return report.region_summary_kpis(cleaned, as_of)


def daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per day over the last 90 days, by posting date or else load time."""
    cleaned, as_of = _report_inputs(spark, base_dir)
    return report.daily_trend(cleaned, as_of)


def daily_trend_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 90-day daily trend for the Rome and Lazio area."""
    cleaned, as_of = _report_inputs(spark, base_dir)
    return report.daily_trend_region(cleaned, as_of)


def rolling_7day_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 90-day daily trend with a trailing seven-day total per day."""
    cleaned, as_of = _report_inputs(spark, base_dir)
    return report.rolling_7day_trend(cleaned, as_of)


def approx_distinct_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate (within 2%) of the distinct companies, for very large tables."""
    return approx.approx_distinct_companies(_cleaned(spark, base_dir))


def approx_top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles holding at least one percent of postings, with their counts."""
    return approx.approx_top_titles(_cleaned(spark, base_dir))


def approx_posting_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from posting to first load."""
    return approx.approx_posting_lag_quantiles(T.read_postings(spark, base_dir))


# --------------------------------------------------------------------------
# Jobs that write
# --------------------------------------------------------------------------


def staging_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each load's records written as one headed CSV staging file and read back by position."""
    return csv_roundtrip(spark, T.read_load_rows(spark, base_dir), scratch_path(spark, "staging-csv"))


def market_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole market report published from one snapshot at one as_of; one row per dataset with its size."""
    postings = T.read_postings(spark, base_dir)
    return publish_market_report(spark, postings, scratch_path(spark, "market-report"), default_as_of(postings))


def latest_complete_run(search_pages: DataFrame, search_terms: DataFrame) -> tuple[int, dt.datetime] | None:
    """The last complete run in fetch order and its load time."""
    runs = refresh.complete_runs(search_pages, search_terms)
    row = runs.orderBy(F.desc("seq")).select("run_id", "load_ts").first()
    return None if row is None else (int(row["run_id"]), row["load_ts"])


def daily_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the last complete run, load it into the postings, publish the report; the new table."""
    pages_df, terms = T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir)
    postings = T.read_postings(spark, base_dir)
    latest = latest_complete_run(pages_df, terms)
    if latest is None:
        return postings
    run_id, load_ts = latest
    return refresh.daily_refresh(
        spark, postings, pages_df, terms, run_id, load_ts, scratch_path(spark, "daily-refresh"), report_as_of=load_ts
    )


def run_load_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complete run, what loading it does: records staged, accepted, rejected, postings inserted and updated."""
    return refresh.run_load_summary(
        T.read_postings(spark, base_dir), T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir)
    )


def refresh_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings rebuilt from landed pages: every complete run loaded in fetch order."""
    return refresh.refresh_from_pages(
        T.read_postings(spark, base_dir), T.read_search_pages(spark, base_dir), T.read_search_terms(spark, base_dir)
    )


# --------------------------------------------------------------------------
# Streams (run over everything landed so far, then stopped)
# --------------------------------------------------------------------------


def stream_hits_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages streamed into per-term hourly counts of fetches, hits and failures."""
    work = scratch_path(spark, "stream-hits-per-hour")
    pages_path = T.table_path(base_dir, "search_pages")
    return stream_pages.run_hits_per_hour(spark, pages_path, f"{work}/checkpoint", f"{work}/sink")


def stream_new_ads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pages streamed into each posting id once, at its first sighting in search results."""
    work = scratch_path(spark, "stream-new-ads")
    return stream_pages.run_new_ads(spark, T.table_path(base_dir, "search_pages"), f"{work}/checkpoint", f"{work}/sink")


def stream_upsert_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged loads streamed into the postings table, each committed load applied once."""
    work = scratch_path(spark, "stream-upsert-postings")
    return stream_loads.run_upsert_stream(
        spark,
        T.table_path(base_dir, "load_rows"),
        T.read_load_runs(spark, base_dir),
        T.read_postings(spark, base_dir),
        f"{work}/checkpoint",
        f"{work}/journal",
    )
