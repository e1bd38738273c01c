"""Landed search pages: parsing, per-fetch facts, cut-offs and term walks.

A fetch (``fetch_id``) may have been landed more than once; the copies are
identical, so any copy stands for the fetch. Bodies are parsed on the map
side, JVM-side, against a declared schema naming only the six ad fields in
use (one query also declares ``salary_min``); the parser skips everything
else, so only the compact parsed results ever cross a shuffle.

Copies are removed first by a partial/final aggregate on the fetch keys, so
a fetch landed many times sends at most one row per task into that shuffle.
Everything that follows a run's pages in order is then computed on one
layout: distinct fetches hash-partitioned by ``run_id``. Walking each term
page by page, deciding the run's outcome and keeping the first hit per id
all group by ``run_id`` plus further keys, so after that shuffle every
window and aggregate runs inside its partition. A run is bounded by
its terms' page caps, so no partition key can grow with the table; a hot
term is spread over all runs.

A *walk* follows one active term through one run, page 1 upward. It ends
at the first empty page (results empty, null or missing) or at the term's
page cap when that page is present and non-empty. It *fails* on a non-200
status or a body that is not a JSON object, and it *stops* at a missing
page. A run is complete when every active term's walk ended and none
failed; failed beats stopped. When a page was fetched more than once in a
run, its latest fetch is the one the walk reads.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import PAGE_BODY_SCHEMA, SALARY_BODY_SCHEMA

HTTP_OK = 200
# Name of the field that marks the end of a page body while it is parsed.
END_MARKER = "_end_of_body"
# Largest term list that is inlined into plans as literal maps. The term
# list is a fixed-size dimension (one row per search term), far below this.
MAX_TERMS_INLINE = 10_000

REASON_HTTP_STATUS = "http_status"
REASON_NO_BODY = "no_body"
REASON_BAD_JSON = "bad_json"

WALK_EMPTY = "empty"
WALK_CAP = "cap"
WALK_STOPPED = "stopped"
WALK_FAILED = "failed"

RUN_COMPLETE = "complete"
RUN_STOPPED = "stopped"
RUN_FAILED = "failed"

FETCH_KEYS = ["fetch_id", "run_id", "term_id", "page"]
AD_FIELDS = ["id", "title", "company", "location", "created", "redirect_url"]


def parse_body(body: Column, schema: T.StructType = PAGE_BODY_SCHEMA) -> Column:
    """The page body as a struct with ``results``; NULL unless the body is a JSON object.

    The body is read as the first element of an array whose second element is a marker. Both
    come back only if the body is one whole JSON value: text behind it, HTML, single quotes and
    truncated JSON all lose the marker. Of the whole values, objects alone start with a brace.
    A field of another type than declared costs that field alone.
    """
    page = T.StructType([schema["results"], T.StructField(END_MARKER, T.BooleanType())])
    marked = F.concat(F.lit("["), body, F.lit(f',{{"{END_MARKER}":true}}]'))
    elements = F.from_json(marked, T.ArrayType(page), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    whole = (F.size(elements) == 2) & F.coalesce(elements[1][END_MARKER], F.lit(False))
    is_object = whole & F.btrim(body, F.lit(" \t\n\r")).startswith("{")
    results = elements[0]["results"]
    # Results that hold more than objects are not read at all; they are rare and read one by one.
    results = F.when(results.isNull(), _lenient_results(body, schema)).otherwise(results)
    return F.when(is_object, F.struct(results.alias("results")))


def _lenient_results(body: Column, schema: T.StructType) -> Column:
    """The ads of a body whose results are not all objects; the others have no fields."""
    ad = schema["results"].dataType.elementType
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in ad.fields])

    def read(text: Column) -> Column:
        fields = F.from_json(text, as_text)
        return F.struct(
            *[
                (F.from_json(fields[f.name], f.dataType) if isinstance(f.dataType, T.StructType) else fields[f.name]).alias(f.name)
                for f in ad.fields
            ]
        )

    texts = F.from_json(body, T.StructType([T.StructField("results", T.ArrayType(T.StringType()))]))["results"]
    return F.transform(texts, read).cast(schema["results"].dataType)


def parsed_fetches(
    search_pages: DataFrame, with_results: bool = True, body_schema: T.StructType = PAGE_BODY_SCHEMA
) -> DataFrame:
    """Every landed page row with per-fetch facts, parsed (copies not removed; narrow).

    Columns: fetch_id, run_id, term_id, page, status, fetched_at,
    received_at, body_chars, parsed, n_results, usable, empty and, with
    ``with_results``, the parsed ``results`` of usable fetches.
    ``body_schema`` may declare more ad fields than the default.
    """
    j = parse_body(F.col("body"), body_schema)
    df = search_pages.select(
        *FETCH_KEYS, "status", "fetched_at", "received_at", F.char_length("body").alias("body_chars"), j.alias("j")
    )
    parsed = F.col("j").isNotNull()
    usable = (F.col("status") == HTTP_OK) & parsed
    n_results = F.coalesce(F.size(F.when(parsed, F.col("j.results"))), F.lit(0)).cast("int")
    cols = [
        *FETCH_KEYS,
        "status",
        "fetched_at",
        "received_at",
        "body_chars",
        parsed.alias("parsed"),
        n_results.alias("n_results"),
        usable.alias("usable"),
        (usable & (n_results == 0)).alias("empty"),
    ]
    if with_results:
        cols.append(F.when(usable, F.col("j.results")).alias("results"))
    return df.select(*cols)


def fetch_facts(search_pages: DataFrame) -> DataFrame:
    """One light row per distinct fetch (no results array), de-duplicated by fetch_id."""
    return parsed_fetches(search_pages, with_results=False).dropDuplicates(["fetch_id"])


def fetches_by_run(search_pages: DataFrame, body_schema: T.StructType = PAGE_BODY_SCHEMA) -> DataFrame:
    """Distinct fetches with their parsed results, hash-partitioned by run_id.

    Parsing happens before any shuffle, so only the declared ad fields move.
    Copies are removed first, by grouping on run_id, fetch_id and the other
    light columns (equal for copies): the grouping is a partial/final
    aggregate, so a fetch copied many times sends at most one row per task
    into its shuffle, and filters on term or page pass below it to the scan.
    The distinct fetches are then hash-partitioned by run_id, the layout
    every per-run and per-term window below shares.
    """
    parsed = parsed_fetches(search_pages, body_schema=body_schema)
    distinct = parsed.dropDuplicates(["run_id", "fetch_id", "term_id", "page", "status", "fetched_at"])
    return distinct.repartition("run_id")


def explode_results(fetches: DataFrame) -> DataFrame:
    """One row per element of ``results``, with its 0-based ``pos`` and flattened fields."""
    keep = [c for c in fetches.columns if c != "results"]
    exploded = fetches.select(*keep, F.posexplode("results").alias("pos", "r"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("r.id").alias("id"),
        F.col("r.title").alias("title"),
        F.col("r.company.display_name").alias("company"),
        F.col("r.location.display_name").alias("location"),
        F.col("r.created").alias("created"),
        F.col("r.redirect_url").alias("redirect_url"),
    )


# --------------------------------------------------------------------------
# The term list
# --------------------------------------------------------------------------


class TermList:
    """Page caps and active flags of the search terms, as column expressions.

    The list is small and fixed in size; it is collected once (its size
    checked against ``MAX_TERMS_INLINE``) and inlined as literal maps, so
    looking a term up is a narrow expression that keeps the run layout.
    Beyond the bound, lookups are an ordinary join; only the ids of the active
    terms are then still collected, four bytes each.
    """

    def __init__(self, search_terms: DataFrame):
        self.terms = search_terms.select("term_id", "max_pages", "active")
        rows = self.terms.limit(MAX_TERMS_INLINE + 1).collect()
        self.inline = len(rows) <= MAX_TERMS_INLINE
        self.rows = rows if self.inline else []
        active = rows if self.inline else self.terms.filter("active").select("term_id", "active").collect()
        self.active_ids = sorted(int(r["term_id"]) for r in active if r["active"])

    def _map(self, value: str) -> Column:
        if not self.rows:
            return F.create_map().cast(f"map<int,{'int' if value == 'max_pages' else 'boolean'}>")
        return F.create_map(*chain.from_iterable((F.lit(int(r["term_id"])), F.lit(r[value])) for r in self.rows))

    def with_terms(self, df: DataFrame) -> DataFrame:
        """Add ``max_pages`` (NULL for an unknown term) and ``active``."""
        if not self.inline:
            joined = df.join(self.terms.withColumnRenamed("active", "_active"), "term_id", "left")
            return joined.withColumn("active", F.coalesce(F.col("_active"), F.lit(False))).drop("_active")
        return df.withColumns(
            {
                "max_pages": F.try_element_at(self._map("max_pages"), F.col("term_id")).cast("int"),
                "active": F.coalesce(F.try_element_at(self._map("active"), F.col("term_id")), F.lit(False)),
            }
        )

    def n_active(self) -> int:
        return len(self.active_ids)

    def active_array(self) -> Column:
        """The ids of the active terms as one constant, however many there are."""
        return F.from_json(F.lit(str(self.active_ids)), "array<int>")


# --------------------------------------------------------------------------
# Per-fetch reports
# --------------------------------------------------------------------------


def page_result_counts(search_pages: DataFrame) -> DataFrame:
    """Results per distinct fetch, including empty end pages; 0 for unusable bodies."""
    return fetch_facts(search_pages).select(*FETCH_KEYS, "status", "parsed", "n_results")


def failure_reason(status: Column, body_missing: Column, parsed: Column) -> Column:
    """Why a run cannot use a fetch: the first reason that holds, NULL for a usable one."""
    return (
        F.when(status != HTTP_OK, F.lit(REASON_HTTP_STATUS))
        .when(body_missing, F.lit(REASON_NO_BODY))
        .when(~parsed, F.lit(REASON_BAD_JSON))
    )


def failed_fetches(search_pages: DataFrame) -> DataFrame:
    """Fetches a run cannot use, with the first matching reason and the body length."""
    reason = failure_reason(F.col("status"), F.col("body_chars").isNull(), F.col("parsed"))
    return (
        fetch_facts(search_pages)
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*FETCH_KEYS, "status", "reason", F.col("body_chars").cast("int").alias("body_chars"))
    )


def failed_fetch_bodies(search_pages: DataFrame) -> DataFrame:
    """The quarantined fetches with their raw bodies, for a separate table.

    Failures are filtered in the scan's own tasks; only they are moved to remove copies.
    """
    body = F.col("body")
    raw = search_pages.select("fetch_id", "run_id", "term_id", "page", "status", "fetched_at", "received_at", "body")
    reason = failure_reason(F.col("status"), body.isNull(), parse_body(body).isNotNull())
    return raw.withColumn("reason", reason).filter(F.col("reason").isNotNull()).dropDuplicates(["fetch_id"])


def quarantine_failed_fetches(search_pages: DataFrame, path: str) -> None:
    """Write the failed fetches, bodies included, as their own Parquet table."""
    failed_fetch_bodies(search_pages).write.mode("errorifexists").parquet(path)


def late_landed_pages(search_pages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per run: fetches, fetches landed more than an hour late, and the longest delay."""
    facts = search_pages.select("fetch_id", "run_id", "fetched_at", "received_at").dropDuplicates(["fetch_id"])
    delay_us = F.unix_micros("received_at") - F.unix_micros("fetched_at")
    return (
        facts.select("run_id", delay_us.alias("d"))
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("d") > F.lit(late_after_seconds * 1_000_000)).alias("late_pages"),
            F.floor(F.max("d") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        )
    )


# --------------------------------------------------------------------------
# Page cut-off (per run and term, all runs)
# --------------------------------------------------------------------------


def cutoff_frame(
    search_pages: DataFrame, search_terms: DataFrame, body_schema: T.StructType = PAGE_BODY_SCHEMA
) -> DataFrame:
    """Distinct fetches (run layout) that lie before their (run, term)'s first empty page and within its cap."""
    fetches = TermList(search_terms).with_terms(fetches_by_run(search_pages, body_schema=body_schema))
    cutoff = F.min(F.when(F.col("empty"), F.col("page"))).over(Window.partitionBy("run_id", "term_id"))
    with_cut = fetches.withColumn("cutoff", cutoff)
    return with_cut.filter(
        (F.col("cutoff").isNull() | (F.col("page") < F.col("cutoff"))) & (F.col("page") <= F.col("max_pages"))
    )


def page_cutoff(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Fetches before the first empty page of their (run, term), up to the term's cap.

    Status and body of the kept fetches do not matter, nor do gaps.
    """
    return cutoff_frame(search_pages, search_terms).select("fetch_id", "run_id", "term_id", "page")


def explode_hits(search_pages: DataFrame, search_terms: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per ad on the usable fetches that ``page_cutoff`` keeps; raw text.

    ``with_time`` adds the fetch's ``fetched_at``.
    """
    kept = cutoff_frame(search_pages, search_terms).filter(F.col("usable"))
    extra = ["fetched_at"] if with_time else []
    return explode_results(kept.select(*FETCH_KEYS, "fetched_at", "results")).select(
        *FETCH_KEYS, "pos", *AD_FIELDS, *extra
    )


def title_salary_coverage(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per raw title, the hits on the kept pages and how many of them carry a ``salary_min``.

    The hits are those of ``explode_hits`` (every run, copies of a fetch
    counted once); a NULL title forms its own group.  Counting is a
    partial/final hash aggregate by title, so a title holding a large share
    of the hits is pre-counted in every task before the shuffle.
    """
    kept = cutoff_frame(search_pages, search_terms, body_schema=SALARY_BODY_SCHEMA).filter(F.col("usable"))
    ads = kept.select(F.explode("results").alias("r")).select(
        F.col("r.title").alias("title"), F.col("r.salary_min").isNotNull().alias("has_salary")
    )
    counts = ads.groupBy("title").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("has_salary")).alias("with_salary")
    )
    return counts.select(
        "title", "hits", "with_salary", (F.col("with_salary") / F.col("hits")).alias("salary_share")
    )


# --------------------------------------------------------------------------
# Term walks
# --------------------------------------------------------------------------


def walk_frame(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """The pages each active term's walk reads, with the walk's end and the run's outcome.

    One row per (run, active term, page >= 1): the latest fetch of that
    page, its facts and results, and ``end_page``, ``walk`` (empty, cap,
    stopped, failed), ``keep_upto`` (last page whose results count),
    ``first_gap`` (the first missing page) and the run's ``outcome``.
    All windows partition by run_id first, so they share one shuffle.
    """
    terms = TermList(search_terms)
    by_run = terms.with_terms(fetches_by_run(search_pages))
    fetches = by_run.filter(F.col("active") & (F.col("page") >= 1))
    w_page = Window.partitionBy("run_id", "term_id", "page").orderBy(F.desc("fetched_at"), F.desc("fetch_id"))
    pages = fetches.withColumn("_latest", F.row_number().over(w_page)).filter(F.col("_latest") == 1).drop("_latest")

    w_term = Window.partitionBy("run_id", "term_id")
    ranked = pages.withColumn("_rn", F.row_number().over(w_term.orderBy("page")))
    walks = ranked.withColumns(
        {
            "first_gap": F.coalesce(
                F.min(F.when(F.col("page") > F.col("_rn"), F.col("_rn"))).over(w_term),
                F.count(F.lit(1)).over(w_term) + 1,
            ).cast("int"),
            "_first_bad": F.min(F.when(~F.col("usable"), F.col("page"))).over(w_term),
            "_first_empty": F.min(F.when(F.col("empty"), F.col("page"))).over(w_term),
        }
    )
    end = F.least(F.col("first_gap"), F.col("_first_bad"), F.col("_first_empty"), F.col("max_pages"))
    walks = walks.withColumn("end_page", end.cast("int"))
    walk = (
        F.when(F.col("_first_bad") == F.col("end_page"), F.lit(WALK_FAILED))
        .when(F.col("first_gap") == F.col("end_page"), F.lit(WALK_STOPPED))
        .when(F.col("_first_empty") == F.col("end_page"), F.lit(WALK_EMPTY))
        .otherwise(F.lit(WALK_CAP))
    )
    walks = walks.withColumn("walk", walk).withColumn(
        "keep_upto",
        F.when(F.col("walk") == WALK_CAP, F.col("end_page")).otherwise(F.col("end_page") - 1).cast("int"),
    )
    at_end = F.col("page") == F.col("end_page")
    w_run = Window.partitionBy("run_id")
    ended = F.sum(F.when(at_end & F.col("walk").isin(WALK_EMPTY, WALK_CAP), 1).otherwise(0)).over(w_run)
    failed = F.sum(F.when(at_end & (F.col("walk") == WALK_FAILED), 1).otherwise(0)).over(w_run)
    outcome = (
        F.when(failed > 0, F.lit(RUN_FAILED))
        .when(ended == F.lit(terms.n_active()), F.lit(RUN_COMPLETE))
        .otherwise(F.lit(RUN_STOPPED))
    )
    return walks.withColumn("outcome", outcome).drop("_rn", "_first_bad", "_first_empty")


def kept_walk_pages(search_pages: DataFrame, search_terms: DataFrame, complete_only: bool = True) -> DataFrame:
    """The walk rows whose results a walk keeps (complete runs only by default)."""
    kept = walk_frame(search_pages, search_terms).filter(F.col("page") <= F.col("keep_upto"))
    if complete_only:
        kept = kept.filter(F.col("outcome") == RUN_COMPLETE)
    return kept


def walk_summary(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """One row per fetched (run, active term): end, walk, outcome, kept pages and hits, last fetch time."""
    frame = walk_frame(search_pages, search_terms)
    kept = F.col("page") <= F.col("keep_upto")
    return frame.groupBy("run_id", "term_id").agg(
        F.first("max_pages").alias("max_pages"),
        F.first("end_page").alias("end_page"),
        F.first("walk").alias("walk"),
        F.first("keep_upto").alias("keep_upto"),
        F.first("first_gap").alias("first_gap"),
        F.first("outcome").alias("outcome"),
        F.count_if(kept).alias("kept_pages"),
        F.sum(F.when(kept, F.col("n_results")).otherwise(0)).cast("long").alias("kept_hits"),
        F.sum(F.when(F.col("page") <= F.col("max_pages"), F.col("n_results")).otherwise(0))
        .cast("long")
        .alias("capped_hits"),
    )


def page_cap_reached(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Walks that ended at the page cap, with the results on pages 1 to the cap."""
    return (
        walk_summary(search_pages, search_terms)
        .filter(F.col("walk") == WALK_CAP)
        .select("run_id", "term_id", F.col("max_pages").cast("int").alias("max_pages"), F.col("capped_hits").alias("hits"))
    )


def resume_stopped_runs(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """For runs that stopped without failing: where each unfinished term resumes.

    A fetched term whose walk reached a missing page resumes there. A term
    the run never fetched resumes at page 1: per run, the fetched active
    terms are gathered (at most the term list's length) and subtracted from
    the active list, so no grid of runs by terms is ever joined.
    """
    terms = TermList(search_terms)
    summary = walk_frame(search_pages, search_terms).groupBy("run_id", "term_id").agg(
        F.first("walk").alias("walk"), F.first("first_gap").alias("first_gap"), F.first("outcome").alias("outcome")
    )
    per_run = summary.groupBy("run_id").agg(F.first("outcome").alias("outcome"), F.collect_set("term_id").alias("seen"))
    unfetched = F.lit(RUN_STOPPED if terms.n_active() > 0 else RUN_COMPLETE)
    runs = (
        search_pages.select("run_id")
        .distinct()
        .join(per_run, "run_id", "left")
        .withColumn("outcome", F.coalesce(F.col("outcome"), unfetched))
        .filter(F.col("outcome") == RUN_STOPPED)
    )
    never = runs.select(
        "run_id",
        F.explode(F.array_except(terms.active_array(), F.coalesce(F.col("seen"), F.array().cast("array<int>")))).alias(
            "term_id"
        ),
    ).select("run_id", "term_id", F.lit(1).alias("next_page"))
    gaps = summary.filter((F.col("outcome") == RUN_STOPPED) & (F.col("walk") == WALK_STOPPED)).select(
        "run_id", "term_id", F.col("first_gap").alias("next_page")
    )
    last = (
        terms.with_terms(fetch_facts(search_pages))
        .filter(F.col("active"))
        .groupBy("run_id", "term_id")
        .agg(F.max("fetched_at").alias("last_fetched_at"))
    )
    return (
        gaps.unionByName(never)
        .join(last, ["run_id", "term_id"], "left")
        .select(
            "run_id",
            "term_id",
            F.col("next_page").cast("int").alias("next_page"),
            (F.col("next_page") - 1).cast("int").alias("pages_kept"),
            "last_fetched_at",
        )
    )


def run_outcomes(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per run that fetched an active term: complete, stopped or failed."""
    return walk_frame(search_pages, search_terms).groupBy("run_id").agg(F.first("outcome").alias("outcome"))
