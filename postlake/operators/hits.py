"""Hits: the ads on kept search pages, de-duplicated and summarised.

First-hit choices are ``min`` aggregates over a struct led by the order
columns (term_id, page, pos). Grouping by (run_id, id) reuses the run
layout of the pages, so it adds no shuffle; the shared group of all NULL
ids of a run is reduced like any other id. Ads across runs (listing spans,
first sightings) group by the parsed ad_id with partial aggregation, so an
ad seen thousands of times is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.parse import parse_int64, utc_date
from postlake.functions.text import trim_field
from postlake.operators.approx import approx_distinct
from postlake.operators.pages import (
    AD_FIELDS,
    FETCH_KEYS,
    explode_hits,
    explode_results,
    kept_walk_pages,
    parsed_fetches,
)

HIT_COLUMNS = ["run_id", "term_id", "page", "pos", *AD_FIELDS]


def first_hit_per_id(hits: DataFrame) -> DataFrame:
    """Keep the first hit per (run_id, raw id text) by (term_id, page, pos).

    NULL ids of a run form one group (grouping treats NULLs as equal).
    """
    rest = [c for c in AD_FIELDS if c != "id"]
    first = hits.groupBy("run_id", "id").agg(F.min(F.struct("term_id", "page", "pos", *rest)).alias("h"))
    return first.select(
        "run_id",
        F.col("h.term_id").alias("term_id"),
        F.col("h.page").alias("page"),
        F.col("h.pos").alias("pos"),
        "id",
        *[F.col(f"h.{c}").alias(c) for c in rest],
    )


def dedup_first_hits(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """First hit per raw id within each run (all runs, page cut-off applied)."""
    return first_hit_per_id(explode_hits(search_pages, search_terms)).select(*HIT_COLUMNS)


def walk_hits(search_pages: DataFrame, search_terms: DataFrame, complete_only: bool = True) -> DataFrame:
    """The ads on the pages that term walks keep (complete runs only by default)."""
    kept = kept_walk_pages(search_pages, search_terms, complete_only)
    return explode_results(kept.select(*FETCH_KEYS, "fetched_at", "results")).select(
        "fetch_id", "fetched_at", *HIT_COLUMNS
    )


def ingest_search_pages(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Each complete run's unique hits: the rows of its staging file.

    Sort by (run_id, term_id, page, pos) to get hit order.
    """
    return first_hit_per_id(walk_hits(search_pages, search_terms).select(*HIT_COLUMNS)).select(*HIT_COLUMNS)


def term_yield(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per complete run and term with kept pages: hits fetched and unique hits contributed.

    Both counts come from one pass: each kept ad row carries its page's
    term, and the unique hits are the rows that win their (run, id) group.
    """
    kept = kept_walk_pages(search_pages, search_terms)
    fetched = kept.groupBy("run_id", "term_id").agg(F.sum("n_results").cast("long").alias("hits"))
    unique = (
        ingest_search_pages(search_pages, search_terms)
        .groupBy("run_id", "term_id")
        .agg(F.count(F.lit(1)).alias("unique_hits"))
    )
    return fetched.join(unique, ["run_id", "term_id"], "left").select(
        "run_id", "term_id", "hits", F.coalesce("unique_hits", F.lit(0).cast("long")).alias("unique_hits")
    )


def term_overlap(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """For each pair of terms, the distinct (run, id text) pairs found under both.

    Pairs are never formed per hit: each (run, id) is reduced to the sorted
    set of terms it appeared under (at most the term list's length), equal
    sets are counted together, and only the distinct sets are expanded into
    term pairs, weighted by their counts.
    """
    hits = walk_hits(search_pages, search_terms).filter(F.col("id").isNotNull())
    per_id = hits.groupBy("run_id", "id").agg(F.array_sort(F.collect_set("term_id")).alias("terms"))
    sets = per_id.filter(F.size("terms") >= 2).groupBy("terms").agg(F.count(F.lit(1)).alias("n"))
    n = F.size("terms")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n - 1),
                lambda j: F.struct(F.element_at("terms", i + 1).alias("a"), F.element_at("terms", j + 1).alias("b")),
            ),
        )
    )
    expanded = sets.select(F.explode(pairs).alias("p"), "n")
    return expanded.groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b")).agg(
        F.sum("n").cast("long").alias("shared")
    )


def valid_ad_id(id_col: str = "id") -> Column:
    """The hit's id trimmed of U+0000..U+0020 and parsed as a signed 64-bit integer."""
    return parse_int64(trim_field(F.col(id_col)))


def ad_listing_span(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per ad seen on kept pages: first and last listing time, runs and hits.

    Two-level aggregation: per (ad_id, run_id) first, inside the run layout,
    then per ad_id, so counting distinct runs needs no expansion of the rows
    and an ad listed thousands of times is reduced before the shuffle.
    """
    hits = explode_hits(search_pages, search_terms, with_time=True)
    ads = hits.select(valid_ad_id().alias("ad_id"), "run_id", "fetched_at").filter(F.col("ad_id").isNotNull())
    per_run = ads.groupBy("run_id", "ad_id").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count(F.lit(1)).alias("hits")
    )
    return per_run.groupBy("ad_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("hits").cast("long").alias("hits"),
    )


def sightings(search_pages: DataFrame, distinct: bool = False) -> DataFrame:
    """Every valid ad id on every usable fetch (no cut-off).

    Copies of a fetch are identical, so they repeat sightings exactly: a
    least sighting or a distinct count is the same with or without them,
    and no shuffle is spent removing them. ``distinct`` removes them, on the
    compact sighting rows, when each sighting must appear once.
    """
    fetches = parsed_fetches(search_pages).filter(F.col("usable"))
    hits = explode_results(fetches.select(*FETCH_KEYS, "fetched_at", "results"))
    rows = hits.select(valid_ad_id().alias("ad_id"), "fetched_at", "fetch_id", "run_id", "term_id", "pos").filter(
        F.col("ad_id").isNotNull()
    )
    return rows.dropDuplicates(["fetch_id", "pos"]) if distinct else rows


def first_sightings(search_pages: DataFrame) -> DataFrame:
    """Each ad_id once, at its least (fetched_at, fetch_id, pos) sighting."""
    first = sightings(search_pages).groupBy("ad_id").agg(
        F.min(F.struct("fetched_at", "fetch_id", "pos", "run_id", "term_id")).alias("s")
    )
    return first.select(
        "ad_id",
        F.col("s.fetched_at").alias("first_seen_at"),
        F.col("s.fetch_id").alias("fetch_id"),
        F.col("s.run_id").alias("run_id"),
        F.col("s.term_id").alias("term_id"),
    )


def approx_daily_distinct_ads(search_pages: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per UTC fetch day, an estimate of the distinct ad ids sighted (HyperLogLog sketch).

    Copies need no removal here: a copy repeats ids already counted.
    """
    s = sightings(search_pages).select(utc_date("fetched_at").alias("day"), "ad_id")
    return s.groupBy("day").agg(approx_distinct(F.col("ad_id"), lg_k).alias("ads_estimate"))

