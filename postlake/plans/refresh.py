"""Refreshing the stored postings from landed search pages.

A complete fetch run's unique hits, in hit order (term, page, position),
form the staging file that one load reads: every record has six fields and
``row_no`` is its place in the file. The load then validates, collapses to the
last record per parsed id and upserts, exactly as a load of ``load_rows``.

``daily_refresh`` performs one run's refresh with every side effect: the
staging CSV, the quarantine of rejected records, the printed counters, a new
atomic version of the postings table and the report on it.
``refresh_versioned`` loads every complete run that way, one version per
run. ``refresh_from_pages`` computes the same final table without the
versions: applying runs one by one has a closed form (see ``upsert``), so
the rebuild is one pass over all batches instead of one rewrite per run.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.functions.parse import as_naive, invalid_date, utc_ntz
from postlake.operators import hits as H
from postlake.operators import pages as P
from postlake.operators import staging, upsert
from postlake.plans.report import publish_market_report
from postlake.schemas import STAGED_FIELDS
from postlake.sources.staging_csv import read_staging_csv, write_staging_csv
from postlake.sources.versions import VersionedTable

DEFAULT_SOURCE = "board_it"
STAGED_N_FIELDS = 6

log = logging.getLogger(__name__)


def run_fetch_times(search_pages: DataFrame) -> DataFrame:
    """Per run: earliest and latest fetch time, the latter as naive UTC (a run's load time)."""
    return search_pages.groupBy("run_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).withColumn("load_ts", utc_ntz("last_fetched_at"))


def complete_runs(search_pages: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Complete runs in fetch order: run_id, load_ts (latest fetch, naive UTC) and ``seq`` from 1.

    One small row per run; the ordering window is global but sees only runs.
    """
    outcomes = P.run_outcomes(search_pages, search_terms).filter(F.col("outcome") == P.RUN_COMPLETE)
    times = run_fetch_times(search_pages)
    runs = outcomes.join(times, "run_id", "inner")
    seq = F.row_number().over(Window.orderBy("first_fetched_at", "run_id")).cast("long")
    return runs.select("run_id", "load_ts", seq.alias("seq"))


def staged_records(ingested: DataFrame) -> DataFrame:
    """A run's unique hits as staged records: run_id, row_no (hit order from 1), n_fields 6, six fields.

    The numbering window is per run; a run's staging file is bounded by its
    terms' page caps.
    """
    w = Window.partitionBy("run_id").orderBy("term_id", "page", "pos")
    return ingested.select(
        "run_id",
        F.row_number().over(w).cast("long").alias("row_no"),
        F.lit(STAGED_N_FIELDS).alias("n_fields"),
        *STAGED_FIELDS,
    )


def run_records(search_pages: DataFrame, search_terms: DataFrame, runs: DataFrame) -> DataFrame:
    """The staged records of each run in ``runs``, keyed by ``load_id`` = run_id."""
    ingested = H.ingest_search_pages(search_pages, search_terms).join(runs.select("run_id"), "run_id", "left_semi")
    return staged_records(ingested).withColumnRenamed("run_id", "load_id")


def run_batches(
    search_pages: DataFrame,
    search_terms: DataFrame,
    runs: DataFrame,
    source: str = DEFAULT_SOURCE,
    records: DataFrame | None = None,
) -> DataFrame:
    """The collapsed batch of each run in ``runs`` (run_id, load_ts, seq), tagged with its seq."""
    if records is None:
        records = run_records(search_pages, search_terms, runs)
    loads = runs.select(F.col("run_id").alias("load_id"), F.lit(source).alias("source"), "load_ts")
    batch = staging.collapse_batch_last(records, loads)
    return batch.join(runs.select(F.col("run_id").alias("load_id"), "seq"), "load_id", "inner")


def refresh_from_pages(
    postings: DataFrame, search_pages: DataFrame, search_terms: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Postings after loading every complete run, in fetch order, one load per run."""
    runs = complete_runs(search_pages, search_terms)
    return upsert.apply_batches(postings, run_batches(search_pages, search_terms, runs, source))


def run_load_summary(
    postings: DataFrame, search_pages: DataFrame, search_terms: DataFrame, source: str = DEFAULT_SOURCE
) -> DataFrame:
    """Per complete run, in fetch order: what loading its staging file does to the postings.

    Columns: run_id, seq, staged (unique hits in the staging file), accepted,
    missing_required and bad_id (rejected records by reason), invalid_dates,
    and inserted and updated (postings the run's load inserts or overwrites,
    against the table the previous run left). Every count is a grouped
    aggregate over the runs' records or their upsert events.
    """
    runs = complete_runs(search_pages, search_terms)
    records = run_records(search_pages, search_terms, runs)
    checked = staging.with_validation(records)
    quality = checked.groupBy(F.col("load_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == staging.REASON_MISSING_REQUIRED).alias("missing_required"),
        F.count_if(F.col("reason") == staging.REASON_BAD_ID).alias("bad_id"),
        F.count_if(F.col("reason").isNull() & invalid_date(F.col("t_created"))).alias("invalid_dates"),
    )
    events = upsert.batch_change_events(postings, run_batches(search_pages, search_terms, runs, source, records))
    changes = events.groupBy(F.col("load_id").alias("run_id")).agg(
        F.count_if(~F.col("existed")).alias("inserted"), F.count_if(F.col("existed")).alias("updated")
    )
    zero = F.lit(0).cast("long")
    counts = ["staged", "accepted", "missing_required", "bad_id", "invalid_dates", "inserted", "updated"]
    return (
        runs.select("run_id", "seq")
        .join(quality, "run_id", "left")
        .join(changes, "run_id", "left")
        .select("run_id", "seq", *[F.coalesce(F.col(c), zero).alias(c) for c in counts])
    )


def refresh_one_run(
    postings: DataFrame,
    search_pages: DataFrame,
    search_terms: DataFrame,
    run_id: int,
    load_ts: dt.datetime | str,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Postings after loading run ``run_id`` (lazy, no side effects); unchanged if the run is not complete."""
    run_pages = search_pages.filter(F.col("run_id") == F.lit(run_id))
    runs = complete_runs(run_pages, search_terms)
    runs = runs.select("run_id", F.lit(str(as_naive(load_ts))).cast("timestamp_ntz").alias("load_ts"), "seq")
    return upsert.apply_batches(postings, run_batches(run_pages, search_terms, runs, source))


def is_complete(search_pages: DataFrame, search_terms: DataFrame, run_id: int) -> bool:
    """Whether run ``run_id`` is complete; pass the run's pages alone to read only those."""
    outcomes = P.run_outcomes(search_pages.filter(F.col("run_id") == F.lit(run_id)), search_terms)
    return outcomes.filter(F.col("outcome") == P.RUN_COMPLETE).limit(1).count() > 0


def load_run(
    spark: SparkSession,
    table: VersionedTable,
    current: DataFrame,
    search_pages: DataFrame,
    search_terms: DataFrame,
    run_id: int,
    load_ts: dt.datetime | str,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
) -> bool:
    """Stage complete run ``run_id`` and commit ``current`` with it applied as the next version of ``table``.

    Writes the run's staging CSV as ``<out_dir>/staging/run_id=<id>/``
    and its rejected records under ``<out_dir>/quarantine/run_id=<id>/``,
    and prints the counters. Returns False, writing nothing, when the run
    is not complete. Only the run's own pages are read: the filter on
    run_id reaches the Parquet scan.
    """
    out = out_dir.rstrip("/")
    run_pages = search_pages.filter(F.col("run_id") == F.lit(run_id))
    if not is_complete(run_pages, search_terms, run_id):
        log.warning("run %s is not complete; nothing is loaded", run_id)
        return False
    ingested = H.ingest_search_pages(run_pages, search_terms)
    write_staging_csv(staged_records(ingested), f"{out}/staging", "run_id", mode="append")
    staged = read_staging_csv(spark, f"{out}/staging", "run_id", run_id).select(
        F.lit(run_id).cast("long").alias("load_id"), "row_no", F.lit(STAGED_N_FIELDS).alias("n_fields"), *STAGED_FIELDS
    )
    loads = spark.createDataFrame(
        [(run_id, source, as_naive(load_ts))], "load_id bigint, source string, load_ts timestamp_ntz"
    )
    staging.quarantine_rows(staged).write.mode("errorifexists").parquet(f"{out}/quarantine/run_id={run_id}")
    counters = staging.load_quality_counts(staged, loads).first()
    print(f"run {run_id}: invalid_rows={counters['invalid_rows']} invalid_dates={counters['invalid_dates']}")
    table.commit(upsert.upsert_postings(current, staging.collapse_batch_last(staged, loads)))
    return True


def daily_refresh(
    spark: SparkSession,
    postings: DataFrame,
    search_pages: DataFrame,
    search_terms: DataFrame,
    run_id: int,
    load_ts: dt.datetime | str,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
    report_as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Stage run ``run_id``, load it into ``postings`` and publish the report; return the new table.

    Writes under ``out_dir``: ``staging/`` (the run's CSV), ``quarantine/``
    (rejected records with their reason), ``postings/`` (the new table as a
    committed version) and ``report/``. If the run is not complete, nothing
    is loaded and the stored table is returned. A failing report is logged
    and leaves the load committed.
    """
    out = out_dir.rstrip("/")
    table = VersionedTable(spark, f"{out}/postings")
    if not load_run(spark, table, postings, search_pages, search_terms, run_id, load_ts, out, source):
        return postings
    result = table.read()
    try:
        publish_market_report(spark, result, f"{out}/report", report_as_of)
    except Exception:
        log.exception("the report failed; the load of run %s stays committed", run_id)
    return result


def refresh_versioned(
    spark: SparkSession,
    postings: DataFrame,
    search_pages: DataFrame,
    search_terms: DataFrame,
    out_dir: str,
    source: str = DEFAULT_SOURCE,
) -> VersionedTable:
    """Load every complete run in fetch order with ``load_run``, one table version per run.

    Version 1 is ``postings``; each run reads the version the previous run
    committed. The runs are listed on the driver (one small row each). The
    final version equals ``refresh_from_pages``, which skips the versions.
    """
    out = out_dir.rstrip("/")
    table = VersionedTable(spark, f"{out}/postings")
    if table.latest() is None:
        table.commit(postings)
    for row in complete_runs(search_pages, search_terms).orderBy("seq").collect():
        load_run(spark, table, table.read(), search_pages, search_terms, int(row["run_id"]), row["load_ts"], out, source)
    return table
