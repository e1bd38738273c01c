"""The report's key figures after every load, from one pass over all row versions.

Every load gives the postings it touches a new version, which holds until the next
one. Instead of counting the whole table once per load, each version says where it begins
and ceases to count: it adds one at the load that brings it, and takes one off at
the load that replaces it, or when its posting date leaves the trailing window, if that
comes first. Running totals over these changes are the figures after each load.

A company counts while at least one version names it. The versions' changes are
first summed per company and load; a company then adds one where its own running
total leaves zero, and takes one off where it returns to zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import strip_text
from postlake.operators.upsert import committed_loads, ordered_batches, posting_versions

WINDOWS = {"jobs_last_30_days": 30, "jobs_last_7_days": 7}


def _change(figure: str, by: int, seq: Column, at: Column, expired: bool = False, company: Column | None = None) -> Column:
    """A figure's change at a load (its ``seq`` and time ``at``), or right after the time ``at`` if ``expired``."""
    return F.struct(
        F.lit(figure).alias("figure"),
        (F.lit(None).cast("string") if company is None else company).alias("company"),
        at.alias("at"),
        F.lit(expired).alias("expired"),
        seq.cast("long").alias("seq"),
        F.lit(by).alias("by"),
    )


def _version_changes() -> Column:
    """All changes that one version of a posting brings; some are NULL."""
    seq, at, next_seq, next_at = (F.col(c) for c in ("seq", "at", "next_seq", "next_at"))
    company, named = F.col("company"), F.col("company") != ""
    changes = [
        F.when(F.col("first"), _change("total_jobs", 1, seq, at)),
        F.when(named, _change("companies_distinct", 1, seq, at, company=company)),
        F.when(named & next_seq.isNotNull(), _change("companies_distinct", -1, next_seq, next_at, company=company)),
    ]
    for figure, days in WINDOWS.items():
        # The posting date counts at midnight, up to and with the load exactly that many days later.
        last = F.timestamp_add("DAY", F.lit(days), F.col("posted_at").cast("timestamp_ntz"))
        counts = last.isNotNull() & ((seq == 0) | (at <= last))
        replaced = F.coalesce(next_at <= last, F.lit(False))
        changes += [
            F.when(counts, _change(figure, 1, seq, at)),
            F.when(counts & replaced, _change(figure, -1, next_seq, next_at)),
            F.when(counts & ~replaced, _change(figure, -1, F.lit(None), last, expired=True)),
        ]
    return F.array_compact(F.array(*changes))


def report_history(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """One row per committed load: the summary's totals over the whole table as that load left it.

    ``as_of`` is the load's time. Loads without an accepted record repeat the table
    but move the trailing windows on. The last running total orders one row per load and
    one per distinct posting date in a single task; everything before it is partitioned by
    posting or company and pre-aggregated.
    """
    versions = posting_versions(postings, ordered_batches(load_rows, load_runs)).select(
        "ad_id",
        "seq",
        F.when(F.col("seq") > 0, F.col("created_at")).alias("at"),
        strip_text("company").alias("company"),
        "posted_at",
    )
    by_posting = Window.partitionBy("ad_id").orderBy("seq")
    versions = versions.withColumns(
        {
            "first": F.lag("seq").over(by_posting).isNull(),
            "next_seq": F.lead("seq").over(by_posting),
            "next_at": F.lead("at").over(by_posting),
        }
    )
    place = ["at", "expired", "seq"]
    changes = versions.select(F.explode(_version_changes()).alias("c")).select("c.*")
    changes = changes.groupBy("figure", "company", *place).agg(F.sum("by").alias("by"))

    running = F.sum("by").over(Window.partitionBy("figure", "company").orderBy(*place))
    named = (running > 0).cast("long") - (running - F.col("by") > 0).cast("long")
    changes = changes.withColumn("by", F.when(F.col("company").isNotNull(), named).otherwise(F.col("by")))
    figures = ["total_jobs", "companies_distinct", *WINDOWS]
    steps = changes.groupBy(*place).agg(*[F.sum(F.when(F.col("figure") == f, F.col("by"))).alias(f) for f in figures])

    loads = committed_loads(load_runs).select("load_id", F.col("load_ts").alias("at"), F.lit(False).alias("expired"), "seq")
    timeline = steps.unionByName(loads, allowMissingColumns=True)
    so_far = Window.orderBy(*place).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(f).over(so_far), F.lit(0)).cast("long").alias(f) for f in figures]
    return timeline.select("load_id", F.col("at").alias("as_of"), *totals).filter("load_id IS NOT NULL")
