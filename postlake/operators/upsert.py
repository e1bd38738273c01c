"""Upserting load batches into the postings table.

A load's batch (``collapse_batch_last``) holds one row per ad_id. Applying
it inserts new ids with ``created_at`` = the load time, and for known ids
overwrites source, title, company, location, url and posted_at with the
batch's values - blanks and NULLs included - while keeping ``created_at``.

Applying a *sequence* of loads has a closed form, so it is computed in one
pass rather than one table rewrite per load: for every ad_id, the values
come from the last load (in load order) whose batch holds it, else from the
stored row, and ``created_at`` is the stored one or else the load time of
the first load that inserted it. All batches and the stored table are
unioned and reduced per ad_id with ``max``/``min`` over structs led by the
load order - a partial aggregate, so no key can overload one task. The same
union, ordered per ad_id with ``lag``, yields the state just before each
load, which is what change logs and counters compare against.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.staging import collapse_batch_last
from postlake.schemas import POSTINGS_COLUMNS

VALUE_COLUMNS = ["source", "title", "company", "location", "url", "posted_at"]


def committed_loads(load_runs: DataFrame) -> DataFrame:
    """Committed loads with their place in load order (``seq`` from 1).

    Order is (load_ts, load_id). The table has one small row per load, so
    the un-partitioned ranking window is cheap.
    """
    committed = load_runs.filter(F.col("status") == "committed").select("load_id", "load_ts", "source")
    seq = F.row_number().over(Window.orderBy("load_ts", "load_id"))
    return committed.withColumn("seq", seq.cast("long"))


def posting_versions(postings: DataFrame, batches: DataFrame) -> DataFrame:
    """Stored rows (seq 0) and batch rows (seq of their load), in one frame."""
    base = postings.select(
        "ad_id",
        F.lit(0).cast("long").alias("seq"),
        F.lit(None).cast("long").alias("load_id"),
        *VALUE_COLUMNS,
        F.col("created_at"),
    )
    loads = batches.select(
        "ad_id",
        "seq",
        "load_id",
        *VALUE_COLUMNS,
        F.col("load_ts").alias("created_at"),
    )
    return base.unionByName(loads)


def ordered_batches(load_rows: DataFrame, load_runs: DataFrame, upto_seq: Column | None = None) -> DataFrame:
    """Batches of the committed loads, each tagged with its ``seq``.

    Rows of aborted loads never reach the batch: only committed loads join.
    """
    loads = committed_loads(load_runs)
    if upto_seq is not None:
        loads = loads.filter(upto_seq)
    batch = collapse_batch_last(load_rows, load_runs)
    return batch.join(loads.select("load_id", "seq"), "load_id", "inner")


def apply_batches(postings: DataFrame, batches: DataFrame) -> DataFrame:
    """Apply batches (ad_id, seq, load_id, values, load_ts) in seq order, in one pass."""
    v = posting_versions(postings, batches)
    last = F.max(F.struct("seq", *VALUE_COLUMNS)).alias("last")
    stored_created = F.max(F.when(F.col("seq") == 0, F.col("created_at"))).alias("stored_created")
    first_load = F.min(F.when(F.col("seq") > 0, F.struct("seq", "created_at"))).alias("first_load")
    has_stored = F.max((F.col("seq") == 0).cast("int")).alias("has_stored")
    reduced = v.groupBy("ad_id").agg(last, stored_created, first_load, has_stored)
    return reduced.select(
        "ad_id",
        *[F.col(f"last.{c}").alias(c) for c in VALUE_COLUMNS],
        F.when(F.col("has_stored") == 1, F.col("stored_created"))
        .otherwise(F.col("first_load.created_at"))
        .alias("created_at"),
    ).select(*POSTINGS_COLUMNS)


def upsert_postings(postings: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one load's batch (from ``collapse_batch_last``) to ``postings``.

    Stored rows take the values of the batch row with their id, if any; batch
    rows without a stored id are new. Spark sends the batch to the table's tasks
    when its measured size allows it and moves both by ad_id otherwise.
    """
    loaded = batch.select("ad_id", *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_hit"))
    stored = postings.join(loaded, "ad_id", "left").select(
        "ad_id",
        *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
        "created_at",
    )
    inserted = batch.join(postings.select("ad_id"), "ad_id", "left_anti").select(
        "ad_id", *VALUE_COLUMNS, F.col("load_ts").alias("created_at")
    )
    return stored.select(*POSTINGS_COLUMNS).unionByName(inserted.select(*POSTINGS_COLUMNS))


def load_postings(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame, load_id: int) -> DataFrame:
    """The postings table after applying one load, whatever its status."""
    rows = load_rows.filter(F.col("load_id") == F.lit(load_id))
    runs = load_runs.filter(F.col("load_id") == F.lit(load_id))
    return upsert_postings(postings, collapse_batch_last(rows, runs))


def replay_committed_loads(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The table after every committed load, applied in load order."""
    return apply_batches(postings, ordered_batches(load_rows, load_runs))


def postings_as_of_load(
    postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame, load_id: int
) -> DataFrame:
    """The table right after committed load ``load_id``: the committed loads up to it, in order.

    The target's place in load order is found with a window over the small
    per-load table, so selecting the loads needs no join.
    """
    loads = committed_loads(load_runs)
    target_seq = F.max(F.when(F.col("load_id") == F.lit(load_id), F.col("seq"))).over(Window.partitionBy())
    upto = loads.withColumn("target_seq", target_seq).filter(F.col("seq") <= F.col("target_seq"))
    batch = collapse_batch_last(load_rows, load_runs).join(upto.select("load_id", "seq"), "load_id", "inner")
    return apply_batches(postings, batch)


def change_events(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Each committed load's batch rows next to the same ad_id's state just before that load.

    Columns: load_id, seq, ad_id, ``new_*`` and ``old_*`` for every value
    column, and ``existed`` (the ad_id was in the table before the load).
    A window per ad_id over its versions (at most one per load, plus the
    stored row) provides the previous state with ``lag``.
    """
    return batch_change_events(postings, ordered_batches(load_rows, load_runs))


def batch_change_events(postings: DataFrame, batches: DataFrame) -> DataFrame:
    """``change_events`` for any batches tagged with ``seq`` (their order) and ``load_id``."""
    v = posting_versions(postings, batches)
    w = Window.partitionBy("ad_id").orderBy("seq")
    prev = {f"old_{c}": F.lag(c).over(w) for c in VALUE_COLUMNS}
    prev["existed"] = F.lag("seq").over(w).isNotNull()
    prev["first_created_at"] = F.first("created_at").over(w.rowsBetween(Window.unboundedPreceding, 0))
    events = v.withColumns(prev).filter(F.col("seq") > 0)
    return events.select(
        "load_id",
        "seq",
        "ad_id",
        "existed",
        *[F.col(c).alias(f"new_{c}") for c in VALUE_COLUMNS],
        *[f"old_{c}" for c in VALUE_COLUMNS],
        F.col("first_created_at").alias("created_at"),
    )


def posting_change_log(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per committed load: inserted ad_ids, and updated ones with the columns that changed."""
    ev = change_events(postings, load_rows, load_runs)
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c))
                for c in sorted(VALUE_COLUMNS)
            ]
        )
    )
    out = ev.select(
        "load_id",
        "ad_id",
        F.when(F.col("existed"), F.lit("update")).otherwise(F.lit("insert")).alias("kind"),
        F.when(F.col("existed"), changed).otherwise(F.array().cast("array<string>")).alias("changed"),
    )
    return out.filter((F.col("kind") == "insert") | (F.size("changed") > 0))


def _per_load(load_runs: DataFrame, per_load: DataFrame, cols: list[str]) -> DataFrame:
    """Every committed load, with its counters (zeros where it had no batch rows)."""
    loads = committed_loads(load_runs).select("load_id", "seq")
    joined = loads.join(per_load, "load_id", "left")
    return joined.select("load_id", "seq", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in cols])


def load_change_counts(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per committed load: postings inserted, updated and left untouched.

    untouched = rows before the load - updated, where rows before = stored
    rows + everything inserted by earlier loads. The stored rows enter as a
    pseudo-load at seq 0, so one running sum over the small per-load table
    gives the rows before every load.
    """
    ev = change_events(postings, load_rows, load_runs)
    counts = ev.groupBy("load_id").agg(
        F.count_if(~F.col("existed")).alias("inserted"),
        F.count_if(F.col("existed")).alias("updated"),
    )
    per_load = _per_load(load_runs, counts, ["inserted", "updated"])
    stored = postings.agg(F.count(F.lit(1)).alias("inserted")).select(
        F.lit(None).cast("long").alias("load_id"),
        F.lit(0).cast("long").alias("seq"),
        "inserted",
        F.lit(0).cast("long").alias("updated"),
    )
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("inserted").over(w), F.lit(0)).cast("long")
    running = per_load.unionByName(stored).withColumn("before", before)
    return running.filter(F.col("seq") > 0).select(
        "load_id",
        "inserted",
        "updated",
        (F.col("before") - F.col("updated")).alias("untouched"),
    )


def blank_overwrites(postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per committed load: known dates and companies it overwrites with a blank."""
    ev = change_events(postings, load_rows, load_runs).filter(F.col("existed"))
    counts = ev.groupBy("load_id").agg(
        F.count_if(F.col("old_posted_at").isNotNull() & F.col("new_posted_at").isNull()).alias("dates_blanked"),
        F.count_if((F.col("old_company") != "") & (F.col("new_company") == "")).alias("companies_blanked"),
    )
    return _per_load(load_runs, counts, ["dates_blanked", "companies_blanked"]).drop("seq")


# Rows per statement batch when a version is pushed to a database table.
DATABASE_BATCH_ROWS = 500


def database_sync_rows(
    postings: DataFrame, load_rows: DataFrame, load_runs: DataFrame, batch_size: int = DATABASE_BATCH_ROWS
) -> DataFrame:
    """What each committed load's new version pushes to a database table.

    For every committed load (``version`` = its place in load order), the
    postings it inserted or changed, with their values after the load and
    ``batch_no``: the statement batch of ``batch_size`` rows, in ad_id
    order, that carries the row. Updates that change nothing are not
    pushed. The batch numbering is a window per load, bounded by the load.
    """
    ev = change_events(postings, load_rows, load_runs)
    changed = F.lit(False)
    for c in VALUE_COLUMNS:
        changed = changed | ~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
    pushed = ev.filter(~F.col("existed") | changed)
    w = Window.partitionBy("load_id").orderBy("ad_id")
    return pushed.select(
        F.col("seq").alias("version"),
        "load_id",
        F.floor((F.row_number().over(w) - 1) / F.lit(batch_size)).cast("int").alias("batch_no"),
        F.when(F.col("existed"), F.lit("update")).otherwise(F.lit("insert")).alias("kind"),
        "ad_id",
        *[F.col(f"new_{c}").alias(c) for c in VALUE_COLUMNS],
        "created_at",
    )
