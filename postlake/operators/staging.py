"""Validation and typing of staged records (the rows a load reads from its file).

A staged record is identified by ``(load_id, row_no)``; a record read twice
by the same load appears twice with identical values and counts once.
Validation is computed row by row (narrow) and only the small result columns
are de-duplicated, so the wide text fields are never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.parse import invalid_date, parse_int64, parse_offset_date
from postlake.functions.text import trim_field
from postlake.schemas import STAGED_FIELDS

REASON_SHORT_ROW = "short_row"
REASON_MISSING_REQUIRED = "missing_required"
REASON_BAD_ID = "bad_id"
REQUIRED_FIELDS = ("id", "title", "location", "redirect_url")


def with_validation(load_rows: DataFrame) -> DataFrame:
    """Add trimmed fields (``t_<field>``), ``ad_id`` and ``reason``.

    Reasons apply in the order short_row (fewer than six fields),
    missing_required (empty trimmed id, title, location or redirect_url),
    bad_id (not a signed 64-bit integer). ``ad_id`` is NULL when rejected.
    """
    trimmed = {f"t_{f}": trim_field(F.col(f)) for f in STAGED_FIELDS}
    df = load_rows.withColumns(trimmed)
    parsed = parse_int64(F.col("t_id"))
    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | (F.col(f"t_{f}") == "")
    reason = (
        F.when(F.col("n_fields") < 6, F.lit(REASON_SHORT_ROW))
        .when(missing, F.lit(REASON_MISSING_REQUIRED))
        .when(parsed.isNull(), F.lit(REASON_BAD_ID))
    )
    return df.withColumn("reason", reason).withColumn(
        "ad_id", F.when(F.col("reason").isNull(), parsed)
    )


def validate_staged_rows(load_rows: DataFrame) -> DataFrame:
    """One row per distinct (load_id, row_no): its parsed ad_id or its rejection reason."""
    return (
        with_validation(load_rows)
        .select("load_id", "row_no", "ad_id", "reason")
        .dropDuplicates(["load_id", "row_no"])
    )


def quarantine_rows(load_rows: DataFrame) -> DataFrame:
    """Rejected records with their raw fields and the reason, one per (load_id, row_no).

    Only rejected records reach the de-duplication shuffle.
    """
    return (
        with_validation(load_rows)
        .filter(F.col("reason").isNotNull())
        .select("load_id", "row_no", "n_fields", *STAGED_FIELDS, "reason")
        .dropDuplicates(["load_id", "row_no"])
    )


def posted_date_parse(load_rows: DataFrame) -> DataFrame:
    """Posting date of each accepted record, in its own offset, with an invalid flag."""
    return (
        with_validation(load_rows)
        .filter(F.col("reason").isNull())
        .select(
            "load_id",
            "row_no",
            F.col("t_created").alias("created"),
            parse_offset_date(F.col("t_created")).alias("posted_at"),
            invalid_date(F.col("t_created")).alias("invalid_date"),
        )
        .dropDuplicates(["load_id", "row_no"])
    )


def accepted_records(load_rows: DataFrame) -> DataFrame:
    """Accepted records, typed: load_id, row_no, ad_id, trimmed fields, posted_at.

    Repeated copies of a record are *not* removed here: they are identical,
    so any per-key "last record" choice over them is unaffected.
    """
    return (
        with_validation(load_rows)
        .filter(F.col("reason").isNull())
        .select(
            "load_id",
            "row_no",
            "ad_id",
            F.col("t_id").alias("id_text"),
            F.col("t_title").alias("title"),
            F.col("t_company").alias("company"),
            F.col("t_location").alias("location"),
            F.col("t_redirect_url").alias("url"),
            parse_offset_date(F.col("t_created")).alias("posted_at"),
        )
    )


def collapse_batch_last(load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """One typed, stamped row per (load_id, ad_id): the accepted record with the largest row_no.

    The choice is a ``max`` over a struct led by ``row_no``: a partial
    aggregate, so a posting repeated many times within a load is reduced
    map-side before the shuffle. ``source`` and ``load_ts`` come from the
    load's run record (one small row per load).
    """
    payload = F.struct("row_no", "title", "company", "location", "url", "posted_at")
    last = (
        accepted_records(load_rows)
        .groupBy("load_id", "ad_id")
        .agg(F.max(payload).alias("w"))
    )
    runs = load_runs.select("load_id", "source", "load_ts")
    return last.join(runs, "load_id", "inner").select(
        "load_id",
        "ad_id",
        F.col("w.row_no").alias("row_no"),
        "source",
        "load_ts",
        F.col("w.title").alias("title"),
        F.col("w.company").alias("company"),
        F.col("w.location").alias("location"),
        F.col("w.url").alias("url"),
        F.col("w.posted_at").alias("posted_at"),
    )


def record_counts(load_rows: DataFrame) -> DataFrame:
    """Per load with records: records read, accepted, invalid rows and invalid dates.

    Only four narrow columns per record are de-duplicated and counted.
    """
    per_record = (
        with_validation(load_rows)
        .select(
            "load_id",
            "row_no",
            F.col("reason").isNotNull().alias("rejected"),
            (F.col("reason").isNull() & invalid_date(F.col("t_created"))).alias("bad_date"),
        )
        .dropDuplicates(["load_id", "row_no"])
    )
    return per_record.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("rejected")).alias("accepted"),
        F.count_if(F.col("rejected")).alias("invalid_rows"),
        F.count_if(F.col("bad_date")).alias("invalid_dates"),
    )


def load_quality_counts(load_rows: DataFrame, load_runs: DataFrame) -> DataFrame:
    """``record_counts`` of every load; loads without records give zeros."""
    loads = load_runs.select("load_id").distinct()
    return loads.join(record_counts(load_rows), "load_id", "left").select(
        "load_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("rows_read", "accepted", "invalid_rows", "invalid_dates")],
    )


def reject_reason_counts(load_rows: DataFrame) -> DataFrame:
    """Rejected records per (load_id, reason)."""
    return (
        validate_staged_rows(load_rows)
        .filter(F.col("reason").isNotNull())
        .groupBy("load_id", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def id_alias_groups(load_rows: DataFrame) -> DataFrame:
    """Posting ids one load received under several id texts ('42', '042', '+42').

    Grouped by (load_id, ad_id); the id texts per group are few, so the
    sorted set is gathered with a partial aggregate.
    """
    records = (
        accepted_records(load_rows)
        .select("load_id", "row_no", "ad_id", "id_text")
        .dropDuplicates(["load_id", "row_no"])
    )
    groups = records.groupBy("load_id", "ad_id").agg(
        F.array_sort(F.collect_set("id_text")).alias("id_texts"),
        F.count(F.lit(1)).alias("records"),
        F.max("row_no").alias("kept_row_no"),
    )
    return groups.filter(F.size("id_texts") >= 2)


def staged_field_profile(load_rows: DataFrame) -> DataFrame:
    """Per load and staged field: rows, nulls, blanks (empty once trimmed) and longest value.

    Each record is reduced to small per-field measures before the
    de-duplication shuffle; one aggregate computes all six fields and the
    result is unpivoted to one row per (load, field).
    """
    measures = [F.col("load_id"), F.col("row_no")]
    for f in STAGED_FIELDS:
        measures += [
            F.col(f).isNull().alias(f"{f}__null"),
            (F.col(f).isNotNull() & (trim_field(F.col(f)) == "")).alias(f"{f}__blank"),
            F.char_length(F.col(f)).alias(f"{f}__len"),
        ]
    per_record = load_rows.select(*measures).dropDuplicates(["load_id", "row_no"])
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in STAGED_FIELDS:
        aggs += [
            F.count_if(F.col(f"{f}__null")).alias(f"{f}__nulls"),
            F.count_if(F.col(f"{f}__blank")).alias(f"{f}__blanks"),
            F.max(f"{f}__len").alias(f"{f}__max"),
        ]
    per_load = per_record.groupBy("load_id").agg(*aggs)
    fields = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"{f}__nulls").alias("nulls"),
                F.col(f"{f}__blanks").alias("blanks"),
                F.col(f"{f}__max").cast("int").alias("max_chars"),
            )
            for f in STAGED_FIELDS
        ]
    )
    return per_load.select("load_id", "rows", F.explode(fields).alias("p")).select(
        "load_id", "p.field", "rows", "p.nulls", "p.blanks", "p.max_chars"
    )


def repeated_load_lines(load_rows: DataFrame) -> DataFrame:
    """Records a load read more than once, with their number of copies."""
    return (
        load_rows.groupBy("load_id", "row_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def preview_rows(load_rows: DataFrame, load_id: int, n: int = 5) -> DataFrame:
    """The first n staged records of one load, raw, before validation."""
    rows = load_rows.filter(F.col("load_id") == F.lit(load_id)).select(
        "row_no", "n_fields", *STAGED_FIELDS
    )
    return rows.dropDuplicates(["row_no"]).orderBy("row_no").limit(n)


def restart_aborted_loads(load_runs: DataFrame) -> DataFrame:
    """For each aborted load, the committed load that re-ran its file, if any.

    Loads are few relative to their rows; the match is an equi-join on the
    file name followed by a ``min`` over (load_ts, load_id) per aborted load.
    """
    aborted = load_runs.filter(F.col("status") == "aborted").select(
        F.col("load_id").alias("aborted_load_id"),
        "file_name",
        F.col("load_ts").alias("aborted_at"),
    )
    committed = load_runs.filter(F.col("status") == "committed").select(
        "file_name", F.col("load_id").alias("c_id"), F.col("load_ts").alias("c_ts")
    )
    matched = aborted.join(
        committed,
        (aborted["file_name"] == committed["file_name"]) & (committed["c_ts"] > aborted["aborted_at"]),
        "left",
    ).drop(committed["file_name"])
    best = matched.groupBy("aborted_load_id", "file_name", "aborted_at").agg(
        F.min(F.when(F.col("c_id").isNotNull(), F.struct("c_ts", "c_id"))).alias("b")
    )
    return best.select(
        "aborted_load_id",
        "file_name",
        "aborted_at",
        F.col("b.c_id").alias("rerun_load_id"),
        F.col("b").isNull().alias("needs_rerun"),
    )


def quarantine_staged_rows(load_rows: DataFrame, path: str) -> None:
    """Write the rejected records, raw fields and reason, as their own Parquet table."""
    quarantine_rows(load_rows).write.mode("errorifexists").parquet(path)
