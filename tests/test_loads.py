"""Validation, collapsing and upserts of staged loads.

Hand-built records below are made up for the test. The replay is also
checked against a plain Python loop that applies the loads one by one.
"""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import staging, upsert
from postlake.plans.load import load_records, load_staging_folder
from postlake.schemas import POSTINGS_COLUMNS, POSTINGS_SCHEMA
from postlake.sources.load_journal import LoadJournal
from postlake.sources.staging_csv import read_staged_records, staging_csv_roundtrip
from postlake.sources.versions import VersionedTable

ROWS_SCHEMA = (
    "load_id bigint, row_no bigint, n_fields int, id string, title string, company string, "
    "location string, created string, redirect_url string"
)
RUNS_SCHEMA = "load_id bigint, file_name string, load_ts timestamp_ntz, source string, status string"


def test_reasons_apply_in_order(spark):
    rows = [
        (1, 1, 5, "1", "t", "c", "l", "", "u"),  # short row
        (1, 2, 6, " ", "t", "c", "l", "", "u"),  # blank id
        (1, 3, 6, "1.0", "t", "c", "l", "", "u"),  # decimal id
        (1, 4, 6, "x1", "", "c", "l", "", "u"),  # missing title beats the bad id
        (1, 5, 6, " +042\t", "t", "", "l", "", "u"),  # accepted, company empty
        (1, 6, 7, "7", "t", None, "l", None, "u"),  # long row, judged on six fields
        (1, 7, 6, "9223372036854775808", "t", "c", "l", "", "u"),  # out of range
        (1, 8, 6, "5", "\u00a0", "c", "l", "", "u"),  # a no-break space is not trimmed
    ]
    df = spark.createDataFrame(rows, ROWS_SCHEMA)
    got = {r["row_no"]: (r["ad_id"], r["reason"]) for r in staging.validate_staged_rows(df).collect()}
    assert got == {
        1: (None, "short_row"),
        2: (None, "missing_required"),
        3: (None, "bad_id"),
        4: (None, "missing_required"),
        5: (42, None),
        6: (7, None),
        7: (None, "bad_id"),
        8: (5, None),
    }


def test_last_record_per_id_wins_and_blanks_overwrite(spark):
    runs = spark.createDataFrame(
        [(1, "f1", dt.datetime(2026, 1, 1, 6), "board_it", "committed"), (2, "f2", dt.datetime(2026, 1, 2, 6), "board_it", "committed")],
        RUNS_SCHEMA,
    )
    rows = spark.createDataFrame(
        [
            (1, 1, 6, "42", "first", "Acme", "Roma", "2026-01-01T10:00:00Z", "u1"),
            (1, 2, 6, "042", "second", "Acme", "Roma", "2026-01-01T10:00:00Z", "u2"),
            (1, 2, 6, "042", "second", "Acme", "Roma", "2026-01-01T10:00:00Z", "u2"),
            (2, 1, 6, "+42", "third", "", "Roma", "", "u3"),
            (2, 2, 6, "43", "new", "B", "Milano", "bad", "u4"),
        ],
        ROWS_SCHEMA,
    )
    stored = spark.createDataFrame(
        [(42, "board_it", "old", "Acme", "Roma", "u0", dt.date(2025, 12, 1), dt.datetime(2025, 12, 2))], POSTINGS_SCHEMA
    )
    batch = {r["ad_id"]: r for r in staging.collapse_batch_last(rows, runs).filter(F.col("load_id") == 1).collect()}
    assert batch[42]["row_no"] == 2 and batch[42]["title"] == "second"
    final = {r["ad_id"]: r for r in upsert.replay_committed_loads(stored, rows, runs).collect()}
    assert final[42]["title"] == "third" and final[42]["company"] == "" and final[42]["posted_at"] is None
    assert final[42]["created_at"] == dt.datetime(2025, 12, 2)
    assert final[43]["created_at"] == dt.datetime(2026, 1, 2, 6) and final[43]["posted_at"] is None
    counts = {r["load_id"]: (r["rows_read"], r["accepted"], r["invalid_rows"], r["invalid_dates"]) for r in staging.load_quality_counts(rows, runs).collect()}
    assert counts == {1: (2, 2, 0, 0), 2: (2, 2, 0, 1)}
    blanks = {r["load_id"]: (r["dates_blanked"], r["companies_blanked"]) for r in upsert.blank_overwrites(stored, rows, runs).collect()}
    assert blanks == {1: (0, 0), 2: (1, 1)}


def test_upsert_paths_agree_and_repeat_is_idempotent(spark, tables_dir):
    base = tables_dir("sf0.01")
    postings = spark.read.parquet(f"{base}/postings.parquet").select(*POSTINGS_COLUMNS)
    rows = spark.read.parquet(f"{base}/load_rows.parquet")
    runs = spark.read.parquet(f"{base}/load_runs.parquet")
    load_id = jobs.first_load_id(runs)
    batch = staging.collapse_batch_last(rows.filter(F.col("load_id") == load_id), runs.filter(F.col("load_id") == load_id))
    updated = upsert.upsert_postings(postings, batch)
    replayed = upsert.apply_batches(postings, batch.withColumn("seq", F.lit(1).cast("long")))
    assert sorted(updated.collect()) == sorted(replayed.collect())
    again = upsert.upsert_postings(updated, batch)
    assert sorted(again.collect()) == sorted(updated.collect())
    keys = updated.groupBy("ad_id").count().filter(F.col("count") > 1).count()
    assert keys == 0


def _trim(v):
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v or "")


def _posted(created):
    iso = re.compile(
        r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{0,9})?)?"
        r"([Zz]|[+-]((0[0-9]|1[0-7])(:[0-5][0-9](:[0-5][0-9])?)?|18(:00(:00)?)?))$"
    )
    if not iso.match(created):
        return None
    try:
        return dt.date.fromisoformat(created[:10])
    except ValueError:
        return None


def python_replay(base):
    """Apply committed loads one at a time to a dict, the way the loader does."""
    table = {r["ad_id"]: dict(r) for r in pq.read_table(f"{base}/postings.parquet").to_pylist()}
    runs = sorted(
        (r for r in pq.read_table(f"{base}/load_runs.parquet").to_pylist() if r["status"] == "committed"),
        key=lambda r: (r["load_ts"], r["load_id"]),
    )
    records = {}
    for r in pq.read_table(f"{base}/load_rows.parquet").to_pylist():
        records.setdefault(r["load_id"], {})[r["row_no"]] = r
    for run in runs:
        for _, r in sorted(records.get(run["load_id"], {}).items()):
            f = {k: _trim(r[k]) for k in ("id", "title", "company", "location", "created", "redirect_url")}
            if r["n_fields"] < 6 or not (f["id"] and f["title"] and f["location"] and f["redirect_url"]):
                continue
            if not re.fullmatch(r"[+-]?[0-9]+", f["id"]) or not -(2**63) <= int(f["id"]) < 2**63:
                continue
            ad_id = int(f["id"])
            old = table.get(ad_id)
            table[ad_id] = {
                "ad_id": ad_id,
                "source": run["source"],
                "title": f["title"],
                "company": f["company"],
                "location": f["location"],
                "url": f["redirect_url"],
                "posted_at": _posted(f["created"]),
                "created_at": old["created_at"] if old else run["load_ts"],
            }
    return table


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_replay_matches_a_load_by_load_loop(spark, tables_dir, table_set):
    base = tables_dir(table_set)
    want = python_replay(base)
    got = {r["ad_id"]: r.asDict() for r in jobs.replay_committed_loads(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_load_laws(spark, tables_dir, table_set):
    base = tables_dir(table_set)
    quality = jobs.load_quality_counts(spark, base).collect()
    for r in quality:
        assert r["accepted"] + r["invalid_rows"] == r["rows_read"] and r["invalid_dates"] <= r["accepted"]
    reasons = {}
    for r in jobs.reject_reason_counts(spark, base).collect():
        reasons[r["load_id"]] = reasons.get(r["load_id"], 0) + r["rows"]
    assert {r["load_id"]: r["invalid_rows"] for r in quality if r["invalid_rows"]} == reasons
    stored = spark.read.parquet(f"{base}/postings.parquet").count()
    batches = {r["load_id"]: r["n"] for r in jobs.collapse_batch_last(spark, base).groupBy("load_id").agg(F.count("*").alias("n")).collect()}
    before = stored
    for r in sorted(jobs.load_change_counts(spark, base).collect(), key=lambda r: r["load_id"]):
        assert r["inserted"] + r["updated"] == batches.get(r["load_id"], 0)
        assert r["updated"] + r["untouched"] == before
        before += r["inserted"]
    assert before == jobs.replay_committed_loads(spark, base).count()


def test_database_sync_rows_follow_the_change_log(spark, tables_dir):
    base = tables_dir("sf0.01")
    sync = jobs.postings_database_sync(spark, base)
    log = {(r["load_id"], r["ad_id"], r["kind"]) for r in jobs.posting_change_log(spark, base).collect()}
    assert {(r["load_id"], r["ad_id"], r["kind"]) for r in sync.collect()} == log
    assert sync.groupBy("load_id", "batch_no").count().agg(F.max("count")).first()[0] <= 500
    last = sync.groupBy("ad_id").agg(F.max(F.struct("version", *POSTINGS_COLUMNS)).alias("s")).select("s.*").drop("version")
    final = {r["ad_id"]: tuple(r) for r in jobs.replay_committed_loads(spark, base).collect()}
    for r in last.collect():
        assert final[r["ad_id"]] == tuple(r)


def test_staging_csv_round_trip_keeps_every_character(spark, tables_dir, scratch):
    base = tables_dir("odd")
    rows = spark.read.parquet(f"{base}/load_rows.parquet")
    back = staging_csv_roundtrip(spark, rows, f"{scratch}/csv-odd")
    want = rows.dropDuplicates(["load_id", "row_no"]).select(
        "load_id", "row_no", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("id", "title", "company", "location", "created", "redirect_url")]
    )
    assert sorted(back.collect()) == sorted(want.collect())
    files = spark.read.text(f"{scratch}/csv-odd").select(F.col("_metadata.file_path").alias("f")).distinct().count()
    assert files == rows.select("load_id").distinct().count()


def test_failed_version_write_leaves_previous_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/versioned")
    table.commit(spark.range(3))
    bad = spark.range(5).select((F.lit(1) / F.when(F.col("id") < 4, F.lit(1)).otherwise(F.lit(0))).cast("int").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        table.commit(bad)
    assert table.versions() == [1]
    assert table.read().count() == 3
    assert table.commit(spark.range(4)) == 3
    assert table.read().count() == 4


def test_journal_keeps_the_table_as_every_load_left_it(spark, tables_dir, scratch):
    base = tables_dir("odd")
    runs = spark.read.parquet(f"{base}/load_runs.parquet")
    rows = spark.read.parquet(f"{base}/load_rows.parquet")
    postings = spark.read.parquet(f"{base}/postings.parquet").select(*POSTINGS_COLUMNS)
    committed = runs.filter(F.col("status") == "committed")
    journal = LoadJournal(spark, f"{scratch}/journal")
    load_records(journal, rows, committed)
    for row in committed.collect():
        expected = upsert.postings_as_of_load(postings, rows, runs, row["load_id"])
        assert sorted(journal.table(postings, row["load_id"]).collect()) == sorted(expected.collect())
    assert sorted(journal.table(postings).collect()) == sorted(upsert.replay_committed_loads(postings, rows, runs).collect())
    counts = staging.load_quality_counts(rows, committed)
    assert sorted(journal.loads().select(counts.columns).collect()) == sorted(counts.collect())
    rejected = staging.quarantine_rows(rows.join(committed, "load_id", "left_semi"))
    before = journal.quarantine().select(rejected.columns)
    assert {tuple(r) for r in before.collect()} == {tuple(r) for r in rejected.collect()}

    # Loading again adds nothing, and neither does a commit that broke off before its end.
    commits, quarantined = journal.commits(), before.count()
    load_records(journal, rows, committed)
    assert journal.commits() == commits and journal.quarantine().count() == quarantined
    rows.filter("false").write.parquet(f"{scratch}/journal/broken/records")
    assert journal.commits() == commits


def _write(folder, name, text):
    path = f"{folder}/file_name={name}"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_staging_folder_takes_field_counts_from_the_files(spark, scratch):
    """Invented records, some short, some long, with commas, quotes and line ends in their fields."""
    folder = f"{scratch}/staging-folder"
    head = "id,title,company,location,created,redirect_url\n"
    one = '1,"a, ""b""\nc",Acme,Roma,2026-01-01T00:00:00Z,u\n2,t,c\n"3","t,,","","Roma","","u","x","y,z"\n4,t,c,Roma,,\n""\n5,,,,,\n'
    _write(folder, "one.csv", head + one)
    _write(folder, "007", head + "1,later,,Roma,bad,u2\n")
    _write(folder, "none.csv", head)
    at = dt.datetime(2026, 1, 1, 6)
    loads = [("one.csv", 8, at, "board_it"), ("007", 7, at + dt.timedelta(1), "board_it"), ("none.csv", 9, at, "board_it")]
    ddl = "file_name string, load_id bigint, load_ts timestamp_ntz, source string"
    loads_df = spark.createDataFrame(loads, ddl)
    records = {(r["file_name"], r["row_no"]): (r["n_fields"], r["title"]) for r in read_staged_records(spark, folder).collect()}
    assert records == {
        ("one.csv", 1): (6, 'a, "b"\nc'), ("one.csv", 2): (3, "t"), ("one.csv", 3): (8, "t,,"), ("one.csv", 4): (6, "t"),
        ("one.csv", 5): (1, None), ("one.csv", 6): (6, ""), ("007", 1): (6, "later"),
    }
    stored = spark.createDataFrame([(1, "board_it", "old", "Old", "Roma", "u0", None, dt.datetime(2025, 12, 2))], POSTINGS_SCHEMA)
    journal = LoadJournal(spark, f"{scratch}/staging-journal")
    for _ in range(2):
        got = {r["ad_id"]: (r["title"], r["company"], r["created_at"]) for r in load_staging_folder(spark, folder, loads_df, stored, journal).collect()}
        assert got == {1: ("later", "", dt.datetime(2025, 12, 2)), 3: ("t,,", "", at)}
        assert {r["row_no"]: r["reason"] for r in journal.quarantine().collect()} == {
            2: "short_row", 4: "missing_required", 5: "short_row", 6: "missing_required",
        }
        counts = {r["load_id"]: (r["rows_read"], r["invalid_rows"], r["invalid_dates"]) for r in journal.loads().collect()}
        assert counts == {8: (6, 4, 0), 7: (1, 0, 1), 9: (0, 0, 0)} and len(journal.commits()) == 1
    more = spark.createDataFrame([*loads, ("gone.csv", 10, at, "board_it")], ddl)
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        load_staging_folder(spark, folder, more, stored, journal)


def test_rejected_records_are_quarantined_once_with_raw_fields(spark, tables_dir, scratch):
    base = tables_dir("odd")
    rows = spark.read.parquet(f"{base}/load_rows.parquet")
    staging.quarantine_staged_rows(rows, f"{scratch}/quarantined-rows")
    table = spark.read.parquet(f"{scratch}/quarantined-rows")
    rejected = staging.validate_staged_rows(rows).filter(F.col("reason").isNotNull())
    assert table.count() == rejected.count()
    assert table.groupBy("load_id", "row_no").count().filter(F.col("count") > 1).count() == 0
    raw = rows.dropDuplicates(["load_id", "row_no"])
    joined = table.join(raw, ["load_id", "row_no"], "inner")
    assert joined.count() == table.count()
    assert joined.filter(~table["title"].eqNullSafe(raw["title"])).count() == 0
