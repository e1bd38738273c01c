"""Streams: final results, and restarts that must not count or apply twice."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from postlake import jobs
from postlake.operators import hits, pages
from postlake.sources.tables import read_load_runs, read_postings
from postlake.streaming import loads as stream_loads
from postlake.streaming import pages as stream_pages


def _split_by_arrival(src: str, dst_dir: str, parts: int, only: range | None = None) -> None:
    """Copy a table into ``parts`` files in received_at order, as pages land (``only`` some of them)."""
    import os

    table = pq.read_table(src).sort_by("received_at")
    os.makedirs(dst_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in only if only is not None else range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


def test_hourly_counts_survive_a_restart(spark, tables_dir, scratch):
    base = tables_dir("odd")
    landed = f"{scratch}/landed-pages"
    work = f"{scratch}/hits-per-hour"
    # Half the pages land, the stream runs and stops; the rest land and it resumes.
    _split_by_arrival(f"{base}/search_pages.parquet", landed, 4, range(0, 2))
    stream_pages.run_hits_per_hour(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=1)
    _split_by_arrival(f"{base}/search_pages.parquet", landed, 4, range(2, 4))
    resumed = stream_pages.run_hits_per_hour(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=1)
    again = stream_pages.run_hits_per_hour(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=1)
    assert sorted(resumed.collect()) == sorted(again.collect())
    facts = pages.page_result_counts(spark.read.parquet(f"{base}/search_pages.parquet"))
    assert resumed.agg(F.sum("pages")).first()[0] == facts.count()
    assert resumed.agg(F.sum("hits")).first()[0] == facts.agg(F.sum("n_results")).first()[0]


def test_first_sightings_are_emitted_once_across_restarts(spark, tables_dir, scratch):
    base = tables_dir("odd")
    landed = f"{scratch}/landed-pages-2"
    work = f"{scratch}/new-ads"
    _split_by_arrival(f"{base}/search_pages.parquet", landed, 6, range(0, 3))
    stream_pages.run_new_ads(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=2)
    _split_by_arrival(f"{base}/search_pages.parquet", landed, 6, range(3, 6))
    stream_pages.run_new_ads(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=2)
    # A lost commit log makes the last batch run again; its emissions must replace, not add.
    shutil.rmtree(f"{work}/checkpoint/commits", ignore_errors=True)
    result = stream_pages.run_new_ads(spark, landed, f"{work}/checkpoint", f"{work}/sink", files_per_trigger=2)
    batch = hits.first_sightings(spark.read.parquet(f"{base}/search_pages.parquet"))
    assert sorted(result.collect()) == sorted(batch.collect())
    assert result.groupBy("ad_id").count().filter(F.col("count") > 1).count() == 0


def test_pages_landing_weeks_late_and_in_reverse_count(spark, scratch):
    """Invented pages, one file each, the latest fetch first, with a restart half way."""
    import datetime as dt
    import os

    import pyarrow as pa

    landed, work = f"{scratch}/landed-late", f"{scratch}/late"
    os.makedirs(landed)

    def land(days) -> None:
        for day in days:
            at = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
            body = '{"results": [{"id": "7"}, {"id": "%d"}]}' % (100 + day)
            row = {"fetch_id": day, "run_id": 1, "term_id": 0, "page": 1, "fetched_at": at, "status": 200, "body": body}
            types = [("fetch_id", pa.int64()), ("run_id", pa.int64()), ("term_id", pa.int32()), ("page", pa.int32())]
            types += [("fetched_at", pa.timestamp("us", "UTC")), ("status", pa.int32()), ("body", pa.string())]
            pq.write_table(pa.Table.from_pylist([row], pa.schema(types)), f"{landed}/page-{40 - day:03d}.parquet")

    for days in ([38, 30], [19, 2]):
        land(days)
        hours = stream_pages.run_hits_per_hour(spark, landed, f"{work}/c1", f"{work}/hours", files_per_trigger=1)
        ads = stream_pages.run_new_ads(spark, landed, f"{work}/c2", f"{work}/ads", files_per_trigger=1)
    assert sorted((r["pages"], r["hits"]) for r in hours.collect()) == [(1, 2)] * 4
    assert {r["ad_id"]: r["fetch_id"] for r in ads.collect()} == {7: 2, 102: 2, 119: 19, 130: 30, 138: 38}


def test_upsert_stream_applies_each_load_once(spark, tables_dir, scratch):
    base = tables_dir("odd")
    work = f"{scratch}/upsert-stream"
    landed = f"{scratch}/landed-loads"
    table = pq.read_table(f"{base}/load_rows.parquet")
    import os

    os.makedirs(landed, exist_ok=True)
    runs = sorted(pq.read_table(f"{base}/load_runs.parquet").to_pylist(), key=lambda r: (r["load_ts"], r["load_id"]))
    ids = table.column("load_id").to_pylist()
    for i, run in enumerate(runs[:4]):
        mask = [x == run["load_id"] for x in ids]
        pq.write_table(table.filter(mask), f"{landed}/load-{i:03d}.parquet")
    args = (read_load_runs(spark, base), read_postings(spark, base), f"{work}/checkpoint", f"{work}/table")
    stream_loads.run_upsert_stream(spark, landed, *args)
    for i, run in enumerate(runs[4:], start=4):
        mask = [x == run["load_id"] for x in ids]
        pq.write_table(table.filter(mask), f"{landed}/load-{i:03d}.parquet")
    # Lose the checkpoint's record of the last batches: the journal must prevent a second application.
    shutil.rmtree(f"{work}/checkpoint/commits", ignore_errors=True)
    result = stream_loads.run_upsert_stream(spark, landed, *args)
    assert sorted(result.collect()) == sorted(jobs.replay_committed_loads(spark, base).collect())
