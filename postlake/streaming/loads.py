"""Streaming staged loads into the postings table as they arrive.

Each micro-batch holds whole loads: a load's records arrive together. Its committed loads go
to a ``LoadJournal`` in one commit, which also remembers them. A stream that stopped at any
point may therefore see a micro-batch again: its loads are either all there and skipped, or
none of them is and they are applied now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.plans.load import load_records
from postlake.sources.load_journal import LoadJournal
from postlake.sources.streams import read_parquet_stream


def run_upsert_stream(
    spark: SparkSession,
    load_rows_path: str,
    load_runs: DataFrame,
    postings: DataFrame,
    checkpoint: str,
    journal_root: str,
) -> DataFrame:
    """Stream the loads under ``load_rows_path`` into a journal on top of ``postings``; return the table they lead to."""
    journal = LoadJournal(spark, journal_root)
    committed = load_runs.filter("status = 'committed'")

    def each_batch(records: DataFrame, _batch_id: int) -> None:
        load_records(journal, records, committed.join(records.select("load_id").distinct(), "load_id", "left_semi"))

    query = (
        read_parquet_stream(spark, load_rows_path)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return journal.table(postings)
