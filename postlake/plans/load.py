"""Loading staged records and staging files into a postings table, so that any load can be repeated.

Loads go to a ``LoadJournal``: each commit keeps the accepted and the quarantined records, the
batch of postings and the counters of its loads, all or none of them. The journal
gives the table as every load left it. A load it already holds is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.sources.load_journal import LoadJournal
from postlake.sources.staging_csv import read_staged_records, staged_file_names

LOAD_COLUMNS = ["load_id", "file_name", "load_ts", "source"]


def load_records(journal: LoadJournal, load_rows: DataFrame, loads: DataFrame) -> None:
    """Commit the staged records of all ``loads`` that ``journal`` does not hold yet.

    The loads of one call are committed together; those without records are remembered too.
    """
    new = loads.select(LOAD_COLUMNS).join(journal.loads().select("load_id"), "load_id", "left_anti")
    if not new.isEmpty():
        journal.commit(load_rows.join(new.select("load_id"), "load_id", "left_semi"), new)


def load_staging_folder(
    spark: SparkSession, folder: str, loads: DataFrame, postings: DataFrame, journal: LoadJournal
) -> DataFrame:
    """Load the staging files of a folder that ``journal`` does not hold yet; return the table they lead to.

    ``loads`` names for each file (``file_name``) its ``load_id``, ``load_ts`` and ``source``; the
    files lie in ``<folder>/file_name=<name>/``. Files take effect in (load_ts, load_id) order, on
    top of ``postings``, and ``journal.table(postings, load_id)`` is the table as one of them left it.
    Loads that the journal holds are skipped, so a folder can be loaded again at any time.
    Raises FileNotFoundError, and loads nothing, if the file of any load is missing.
    """
    missing = loads.join(staged_file_names(spark, folder), "file_name", "left_anti").select("file_name")
    names = [r["file_name"] for r in missing.orderBy("file_name").limit(10).collect()]
    if names:
        raise FileNotFoundError(f"no staging file under {folder} for {', '.join(map(str, names))}")
    records = read_staged_records(spark, folder).join(loads.select("file_name", "load_id"), "file_name")
    load_records(journal, records, loads)
    return journal.table(postings)
