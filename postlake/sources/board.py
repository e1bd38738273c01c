"""Fetching search pages from a job board as a Spark data source, and reading landed pages.

``board_source(fetch)`` builds a Python data source that walks each search
term's result pages in its own input partition: page 1 upward, stopping
after the first page whose ``results`` is empty, null or missing, at the
term's page cap, or after a failed (non-200) fetch. Each request is one row
in the ``search_pages`` layout, so everything downstream (cut-offs, walks,
ingest) reads fetched and landed pages alike.

``fetch(query, country, page, results_per_page) -> (status, body)`` does the
HTTP call; credentials stay inside it and never reach options, rows or logs.
Terms run in parallel, so the pause after a non-empty page is multiplied by
the number of terms to keep the board's overall request rate.

Pages landed as files (one JSON body per file) are read with
``read_landed_pages``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEARCH_PAGES_DDL = (
    "fetch_id bigint, run_id bigint, term_id int, query string, country string, page int, "
    "fetched_at timestamp, received_at timestamp, status int, body string"
)

Fetch = Callable[[str, str, int, int], tuple[int, str | None]]


def board_source(fetch: Fetch, name: str = "board_search"):
    """A data source class, registered under ``name``, that fetches pages with ``fetch``.

    Options: ``terms`` (JSON list of objects with term_id, query and
    max_pages), ``run_id``, ``country`` (default ``it``),
    ``results_per_page`` (default 50) and ``pause_seconds`` (default 0.2,
    for the board as a whole).
    """
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class TermPartition(InputPartition):
        def __init__(self, term: dict, n_terms: int):
            super().__init__(term["term_id"])
            self.term = term
            self.n_terms = n_terms

    class BoardReader(DataSourceReader):
        def __init__(self, options: dict):
            self.terms = json.loads(options["terms"])
            self.run_id = int(options["run_id"])
            self.country = options.get("country", "it")
            self.per_page = int(options.get("results_per_page", "50"))
            self.pause = float(options.get("pause_seconds", "0.2"))

        def partitions(self) -> Sequence[InputPartition]:
            return [TermPartition(t, len(self.terms)) for t in self.terms]

        def read(self, partition):
            import datetime as dt
            import hashlib
            import time

            term = partition.term
            for page in range(int(term.get("start_page") or 1), int(term["max_pages"]) + 1):
                status, body = fetch(term["query"], self.country, page, self.per_page)
                now = dt.datetime.now(dt.timezone.utc)
                key = f"{self.run_id}/{term['term_id']}/{page}/{now.isoformat()}".encode()
                fetch_id = int.from_bytes(hashlib.sha256(key).digest()[:8], "big") >> 1
                yield (fetch_id, self.run_id, int(term["term_id"]), term["query"], self.country, page, now, now, int(status), body)
                if status != 200:
                    return
                try:
                    results = json.loads(body).get("results") if body else None
                except (ValueError, AttributeError):
                    return
                if not results:
                    return
                time.sleep(self.pause * partition.n_terms)

    class BoardSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SEARCH_PAGES_DDL

        def reader(self, schema):
            return BoardReader(self.options)

    return BoardSource


def fetch_run(
    spark: SparkSession,
    fetch: Fetch,
    search_terms: DataFrame,
    run_id: int,
    country: str = "it",
    results_per_page: int = 50,
    pause_seconds: float = 0.2,
    start_pages: dict[int, int] | None = None,
) -> DataFrame:
    """Fetch one run over the active terms; one row per request, in the ``search_pages`` layout.

    ``start_pages`` resumes a stopped run: it names the unfinished terms and the
    page at which each goes on; other terms are not fetched.
    """
    source = board_source(fetch)
    spark.dataSource.register(source)
    terms = [
        {"term_id": int(r["term_id"]), "query": r["query"], "max_pages": int(r["max_pages"])}
        | ({"start_page": start_pages[int(r["term_id"])]} if start_pages else {})
        for r in search_terms.filter(F.col("active")).orderBy("term_id").collect()
        if start_pages is None or int(r["term_id"]) in start_pages
    ]
    return (
        spark.read.format(source.name())
        .option("terms", json.dumps(terms))
        .option("run_id", str(run_id))
        .option("country", country)
        .option("results_per_page", str(results_per_page))
        .option("pause_seconds", str(pause_seconds))
        .load()
    )


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages landed as one JSON body per file under ``run_id=/term_id=/page=`` folders.

    The fetch status is 200 for every landed body; fetch and landing times
    are the file's modification time.
    """
    files = spark.read.option("wholetext", "true").text(path)
    file_path = F.col("_metadata.file_path")
    landed = F.col("_metadata.file_modification_time")

    def part(key: str):
        return F.regexp_extract(file_path, rf"{key}=([0-9]+)", 1).cast("long")

    return files.select(
        F.xxhash64(file_path).alias("fetch_id"),
        part("run_id").alias("run_id"),
        part("term_id").cast("int").alias("term_id"),
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("string").alias("country"),
        part("page").cast("int").alias("page"),
        landed.alias("fetched_at"),
        landed.alias("received_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("body"),
    )
