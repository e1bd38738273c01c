"""A postings table that grows load by load, without being rewritten.

Each commit adds one folder under the journal's root: the staged records of its loads, those
accepted apart from the quarantined ones, the batch of postings that each load brings, and
one row of counters per load. The counters are written last, and a folder counts only
once Spark has marked them complete. So a commit that broke off leaves nothing behind that is read, and
running it again starts afresh.

The table as any load left it is the seed table with the batches up to that load
applied in load order. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlake.operators.staging import collapse_batch_last, record_counts, with_validation
from postlake.operators.upsert import apply_batches
from postlake.schemas import STAGED_FIELDS
from postlake.sources.versions import SUCCESS_MARKER

COUNTERS_DDL = (
    "load_id bigint, file_name string, load_ts timestamp_ntz, source string, "
    "rows_read bigint, accepted bigint, invalid_rows bigint, invalid_dates bigint"
)
BATCH_DDL = (
    "load_id bigint, ad_id bigint, row_no bigint, source string, load_ts timestamp_ntz, "
    "title string, company string, location string, url string, posted_at date"
)
RECORDS_DDL = (
    "load_id bigint, row_no bigint, n_fields int, "
    + ", ".join(f"{f} string" for f in STAGED_FIELDS)
    + ", ad_id bigint, reason string, rejected boolean"
)


class LoadJournal:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[str]:
        """The folders of the finished commits."""
        root = self._path(self.root)
        found = [str(s.getPath().getName()) for s in self._fs.listStatus(root)] if self._fs.exists(root) else []
        return [f"{self.root}/{c}" for c in sorted(found) if self._fs.exists(self._path(f"{self.root}/{c}/loads/{SUCCESS_MARKER}"))]

    def _read(self, part: str, ddl: str) -> DataFrame:
        """One part of all commits together."""
        out = self.spark.createDataFrame([], ddl)
        paths = [f"{c}/{part}" for c in self.commits()]
        return self.spark.read.schema(ddl).parquet(*paths) if paths else out

    def loads(self) -> DataFrame:
        """One row per committed load: its file, time and source, and its counters."""
        return self._read("loads", COUNTERS_DDL)

    def quarantine(self) -> DataFrame:
        """The rejected records of all committed loads, as read, with the reason."""
        return self._read("records", RECORDS_DDL).filter("rejected").drop("rejected", "ad_id")

    def commit(self, records: DataFrame, loads: DataFrame) -> None:
        """Add loads (load_id, file_name, load_ts, source) with their staged records, all of them or none.

        The records are read once and written; batches and counters come from what was written.
        """
        out = f"{self.root}/{uuid.uuid4().hex}"
        checked = with_validation(records).withColumn("rejected", F.col("reason").isNotNull())
        columns = ["load_id", "row_no", "n_fields", *STAGED_FIELDS, "ad_id", "reason", "rejected"]
        checked.select(columns).write.partitionBy("rejected").parquet(f"{out}/records")
        staged = self.spark.read.schema(RECORDS_DDL).parquet(f"{out}/records")
        collapse_batch_last(staged.filter("NOT rejected"), loads).write.parquet(f"{out}/batch")
        counted = loads.join(record_counts(staged), "load_id", "left").na.fill(0)
        counted.select("load_id", "file_name", "load_ts", "source", "rows_read", "accepted", "invalid_rows", "invalid_dates").write.parquet(
            f"{out}/loads"
        )

    def table(self, seed: DataFrame, upto_load: int | None = None) -> DataFrame:
        """``seed`` with all committed loads applied in (load_ts, load_id) order, or those up to one of them.

        The order is found over one row per load.
        """
        order = F.row_number().over(Window.orderBy("load_ts", "load_id")).cast("long")
        loads = self.loads().select("load_id", order.alias("seq"))
        if upto_load is not None:
            last = F.max(F.when(F.col("load_id") == F.lit(upto_load), F.col("seq"))).over(Window.partitionBy())
            loads = loads.withColumn("last", last).filter("seq <= last").drop("last")
        return apply_batches(seed, self._read("batch", BATCH_DDL).join(loads, "load_id"))
