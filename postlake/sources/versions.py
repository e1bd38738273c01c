"""Versioned tables: each load writes a new, immutable version of a table.

A table lives under one folder; version ``n`` is the Parquet dataset in
``<root>/v<n>``. A version counts as committed once Spark's job commit has
written its ``_SUCCESS`` marker, which happens only after every task's output
was moved into place. A failed or interrupted write therefore leaves a
folder without the marker, which readers ignore, and the previous version
stays readable. Readers always resolve the latest committed version.

Writers are assumed to be one at a time per table (one loader), as with the
single transaction per load this replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "v"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _version_dirs(self) -> list[tuple[int, str]]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[1:].isdigit():
                found.append((int(name[1:]), f"{self.root}/{name}"))
        return sorted(found)

    def versions(self) -> list[int]:
        """Numbers of the committed versions, ascending."""
        return [n for n, path in self._version_dirs() if self._fs.exists(self._path(f"{path}/{SUCCESS_MARKER}"))]

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:08d}"

    def latest(self) -> int | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def read(self, version: int | None = None) -> DataFrame:
        """The given committed version, or the latest one."""
        v = self.latest() if version is None else version
        if v is None or v not in self.versions():
            raise FileNotFoundError(f"no committed version {version if version is not None else ''} under {self.root}")
        return self.spark.read.parquet(self.path(v))

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        The number is past every existing folder, committed or not, so a
        failed attempt is never overwritten or mistaken for a version.
        """
        existing = self._version_dirs()
        n = (existing[-1][0] + 1) if existing else 1
        df.write.mode("errorifexists").parquet(self.path(n))
        return n
