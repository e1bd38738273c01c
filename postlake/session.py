"""Session-level helpers: where checkpoints and intermediate tables go."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A session without either uses a folder in its warehouse, which all executors share too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


#: Most bytes of rows that go to a Python worker at once.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Send rows with long texts to Python workers a few megabytes at a time.

    Spark's own limit is 64 MB. A task holds a batch several times over, in the JVM and in its
    Python worker, so long texts would fill an executor. A limit that the session sets itself stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))
