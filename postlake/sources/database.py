"""Pushing postings versions into the relational table that dashboards read.

Spark's JDBC writer inserts in statement batches and commits per task; it
cannot upsert. A version is therefore pushed in two steps: the rows that
changed are written to a staging table with ``batchsize`` 500, and one
upsert statement then merges the staging table into the target inside a
single database transaction, so dashboards see the old version or the new
one, never a part. The statement is the database's own upsert (MySQL's
``INSERT ... ON DUPLICATE KEY UPDATE`` by default, any ``MERGE`` otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.operators.upsert import DATABASE_BATCH_ROWS
from postlake.schemas import POSTINGS_COLUMNS

# Column of the target table holding the business key.
KEY_COLUMN = "ad_id"


def mysql_upsert(target: str, staging: str, columns: list[str] = POSTINGS_COLUMNS) -> str:
    """An upsert from ``staging`` into ``target`` that keeps the target's first-load time."""
    cols = ", ".join(columns)
    updates = ", ".join(f"{c} = VALUES({c})" for c in columns if c not in (KEY_COLUMN, "created_at"))
    return f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} ON DUPLICATE KEY UPDATE {updates}"


def push_version(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    target: str,
    properties: dict[str, str],
    staging: str | None = None,
    batch_size: int = DATABASE_BATCH_ROWS,
    upsert_statement: str | None = None,
) -> None:
    """Write ``rows`` (postings columns) to a staging table, then upsert it into ``target`` in one transaction."""
    staging = staging or f"{target}_staging"
    (
        rows.select(*POSTINGS_COLUMNS)
        .write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    statement = upsert_statement or mysql_upsert(target, staging)
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_postings_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], num_partitions: int = 64
) -> DataFrame:
    """The postings table read over JDBC in ``num_partitions`` parallel ranges of ad_id.

    The key range comes from one small bounds query; each task then reads
    one slice of the range, so no single connection streams the table.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({KEY_COLUMN}) AS lo, MAX({KEY_COLUMN}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties).select(*POSTINGS_COLUMNS)
    return spark.read.jdbc(
        url,
        table,
        column=KEY_COLUMN,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions,
        properties=properties,
    ).select(*POSTINGS_COLUMNS)
