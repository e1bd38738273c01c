"""Staging files: the headed six-column CSV that a fetch run hands to the loader.

The writer keeps every character of a value: quotes are doubled, values with
commas, quotes, CR or LF are quoted, and leading or trailing white space is
not trimmed. The reader takes fields by position (the header line is skipped,
its names are not used) and numbers records in file order from 1.

Each load (or run) is written as one file under ``<path>/<key>=<value>/``, so
one staging file maps to one load as the loader expects. A multi-line CSV
file cannot be split, so parallelism comes from the number of files, and the
record numbering is a window per file, which never mixes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlake.schemas import STAGED_FIELDS

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": None,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

# Positional schema of a staging file: six text fields, whatever the header says.
POSITIONAL_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(STAGED_FIELDS))])


def write_staging_csv(records: DataFrame, path: str, key: str, order: str = "row_no", mode: str = "errorifexists") -> None:
    """Write one headed CSV file per value of ``key``, records in ``order``.

    ``records`` holds ``key``, ``order`` and the six staged fields. All rows
    of one key go to one task, sorted there, so each key's file is written
    whole and in order; different keys are written in parallel. With
    ``mode="append"`` new keys are added beside the existing ones.
    """
    staged = records.select(key, order, *STAGED_FIELDS)
    (
        staged.repartition(key)
        .sortWithinPartitions(key, order)
        .drop(order)
        .write.mode(mode)
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(key)
        .csv(path)
    )


def read_staging_csv(spark: SparkSession, path: str, key: str, value: object | None = None) -> DataFrame:
    """Read staging files back by position: ``key``, ``row_no`` (file order from 1), six fields.

    A NULL that was written reads back as ''. ``key`` comes from the folder
    name. Each file is read by one task in order, so
    ``monotonically_increasing_id`` follows the file; the per-file window
    turns it into record numbers. ``value`` reads only that key's folder.
    """
    opts = {k: v for k, v in CSV_READ_OPTIONS.items() if v is not None}
    reader = spark.read.schema(POSITIONAL_SCHEMA).options(**opts)
    if value is None:
        raw = reader.csv(path)
    else:
        raw = reader.option("basePath", path).csv(f"{path.rstrip('/')}/{key}={value}")
    tagged = raw.select(
        F.col(key),
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        *[F.coalesce(F.col(f"_c{i}"), F.lit("")).alias(f) for i, f in enumerate(STAGED_FIELDS)],
    )
    w = Window.partitionBy("_file").orderBy("_pos")
    return tagged.select(
        F.col(key).cast("long").alias(key),
        F.row_number().over(w).cast("long").alias("row_no"),
        *STAGED_FIELDS,
    )


def read_staged_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files under ``<path>/file_name=<name>/``, each with its true number of fields.

    Returns ``file_name``, ``row_no`` (file order from 1), ``n_fields`` and the first six fields; those
    that a short record lacks are NULL. Spark hands the raw text of a record over
    when it does not have six fields; outside quotes, each comma in it parts two fields.
    """
    raw = "_raw_record"
    schema = T.StructType([*POSITIONAL_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in (raw, "file_name"))])
    options = {k: v for k, v in CSV_READ_OPTIONS.items() if v is not None}
    # All columns are read, since a record's length is only checked against the columns in use.
    options |= {"columnNameOfCorruptRecord": raw, "columnPruning": "false"}
    records = spark.read.schema(schema).options(**options).csv(path)
    unquoted = F.regexp_replace(raw, '"[^"]*"', "")
    n_fields = F.when(F.col(raw).isNull(), len(STAGED_FIELDS)).otherwise(F.regexp_count(unquoted, F.lit(",")) + 1)
    numbered = records.select(
        "file_name",
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        n_fields.cast("int").alias("n_fields"),
        *[F.col(f"_c{i}").alias(f) for i, f in enumerate(STAGED_FIELDS)],
    )
    in_file = Window.partitionBy("_file").orderBy("_pos")
    fields = [F.when(F.col("n_fields") > i, F.coalesce(f, F.lit(""))).alias(f) for i, f in enumerate(STAGED_FIELDS)]
    return numbered.select("file_name", F.row_number().over(in_file).cast("long").alias("row_no"), "n_fields", *fields)


def staged_file_names(spark: SparkSession, path: str) -> DataFrame:
    """The ``file_name`` of every file under ``path``, also of those without records; no content is read."""
    ddl = "path string NOT NULL, modificationTime timestamp NOT NULL, length bigint NOT NULL, content binary, file_name string"
    paths = spark.read.format("binaryFile").schema(ddl).load(path)
    return paths.select("file_name").distinct()


def staging_csv_roundtrip(spark: SparkSession, load_rows: DataFrame, path: str) -> DataFrame:
    """Write each load's distinct records as one staging file under ``path`` and read them back."""
    records = load_rows.select("load_id", "row_no", *STAGED_FIELDS).dropDuplicates(["load_id", "row_no"])
    write_staging_csv(records, path, "load_id")
    return read_staging_csv(spark, path, "load_id")
