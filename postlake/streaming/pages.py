"""Streams over landed search pages: hourly fetch counts and first sightings of ads.

Pages may land in any order and any time after their fetch. Both streams
therefore keep no state and no watermark: each micro-batch writes compact
rows into its own ``batch_id`` folder, replacing it when the batch is
replayed, and reading the sink combines them. Late pages count like all
others, and the result does not depend on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.hits import valid_ad_id
from postlake.operators.pages import HTTP_OK, explode_results, parse_body
from postlake.sources.streams import path_exists, read_parquet_stream

FETCH_SCHEMA = "fetch_id bigint, term_id int, hour timestamp, n_results int, failed boolean"
SIGHTING = ["fetched_at", "fetch_id", "pos", "run_id", "term_id"]
SIGHTING_SCHEMA = (
    "ad_id bigint, s struct<fetched_at:timestamp,fetch_id:bigint,pos:int,run_id:bigint,term_id:int>"
)


def fetch_rows(pages: DataFrame) -> DataFrame:
    """One compact row per landed page: its hour, results and whether it failed."""
    results = parse_body(F.col("body"))["results"]
    return pages.select(
        "fetch_id",
        "term_id",
        F.date_trunc("hour", "fetched_at").alias("hour"),
        F.coalesce(F.size(results), F.lit(0)).alias("n_results"),
        (F.col("status") != HTTP_OK).alias("failed"),
    )


def sightings(pages: DataFrame) -> DataFrame:
    """Each valid ad id on each usable fetch, with its position."""
    results = parse_body(F.col("body"))["results"]
    usable = pages.filter(F.col("status") == HTTP_OK)
    ads = explode_results(usable.select("fetch_id", "run_id", "term_id", "fetched_at", results.alias("results")))
    return ads.select(valid_ad_id().alias("ad_id"), *SIGHTING).filter(F.col("ad_id").isNotNull())


def least_sightings(pages: DataFrame) -> DataFrame:
    """Per ad: its earliest sighting on the given pages."""
    return sightings(pages).groupBy("ad_id").agg(F.min(F.struct(*SIGHTING)).alias("s"))


def _run(pages: DataFrame, rows: Callable[[DataFrame], DataFrame], checkpoint: str, sink: str) -> None:
    """Write ``rows`` of everything landed since the last run, one folder per micro-batch."""

    def write(df: DataFrame, batch_id: int) -> None:
        rows(df).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (
        pages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _written(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(sink).drop("batch_id")


def run_hits_per_hour(
    spark: SparkSession, pages_path: str, checkpoint: str, sink_root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the fetch stream over everything landed so far and return the hourly counts."""
    sink = sink_root.rstrip("/")
    _run(read_parquet_stream(spark, pages_path, files_per_trigger), fetch_rows, checkpoint, sink)
    return hourly_counts(_written(spark, sink, FETCH_SCHEMA))


def hourly_counts(fetches: DataFrame) -> DataFrame:
    """Per (term_id, UTC hour): distinct fetches, their results and failed fetches."""
    return (
        fetches.dropDuplicates(["fetch_id"])
        .groupBy("term_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.sum("n_results").alias("hits"),
            F.count_if(F.col("failed")).alias("failures"),
        )
    )


def run_new_ads(
    spark: SparkSession, pages_path: str, checkpoint: str, sink_root: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the first-sighting stream and return one row per ad_id at its first sighting so far."""
    sink = sink_root.rstrip("/")
    _run(read_parquet_stream(spark, pages_path, files_per_trigger), least_sightings, checkpoint, sink)
    first = _written(spark, sink, SIGHTING_SCHEMA).groupBy("ad_id").agg(F.min("s").alias("s"))
    return first.select(
        "ad_id",
        F.col("s.fetched_at").alias("first_seen_at"),
        F.col("s.fetch_id").alias("fetch_id"),
        F.col("s.run_id").alias("run_id"),
        F.col("s.term_id").alias("term_id"),
    )
