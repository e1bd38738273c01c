"""Publishing the market report: every dataset from one snapshot and one as_of.

The stored postings are read once and cleaned into a Parquet snapshot under
the report folder. Every dataset is then computed from that snapshot, so a
load that lands while the report runs cannot make two datasets disagree, and
a lost executor re-reads the snapshot rather than recomputing the cleaning.

Written datasets:

* ``cleaned_csv/``: the 14 cleaned columns as a headed CSV, an unknown month
  written as ``NaT``;
* ``summary_csv/``: the one-row summary as a headed CSV, maps as JSON text;
* one Parquet table per ranking and series.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.functions.parse import as_naive
from postlake.operators import report
from postlake.operators.clean import clean_postings

UNKNOWN_MONTH = "NaT"

RANKINGS_AND_SERIES = (
    "top_cities",
    "top_provinces",
    "top_companies",
    "top_titles",
    "jobs_by_month",
    "daily_trend",
    "daily_trend_region",
)

DATASETS = ("cleaned", "summary", *RANKINGS_AND_SERIES)

CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def report_datasets(cleaned: DataFrame, as_of: dt.datetime | str) -> dict[str, DataFrame]:
    """The report's datasets over one cleaned frame at one as_of (lazy)."""
    return {
        "summary": report.summary_kpis(cleaned, as_of),
        "top_cities": report.top_cities(cleaned),
        "top_provinces": report.top_provinces(cleaned),
        "top_companies": report.top_companies(cleaned),
        "top_titles": report.top_titles(cleaned),
        "jobs_by_month": report.jobs_by_month(cleaned),
        "daily_trend": report.daily_trend(cleaned, as_of),
        "daily_trend_region": report.daily_trend_region(cleaned, as_of),
    }


def cleaned_for_csv(cleaned: DataFrame) -> DataFrame:
    """The cleaned rows as exported: month NULL written as 'NaT'."""
    return cleaned.withColumn("month", F.coalesce(F.col("month"), F.lit(UNKNOWN_MONTH)))


def summary_for_csv(summary: DataFrame) -> DataFrame:
    """The summary row as exported: the two maps as JSON text."""
    return summary.withColumns({"top_cities": F.to_json("top_cities"), "top_titles": F.to_json("top_titles")})


def publish_market_report(
    spark: SparkSession, postings: DataFrame, out_dir: str, as_of: dt.datetime | str | None = None
) -> DataFrame:
    """Write every report dataset under ``out_dir`` and return (dataset, rows).

    ``as_of`` defaults to the local time now. Row counts come from the
    written Parquet footers, so counting does not scan the data again.
    """
    as_of = dt.datetime.now().replace(microsecond=0) if as_of is None else as_naive(as_of)
    out = out_dir.rstrip("/")
    clean_postings(postings).write.mode("errorifexists").parquet(f"{out}/cleaned")
    snapshot = spark.read.parquet(f"{out}/cleaned")
    counts = {"cleaned": spark.read.parquet(f"{out}/cleaned").count()}

    datasets = report_datasets(snapshot, as_of)

    def export_cleaned() -> None:
        cleaned_for_csv(snapshot).write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out}/cleaned_csv")

    def export_summary() -> int:
        datasets["summary"].write.mode("errorifexists").parquet(f"{out}/summary")
        written = spark.read.parquet(f"{out}/summary")
        summary_for_csv(written).coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(
            f"{out}/summary_csv"
        )
        return written.count()

    def write_table(name: str) -> int:
        datasets[name].write.mode("errorifexists").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}").count()

    # The datasets are independent small jobs over the same snapshot; the
    # scheduler runs them side by side.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        cleaned_job = pool.submit(export_cleaned)
        summary_job = pool.submit(export_summary)
        table_jobs = {name: pool.submit(write_table, name) for name in RANKINGS_AND_SERIES}
        cleaned_job.result()
        counts["summary"] = summary_job.result()
        counts.update({name: job.result() for name, job in table_jobs.items()})
    return spark.createDataFrame([(name, int(counts[name])) for name in DATASETS], "dataset string, rows bigint")
