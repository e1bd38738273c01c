"""Approximate aggregates for very large tables.

Each one states its error bound and uses mergeable sketches, so partial
results combine across tasks without gathering raw values.

Distinct counts use the HyperLogLog sketch of the DataSketches library
built into Spark (``hll_sketch_agg``) at log2 K = 16: a relative standard
error of about 0.4%, so a 2% bound holds at about five standard errors. The
sketch stays exact and small while a group holds few values, and its
partial sketches are a few kilobytes per task and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets.
HLL_LG_K = 16
# Rank accuracy of percentile estimates: error at most N / 10,000.
PERCENTILE_ACCURACY = 10_000
# Titles that the frequent-items sketch tracks.
TRACKED_TITLES = 10_000


def approx_distinct(col: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``col`` (0 when there are none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("double")


def approx_distinct_companies(cleaned: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated count of distinct non-empty companies (case-sensitive)."""
    return cleaned.agg(approx_distinct(F.nullif(F.col("company"), F.lit("")), lg_k).alias("companies_estimate"))


def approx_top_titles(cleaned: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of all postings, with their estimated counts.

    A frequent-items sketch of fixed size counts the titles, so memory and the
    data moved stay the same whatever the number of titles. Its estimates err by
    less than 0.05% of all postings; titles are kept from 5% below the share on,
    so none that reaches it is missed.
    """
    k = int(1 / (0.95 * share)) + 1
    sketch = F.expr(f"approx_top_k(title, {k}, {TRACKED_TITLES})")
    found = cleaned.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total")).select(F.explode("top").alias("t"), "total")
    return found.filter(F.col("t.count") >= F.lit(0.95 * share) * F.col("total")).select(
        F.col("t.item").alias("title"), F.col("t.count").cast("double").alias("est_count")
    )


def approx_posting_lag_quantiles(postings: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of days from posting date to first load."""
    lag = F.datediff(F.to_date("created_at"), F.col("posted_at"))
    rows = postings.filter(F.col("posted_at").isNotNull()).select(lag.alias("lag"))
    est = rows.agg(F.percentile_approx("lag", list(qs), accuracy).alias("v"), F.count(F.lit(1)).alias("n"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("lag_days"))
    return (
        est.filter(F.col("n") > 0)
        .select(F.explode(zipped).alias("z"))
        .select(F.col("z.q").alias("q"), F.col("z.lag_days").cast("int").alias("lag_days"))
    )
