"""Market-report aggregates over cleaned postings.

Every function takes the cleaned postings (see ``clean_postings``) and
returns a small DataFrame. Counts are hash aggregates with map-side partial
aggregation, so a hot key (one company or city holding a large share of the
rows) is reduced to one row per task before the shuffle. Rankings are
``TakeOrderedAndProject`` plans: each task keeps its own top k and only
those rows reach the final task.

Ties in every ranking break by key, ascending in code-point order (Spark
compares strings as UTF-8 bytes, which is the same order).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.geo import REGION_WORDS, in_region
from postlake.functions.parse import as_naive, ceil_day, ntz_literal

DEFAULT_K = 15
SUMMARY_K = 10
TREND_DAYS = 90


# --------------------------------------------------------------------------
# Rankings
# --------------------------------------------------------------------------


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """Count rows per ``key`` and keep the ``k`` largest, with rank from 1.

    Order: count descending, then key ascending. The rank is attached after
    the limit, so the un-partitioned window sees at most ``k`` rows.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), key, "count")


def top_cities(cleaned: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent cities among city-level locations."""
    return top_k(cleaned.filter(F.col("geo_level") == "city"), "city", k)


def top_provinces(cleaned: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent provinces among province-level locations."""
    return top_k(cleaned.filter(F.col("geo_level") == "province"), "province", k)


def top_companies(cleaned: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent companies, ignoring postings without one."""
    return top_k(cleaned.filter(F.col("company") != ""), "company", k)


def top_titles(cleaned: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most frequent exact titles; '' is a key like any other."""
    return top_k(cleaned, "title", k)


def summary_top_cities(cleaned: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """The k most frequent cities over every geographic level."""
    return top_k(cleaned, "city", k)


def summary_top_titles(cleaned: DataFrame, k: int = SUMMARY_K) -> DataFrame:
    """The k most frequent titles (the summary's title map as rows)."""
    return top_k(cleaned, "title", k)


def top_k_per_group(df: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """For every ``group``, its ``k`` most frequent ``key`` values.

    Counting is a partial/final hash aggregate; the per-group cut is a
    ``row_number`` filter, which Spark turns into a ``WindowGroupLimit`` on
    both sides of the shuffle, so even a group with very many keys sends at
    most k rows per task.
    """
    counts = df.groupBy(group, key).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(group).orderBy(F.desc("count"), F.asc(key))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select(group, "rank", key, "count")


def top_companies_per_city(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """For every city-level city, its k companies with most postings."""
    rows = cleaned.filter((F.col("geo_level") == "city") & (F.col("company") != ""))
    return top_k_per_group(rows, "city", "company", k)


def company_city_share(cleaned: DataFrame) -> DataFrame:
    """Per company, the share of its city-level postings that each city holds.

    Only city-level rows with a non-empty company count.  The counts are a
    partial/final hash aggregate by (company, city); the company totals are
    a window over those aggregated rows, so the second shuffle moves one row
    per (company, city) pair, never the postings, and a company with a large
    share of the postings still sends one row per city it posts in.
    """
    rows = cleaned.filter((F.col("geo_level") == "city") & (F.col("company") != ""))
    counts = rows.groupBy("company", "city").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.withColumn("company_total", F.sum("count").over(Window.partitionBy("company")))
    return totals.select(
        "company", "city", "count", "company_total", (F.col("count") / F.col("company_total")).alias("share")
    )


def top_titles_per_month(cleaned: DataFrame, k: int = 3) -> DataFrame:
    """For every posting month, its k most frequent titles."""
    return top_k_per_group(cleaned.filter(F.col("month").isNotNull()), "month", "title", k)


def top_city_monthly(cleaned: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Monthly counts for each of the k top city-level cities.

    The top-k table has at most k rows, so broadcasting it is bounded.
    """
    city_rows = cleaned.filter(F.col("geo_level") == "city")
    top = top_cities(cleaned, k).select("city")
    rows = city_rows.filter(F.col("month").isNotNull()).join(F.broadcast(top), "city", "left_semi")
    return rows.groupBy("city", "month").agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------
# Counts and series
# --------------------------------------------------------------------------


def geo_level_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per geographic level that occurs."""
    return cleaned.groupBy("geo_level").agg(F.count(F.lit(1)).alias("count"))


def jobs_by_month(cleaned: DataFrame) -> DataFrame:
    """Rows per posting month ('yyyy-MM'); undated rows are left out."""
    return (
        cleaned.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_by_geo_level(cleaned: DataFrame) -> DataFrame:
    """Rows per (posting month, geographic level) that occurs."""
    return (
        cleaned.filter(F.col("month").isNotNull())
        .groupBy("month", "geo_level")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def trend_time() -> Column:
    """Posting date at midnight, or the load time when there is no date."""
    return F.coalesce(F.col("posted_at").cast("timestamp_ntz"), F.col("created_at"))


def trailing_window(df: DataFrame, as_of: dt.datetime | str, days: int) -> DataFrame:
    """Rows whose trend time is at or after ``as_of`` minus ``days``; no upper bound.

    Written as ``posted_at >= first_day OR (posted_at IS NULL AND
    created_at >= cutoff)`` rather than a filter on the coalesced value, so
    both comparisons are pushed into the Parquet scan.
    """
    cutoff = as_naive(as_of) - dt.timedelta(days=days)
    first_day = ceil_day(cutoff)
    return df.filter(
        (F.col("posted_at") >= F.lit(first_day))
        | (F.col("posted_at").isNull() & (F.col("created_at") >= ntz_literal(cutoff)))
    )


def daily_trend(cleaned: DataFrame, as_of: dt.datetime | str, days: int = TREND_DAYS) -> DataFrame:
    """Rows per calendar day of trend time over the trailing window."""
    rows = trailing_window(cleaned, as_of, days)
    return (
        rows.select(F.to_date(trend_time()).alias("day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def region_rows(cleaned: DataFrame, words: Sequence[str] = REGION_WORDS) -> DataFrame:
    """Rows whose stripped location holds one of ``words`` as a whole word."""
    return cleaned.filter(in_region(F.col("location"), words))


def daily_trend_region(
    cleaned: DataFrame, as_of: dt.datetime | str, words: Sequence[str] = REGION_WORDS, days: int = TREND_DAYS
) -> DataFrame:
    """``daily_trend`` restricted to one region; may be empty."""
    return daily_trend(region_rows(cleaned, words), as_of, days)


def rolling_7day_trend(cleaned: DataFrame, as_of: dt.datetime | str, days: int = TREND_DAYS) -> DataFrame:
    """The daily trend with a trailing seven-day total per day.

    The input is the (small) daily series: one row per day in the window.
    Missing days count as zero because the frame is a range over day numbers.
    """
    daily = daily_trend(cleaned, as_of, days).withColumn("_d", F.unix_date("day"))
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select("day", "count", F.sum("count").over(w).cast("long").alias("count_7d"))


def weekly_trend(cleaned: DataFrame) -> DataFrame:
    """Rows per calendar week (Monday start) of trend time, all history."""
    day = F.to_date(trend_time())
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return (
        cleaned.select(monday.alias("week_start"))
        .filter(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def posting_lag_days(postings: DataFrame) -> DataFrame:
    """Distribution of days from posting date to first load."""
    return (
        postings.filter(F.col("posted_at").isNotNull())
        .select(F.datediff(F.to_date("created_at"), F.col("posted_at")).alias("lag_days"))
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_new_companies(cleaned: DataFrame) -> DataFrame:
    """Per posting month: distinct companies posting, and those posting first.

    Each company's set of months is small (bounded by the history length),
    so it is gathered with a partial aggregate and expanded again; this
    avoids a window over a hot company.
    """
    rows = cleaned.filter(F.col("month").isNotNull() & (F.col("company") != ""))
    per_company = rows.groupBy("company").agg(F.collect_set("month").alias("months"))
    months = per_company.select(
        F.explode("months").alias("month"), F.array_min("months").alias("first_month")
    )
    return months.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_companies"),
        F.count_if(F.col("month") == F.col("first_month")).alias("new_companies"),
    )


# --------------------------------------------------------------------------
# Summary
# --------------------------------------------------------------------------


def _recent_count(as_of: dt.datetime, days: int) -> Column:
    """Rows whose posting date (at midnight) is at or after as_of - days."""
    first_day = ceil_day(as_of - dt.timedelta(days=days))
    return F.count_if(F.col("posted_at") >= F.lit(first_day))


def kpi_columns(as_of: dt.datetime | str) -> list[Column]:
    """total_jobs, companies_distinct, jobs_last_30_days, jobs_last_7_days."""
    as_of = as_naive(as_of)
    return [
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_distinct(F.nullif(F.col("company"), F.lit(""))).alias("companies_distinct"),
        _recent_count(as_of, 30).alias("jobs_last_30_days"),
        _recent_count(as_of, 7).alias("jobs_last_7_days"),
    ]


def region_summary_kpis(
    cleaned: DataFrame, as_of: dt.datetime | str, words: Sequence[str] = REGION_WORDS
) -> DataFrame:
    """The summary's totals and recent counts over one region's rows."""
    return region_rows(cleaned, words).agg(*kpi_columns(as_of))


def _map_of(part: int, key: str) -> Column:
    """Map key -> count from the ranking rows tagged ``part``, in rank order."""
    entries = F.sort_array(
        F.collect_list(
            F.when(F.col("part") == part, F.struct("rank", F.struct(F.col(key).alias("k"), "count").alias("e")))
        )
    )
    return F.map_from_entries(F.transform(entries, lambda x: x["e"]))


def summary_kpis(cleaned: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The report's one-row summary.

    ``generated_at`` is ``as_of`` as 'yyyy-MM-dd HH:mm:ss'. The scalar KPIs
    come from one aggregate and the two maps from the top-10 rankings. The
    three parts (one row, and at most ten rows twice) are tagged, unioned
    and folded into one row by a final aggregate, so no join is needed.
    """
    as_of = as_naive(as_of)
    kpis = cleaned.agg(*kpi_columns(as_of)).select(
        F.lit(0).alias("part"),
        "total_jobs",
        "companies_distinct",
        "jobs_last_30_days",
        "jobs_last_7_days",
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("long").alias("count"),
    )
    cities = summary_top_cities(cleaned).select(F.lit(1).alias("part"), "rank", "city", "count")
    titles = summary_top_titles(cleaned).select(F.lit(2).alias("part"), "rank", "title", "count")
    parts = kpis.unionByName(cities, allowMissingColumns=True).unionByName(titles, allowMissingColumns=True)
    return parts.agg(
        F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).alias("generated_at"),
        F.max("total_jobs").alias("total_jobs"),
        F.max("companies_distinct").alias("companies_distinct"),
        F.max("jobs_last_30_days").alias("jobs_last_30_days"),
        F.max("jobs_last_7_days").alias("jobs_last_7_days"),
        _map_of(1, "city").alias("top_cities"),
        _map_of(2, "title").alias("top_titles"),
    )


# --------------------------------------------------------------------------
# Data quality of text
# --------------------------------------------------------------------------


def text_variant_groups(cleaned: DataFrame) -> DataFrame:
    """Company names and titles that differ only in letter case or inner spacing.

    Values are normalised by full case folding and collapsing inner white
    space; a group is reported when it holds two or more distinct values.
    Rows are first counted per distinct value (a partial aggregate), so the
    folding, done in Python on Arrow batches, sees each value once.
    """
    from postlake.functions.text import fold_variant

    values = cleaned.select(
        F.explode(
            F.array(
                F.struct(F.lit("company").alias("field"), F.col("company").alias("value")),
                F.struct(F.lit("title").alias("field"), F.col("title").alias("value")),
            )
        ).alias("v")
    ).select("v.field", "v.value")
    values = values.filter((F.col("field") == "title") | (F.col("value") != ""))
    per_value = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.withColumn("norm", fold_variant(F.col("value")))
    groups = per_value.groupBy("field", "norm").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("long").alias("rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    return groups.filter(F.col("variants") >= 2).select(
        "field", "norm", "variants", "rows", F.col("top.value").alias("top_value")
    )
