"""Cleaning of stored postings for reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.functions.geo import geo_level, split_location
from postlake.functions.text import strip_text
from postlake.schemas import CLEANED_EXTRA_COLUMNS, POSTINGS_COLUMNS


def clean_postings(postings: DataFrame) -> DataFrame:
    """Strip text, split the location, classify its level and add the month.

    One output row per input row; nothing is dropped. ``title``, ``company``
    and ``location`` are stripped of Unicode white space (NULL becomes '');
    the other stored columns pass through. Appended, in order: ``city_raw``,
    ``province_raw``, ``city``, ``province``, ``geo_level`` and ``month``
    ('yyyy-MM' of ``posted_at``, NULL without a date).

    Only narrow projections are used, so Catalyst prunes unused columns and
    pushes filters on stored columns down to the scan.
    """
    stripped = postings.select(
        "ad_id",
        "source",
        strip_text("title").alias("title"),
        strip_text("company").alias("company"),
        strip_text("location").alias("location"),
        "url",
        "posted_at",
        "created_at",
    )
    parts = split_location(F.col("location"))
    with_parts = stripped.withColumns(parts)
    return with_parts.withColumns(
        {
            "geo_level": geo_level(F.col("city"), F.col("province")),
            "month": F.date_format(F.col("posted_at"), "yyyy-MM"),
        }
    ).select(*POSTINGS_COLUMNS, *CLEANED_EXTRA_COLUMNS)
