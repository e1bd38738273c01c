"""Location handling: split into city and province, geographic level, region match."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.text import _col, strip_nullable

# A province-level location has a second part starting with this, any case.
PROVINCE = r"(?iu)\AProvincia di\x20"
# A country-level location has a first part starting with this, any case.
COUNTRY = r"(?iu)\AItalia"
# The default region: Rome and Lazio.
REGION_WORDS = ("Rome", "Roma", "Lazio")


def split_location(stripped_location: Column | str) -> dict[str, Column]:
    """Split a stripped location at its first comma.

    Returns ``city_raw`` and ``province_raw`` (the stripped parts; the second
    is NULL without a comma), ``city`` (= city_raw) and ``province``
    (province_raw or '').
    """
    parts = F.split(_col(stripped_location), ",", 2)
    city_raw = strip_nullable(F.get(parts, 0))
    province_raw = strip_nullable(F.get(parts, 1))
    return {
        "city_raw": city_raw,
        "province_raw": province_raw,
        "city": city_raw,
        "province": F.coalesce(province_raw, F.lit("")),
    }


def geo_level(city: Column | str, province: Column | str) -> Column:
    """'province' if the province part starts with 'Provincia di ', else
    'country' if the city part starts with 'Italia', else 'city'.

    The province rule wins, and it looks only at the part after the comma.
    """
    return (
        F.when(_col(province).rlike(PROVINCE), F.lit("province"))
        .when(_col(city).rlike(COUNTRY), F.lit("country"))
        .otherwise(F.lit("city"))
    )


def region_pattern(words: Sequence[str] = REGION_WORDS) -> str:
    """Whole-word, case-insensitive match of any of ``words``.

    A word boundary is spelled out as "not a Unicode letter, digit or '_'",
    so accented letters count as part of a word.
    """
    alts = "|".join(re.escape(w) for w in words)
    return rf"(?iu)(\A|[^\p{{L}}\p{{N}}_])({alts})([^\p{{L}}\p{{N}}_]|\z)"


def in_region(stripped_location: Column | str, words: Sequence[str] = REGION_WORDS) -> Column:
    return _col(stripped_location).rlike(region_pattern(words))
