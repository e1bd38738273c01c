"""Edge cases of the column expressions, with hand-written expectations."""

from __future__ import annotations

import datetime as dt
import sys

import pytest
from pyspark.sql import functions as F

from postlake.functions import geo_level, in_region, parse_int64, parse_offset_date, split_location, strip_text, trim_field
from postlake.functions.parse import invalid_date, ntz_literal, utc_date, utc_hour_start, utc_ntz
from postlake.functions.text import casefold_rows, fold_variant

NBSP = " "


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_trim_field_removes_control_characters_and_spaces_only(spark):
    values = [None, "", "  a b  ", "\t\r\nx\x00", f"{NBSP}x{NBSP}", "\x1fy\x20", "é"]
    assert one_col(spark, values, trim_field) == ["", "", "a b", "x", f"{NBSP}x{NBSP}", "y", "é"]


def test_strip_text_removes_unicode_white_space(spark):
    values = [None, f"{NBSP}", f" {NBSP}Data Analyst\t ", "\u0085x\u001c", "​z"]
    # U+200B (zero-width space) is not white space and stays.
    assert one_col(spark, values, strip_text) == ["", "", "Data Analyst", "x", "​z"]


@pytest.mark.parametrize(
    "text, want",
    [
        ("42", 42),
        ("042", 42),
        ("+42", 42),
        ("-7", -7),
        ("9223372036854775807", 9223372036854775807),
        ("-9223372036854775808", -9223372036854775808),
        ("9223372036854775808", None),
        ("1.0", None),
        ("1e3", None),
        ("0x1F", None),
        ("1_000", None),
        ("٤٢", None),
        ("x42", None),
        ("", None),
        ("+", None),
        (" 42", None),
    ],
)
def test_parse_int64(spark, text, want):
    assert one_col(spark, [text], parse_int64) == [want]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2026-03-01T00:30:00+02:00", dt.date(2026, 3, 1)),
        ("2026-02-28T23:30:00-05:00", dt.date(2026, 2, 28)),
        ("2026-03-01T10:00:00Z", dt.date(2026, 3, 1)),
        ("2026-03-01t10:00z", dt.date(2026, 3, 1)),
        ("2026-03-01T10:00:00.123456789+01", dt.date(2026, 3, 1)),
        ("2026-03-01T10:00+18:00", dt.date(2026, 3, 1)),
        ("2026-03-01T10:00+18:30", None),
        ("2026-03-01T10:00:00", None),
        ("2026-03-01", None),
        ("2026-03-01 10:00:00Z", None),
        ("2026-02-30T10:00:00Z", None),
        ("2026-03-01T24:00:00Z", None),
        ("2026-03-01T10:00:60Z", None),
        ("26-03-01T10:00:00Z", None),
        ("", None),
    ],
)
def test_parse_offset_date(spark, text, want):
    assert one_col(spark, [text], parse_offset_date) == [want]


def test_invalid_date_flags_only_non_empty_unparsable_text(spark):
    values = ["", "2026-03-01T10:00:00Z", "2026-03-01", "garbage"]
    assert one_col(spark, values, invalid_date) == [False, False, True, True]


def test_split_location_at_first_comma(spark):
    df = spark.createDataFrame([("a, b, c",), ("Milano",), (" x ,",), (",y",)], "loc string")
    parts = split_location(F.col("loc"))
    rows = df.select(*[parts[k].alias(k) for k in ("city_raw", "province_raw", "city", "province")]).collect()
    assert [tuple(r) for r in rows] == [
        ("a", "b, c", "a", "b, c"),
        ("Milano", None, "Milano", ""),
        ("x", "", "x", ""),
        ("", "y", "", "y"),
    ]


@pytest.mark.parametrize(
    "city, province, want",
    [
        ("Fiumicino", "Provincia di Roma", "province"),
        ("Provincia di Milano", "Lombardia", "city"),
        ("Italia", "", "country"),
        ("italiano", "", "country"),
        ("ITALIA", "PROVINCIA DI Torino", "province"),
        ("Milano", "Provinciale", "city"),
        ("Roma", "provincia di", "city"),
    ],
)
def test_geo_level_follows_second_part_first(spark, city, province, want):
    df = spark.createDataFrame([(city, province)], "c string, p string")
    assert df.select(geo_level(F.col("c"), F.col("p"))).first()[0] == want


@pytest.mark.parametrize(
    "location, want",
    [
        ("Roma, Lazio", True),
        ("Fiumicino, Provincia di Roma", True),
        ("ROMA", True),
        ("rome", True),
        ("Latina (Lazio)", True),
        ("Romano di Lombardia", False),
        ("Romanello", False),
        ("Bologna, Emilia-Romagna", False),
        ("Roma_Nord", False),
        ("Roma2", False),
        ("àRoma", False),
        ("Milano", False),
    ],
)
def test_region_match_is_whole_word(spark, location, want):
    assert one_col(spark, [location], in_region) == [want]


def test_region_words_are_escaped(spark):
    df = spark.createDataFrame([("a.b",), ("axb",)], "v string")
    got = [r[0] for r in df.select(in_region(F.col("v"), ["a.b"])).collect()]
    assert got == [True, False]


def test_fold_variant_folds_case_and_inner_spacing(spark):
    values = ["ACME  S.p.A.", "Acme S.p.A.", "acme s.p.a.", "Straße"]
    assert one_col(spark, values, fold_variant) == ["acme s.p.a.", "acme s.p.a.", "acme s.p.a.", "strasse"]


def test_casefold_rows_folds_every_character_like_python(spark):
    values = [chr(i) + "aB" + chr(i) for i in range(1, sys.maxunicode + 1) if chr(i) != chr(i).casefold()] + ["Straße", "", None]
    assert one_col(spark, values, casefold_rows) == [None if v is None else v.casefold() for v in values]


def test_ntz_literal_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        # 2026-03-29 02:30 does not exist in Rome (clocks jump to 03:00).
        got = spark.range(1).select(ntz_literal(dt.datetime(2026, 3, 29, 2, 30)).alias("t")).first()["t"]
        assert got == dt.datetime(2026, 3, 29, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_utc_helpers_do_not_depend_on_session_time_zone(spark):
    instant = dt.datetime(2026, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    results = []
    for tz in ("UTC", "Asia/Tokyo", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        df = spark.createDataFrame([(instant,)], "t timestamp")
        row = df.select(utc_ntz("t").alias("n"), utc_date("t").alias("d"), F.unix_micros(utc_hour_start("t")).alias("h")).first()
        results.append((row["n"], row["d"], row["h"]))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    assert results[0][0] == dt.datetime(2026, 1, 1, 23, 30)
    assert results[0][1] == dt.date(2026, 1, 1)
    assert results[0][2] == int(dt.datetime(2026, 1, 1, 23, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
