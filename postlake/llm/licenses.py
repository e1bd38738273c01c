"""Licence texts in a corpus, found by the digest of their canonical form.

Two wordings of a licence differ in case, punctuation, white space, copyright
lines and a few equivalent spellings. The canonical form drops or unifies these, so
one digest stands for all of them. A document is looked up as a whole, by
paragraph and by line; every lookup compares an entire text, never a part.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.license_texts import FULL_TEXT_DIGESTS, LICENSE_NAMES, NOTICES, SHORT_TEXTS

#: Spellings that count as the same, applied in this order to the canonical words.
EQUIVALENTS = (
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("v1", "version 1"),
    ("v2", "version 2"),
    ("v3", "version 3"),
    ("http", "https"),
    ("noncommercial", "non commercial"),
    ("sub license", "sublicense"),
    ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owner"),
    ("copyright owners", "copyright owner"),
    ("merchantibility", "merchantability"),
)
#: A line that names the copyright owner or reserves rights, in lower case.
COPYRIGHT_LINE = r"(?m)^[^a-z\n]*(?:copyright[ \t]*(?:\(c\)|©|[0-9<\[])|\(c\)|©|all rights reserved)[^\n]*$"
#: Runs of anything but letters, digits and line ends.
BETWEEN_WORDS = r"[^a-z0-9\n\u00c0-\u1fff\u2c00-\uffff]+"


def canonical_lines(text: Column) -> Column:
    """Lower-cased words without copyright lines and punctuation; line ends stay."""
    low = F.lower(text)
    marked = low.contains("copyright") | low.contains("(c)") | low.contains("©") | low.contains("all rights reserved")
    return F.regexp_replace(F.when(marked, F.regexp_replace(low, COPYRIGHT_LINE, " ")).otherwise(low), BETWEEN_WORDS, " ")


def lines_digest(lines: Column) -> Column:
    """The digest of canonical lines: one text, with equivalent spellings unified and spaces dropped."""
    words = F.concat(F.lit(" "), F.replace(lines, F.lit("\n"), F.lit(" ")), F.lit(" "))
    for _ in range(3):
        words = F.replace(words, F.lit("  "), F.lit(" "))
    for spelling, common in EQUIVALENTS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.sha2(F.replace(words, F.lit(" "), F.lit("")), 256)


def digest(text: Column) -> Column:
    """The digest that all wordings of a licence text share."""
    return lines_digest(canonical_lines(text))


def published_forms(license_id: str, body: str) -> list[str]:
    """A short licence text as files carry it: with or without a title, its conditions numbered or not."""
    names = LICENSE_NAMES[license_id]
    titles = ["", *names, *(f"{name} ({license_id})" for name in names)]
    titles += [f"The {title}" for title in titles[1:]]
    bodies = dict.fromkeys([body, re.sub(r"(?m)^\d\. ", "", body)])
    return [f"{title}\n{text}" for title in titles for text in bodies]


def known_licenses(spark: SparkSession) -> DataFrame:
    """The catalogue: one row for each known digest, with ``license_id`` and ``kind`` (text or notice)."""
    rows = [(name, "text", text) for name, body in SHORT_TEXTS.items() for text in published_forms(name, body)]
    for license_id, names in LICENSE_NAMES.items():
        rows += [(license_id, "notice", notice.format(name)) for name in names for notice in NOTICES]
    texts = spark.createDataFrame(rows, "license_id string, kind string, text string")
    listed = [(name, "text", value) for value, name in FULL_TEXT_DIGESTS.items()]
    whole = spark.createDataFrame(listed, "license_id string, kind string, digest string")
    known = texts.select("license_id", "kind", digest(F.col("text")).alias("digest")).union(whole)
    return known.groupBy("digest").agg(F.min("license_id").alias("license_id"), F.max("kind").alias("kind"))


def license_matches(
    docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The licences each document holds as its whole text, a paragraph or a line.

    Returns the id column, ``license_id``, ``kind`` and ``whole_text`` (the
    licence is all there is), one row per id and licence found. Documents without
    a licence, null and empty texts return nothing; rows that repeat an id are
    reported together.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    rows = docs.filter(F.col(text_col).isNotNull()).select(id_col, canonical_lines(F.col(text_col)).alias("lines"))
    lines = F.col("lines")
    parts = F.array_distinct(F.concat(F.array(lines), F.split(lines, "\n ?\n"), F.split(lines, "\n")))
    rows = rows.select(id_col, F.posexplode(parts).alias("place", "part"))
    found = rows.withColumn("digest", lines_digest(F.col("part"))).join(F.broadcast(known), "digest")
    return found.groupBy(id_col, "license_id", "kind").agg(F.max(F.col("place") == 0).alias("whole_text"))
