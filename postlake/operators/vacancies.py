"""What the stored postings say about the vacancies behind them: reposts and demand for job profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.text import fold_variant_rows

#: Days without a posting after which the next one is a new vacancy.
REPOST_DAYS = 30
#: A word: letters and decimal digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def reposted_vacancies(cleaned: DataFrame, days: int = REPOST_DAYS) -> DataFrame:
    """Postings that share their vacancy with others, with the vacancy's least id, size and first date.

    Postings of one company, title and city (letter case and inner spacing aside) belong to the
    same vacancy as long as no gap between their dates exceeds ``days``.

    A vacancy depends only on the dates that occur, so the postings are first reduced to one row
    per group and date. A group then has at most one row per day, however often it posts, and
    the postings themselves are only joined to the dates that belong to a repost. Those dates
    grow with the table, so the join is a merge join: it never gathers them on the driver.
    """
    # Folding names its text several times; inside ``transform`` each text is still cleaned only once.
    folded = F.transform(F.array("company", "title", "city"), fold_variant_rows)
    rows = cleaned.filter("company != '' AND title != ''").select(
        "ad_id",
        F.sha2(F.to_json(folded), 256).alias("vacancy"),
        F.coalesce("posted_at", F.to_date("created_at")).alias("date"),
    )
    dates = rows.groupBy("vacancy", "date").agg(F.count("*").alias("n"), F.min("ad_id").alias("least"))
    in_order = Window.partitionBy("vacancy").orderBy("date")
    new = F.coalesce(F.datediff("date", F.lag("date").over(in_order)) > days, F.lit(True))
    dates = dates.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(in_order))
    whole = Window.partitionBy("vacancy", "part")
    found = dates.select(
        "vacancy",
        "date",
        F.min("least").over(whole).alias("vacancy_id"),
        F.sum("n").over(whole).alias("ads"),
        F.min("date").over(whole).alias("first_date"),
    )
    reposts = found.filter("ads > 1").hint("merge")
    return rows.join(reposts, ["vacancy", "date"]).select("ad_id", "vacancy_id", "ads", "first_date")


def word_set(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"({WORD})"))
    return F.array_distinct(F.transform(words, F.lower))


def profile_demand(cleaned: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per search term and month, the postings whose title holds every word of the term, and their share.

    Titles are looked up through an inverted index: each profile is filed under its rarest
    word, titles meet only the profiles filed under one of their own words, and the
    other words are then checked. Equal titles of a month are counted first and matched once.
    """
    titles = cleaned.filter("month IS NOT NULL").groupBy("month", "title").agg(F.count("*").alias("n"))
    titles = titles.select("month", "n", word_set(F.col("title")).alias("words"))
    profiles = search_terms.select("term_id", "query", word_set(F.col("query")).alias("wanted"))

    per_word = profiles.select("term_id", F.explode("wanted").alias("word"))
    frequency = titles.select(F.explode("words").alias("word"), "n")
    frequency = frequency.join(per_word.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("n").alias("n"))
    rarest = (
        per_word.join(frequency, "word", "left")
        .groupBy("term_id")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("rarest"))
        .select("term_id", F.col("rarest.word").alias("word"))
    )
    filed = profiles.join(rarest, "term_id")
    met = titles.select("month", "n", "words", F.explode("words").alias("word")).join(filed, "word")
    matched = met.filter(F.size(F.array_except("wanted", "words")) == 0)
    counts = matched.groupBy("term_id", "query", "month").agg(F.sum("n").alias("count"))
    months = titles.groupBy("month").agg(F.sum("n").alias("all"))
    return counts.join(months, "month").select("term_id", "query", "month", "count", (F.col("count") / F.col("all")).alias("share"))
