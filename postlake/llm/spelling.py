"""Spelling variants: words one edit apart, found by a join of disjoint chunks with positional grams.

The join is asymmetric. A word gives two disjoint chunks, its first and its last
``len // 2`` code points; every word gives all its positional grams of the chunk
sizes that words of about its length have. One edit falls into at most one of the
two chunks, so the other one is a gram of the edited word, and the edit moves it by
one position at most. Chunks and grams therefore meet on equal text and length, and on
positions within one of each other; an edit distance then verifies each pair.

Half a word is selective: a chunk is shared by few words, however large the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.graph import stored

#: A word: letters A to Z of either case and the characters U+00C0 to U+00FF.
RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Distinct words a task counts before it hands its counts on.
COUNTED_AT_ONCE = 200_000


def word_counts(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often each word occurs in all texts (one string column): ``word``, ``n``.

    A-Z count as a-z. Tasks count their own words first, so a frequent word costs
    one row per task and not one per occurrence. Null and empty texts have no words.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Lower-casing bytes changes A-Z alone.
                    counts.update(RUN.findall(text.as_py().encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = texts.mapInArrow(count, "word string, n long").filter(F.char_length("word") >= min_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _chunks(word: Column) -> Column:
    """Text and position of the two disjoint chunks of a word, each half as long as the word."""
    length = F.char_length(word)
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.struct(F.substring(word, 1, half).alias("text"), F.lit(0).alias("at")),
        F.struct(F.substring(word, length - half + 1, half).alias("text"), (length - half).alias("at")),
    )


def _grams(word: Column) -> Column:
    """Text and position of all grams as long as the chunks of words up to one code point longer or shorter."""
    length = F.char_length(word)
    sizes = F.array_distinct(F.transform(F.array(length - 1, length, length + 1), lambda n: F.floor(n / 2).cast("int")))
    return F.flatten(
        F.transform(
            sizes,
            lambda size: F.transform(
                F.sequence(F.lit(0), length - size),
                lambda at: F.struct(F.substring(word, at + 1, size).alias("text"), at.alias("at")),
            ),
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of different words (column ``word``) that are one edit apart: ``a`` < ``b``.

    An edit inserts, deletes or replaces one code point. Words need two code points at least.
    """
    words = words.filter(F.char_length("word") >= 2)
    chunks = words.select(F.col("word").alias("c"), F.explode(_chunks(F.col("word"))).alias("part"))
    # The join takes equal positions: each chunk is offered at its own and at both next to it.
    chunks = chunks.select("c", F.col("part.text").alias("text"), F.explode(F.sequence(F.col("part.at") - 1, F.col("part.at") + 1)).alias("at"))
    grams = words.select(F.col("word").alias("g"), F.explode(_grams(F.col("word"))).alias("part"))
    grams = grams.select("g", F.col("part.text").alias("text"), F.col("part.at").alias("at"))
    # A pair meets in both directions; the one from the smaller word is enough.
    met = chunks.join(grams, ["text", "at"]).filter("c < g AND abs(char_length(c) - char_length(g)) <= 1")
    return met.filter(F.levenshtein("c", "g", 1) == 1).select(F.col("c").alias("a"), F.col("g").alias("b")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from every ``word`` to the last one: columns ``word``, ``root``.

    Every round doubles the steps taken, so even long chains need few rounds; each round is stored.
    """
    spark = forms.sparkSession
    now = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further")
        moved = stored(spark, moved, "forms")
        now = moved.select("word", "root")
        if moved.filter("further IS NOT NULL").isEmpty():
            return now


def spelling_variants(
    docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, dominance: int = 2
) -> DataFrame:
    """Every word of the texts with the more frequent spelling it is a variant of.

    Words have ``min_length`` code points and ``min_count`` occurrences at least. ``form``
    is the most frequent word one edit away (the first in code-point order of equally frequent
    ones), provided it occurs ``dominance`` times as often as the word; ``root`` is where
    following forms ends, the word itself without a form. Also returns ``n``, the word's
    occurrences, ``n_near``, the words one edit away, and ``form_n``, the form's occurrences.

    Null and empty texts add no words; repeated rows count each time; no texts give no rows.
    """
    spark = docs.sparkSession
    words = stored(spark, word_counts(docs.select(F.col(text_col).alias("text")), min_length, min_count), "words")
    pairs = stored(spark, near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = counted.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    found = words.join(near, "word", "left")
    is_form = -F.col("best.order") >= dominance * F.col("n")
    found = found.select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n"),
    )
    found = stored(spark, found, "word-forms")
    roots = last_forms(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
