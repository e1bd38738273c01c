"""Mix sources to target weights: whole documents that fill each source's word budget.

A source's target above its own size first repeats all of its documents; the
rest of the budget is a subset-sum problem over document lengths. A histogram
of exact lengths is all it needs: most of the budget is a seeded draw in which
every document is equally likely, the remainder is filled by a bounded-knapsack dynamic
program. How many documents of each length are taken is then turned into
documents by a seeded hash, so a rerun picks the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.graph import stored
from postlake.llm.words import WHITE, mix, slices

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
#: The part of a budget left to the dynamic program, in words.
EXACT_WORDS = 1 << 14
BUCKETS = 64


def word_counts(texts: pa.Array) -> np.ndarray:
    """The number of words of every text; a null has none."""
    counts = np.zeros(len(texts), np.int64)
    for first, data, bounds in slices(texts):
        inside = ~WHITE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = inside[heads]
        counts[first : first + len(bounds) - 1] = np.diff(np.searchsorted(np.flatnonzero(begins), bounds))
    return counts


def targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST_REPEATS) -> np.ndarray:
    """Share out the total size by weight, no source above ``most`` times its own size.

    What a source cannot use goes to the others by weight, until none is above.
    """
    limits, out = most * sizes.astype(float), np.zeros(len(sizes))
    open_, left = np.ones(len(sizes), bool), float(sizes.sum())
    while open_.any():
        share = left * weights / weights[open_].sum()
        over = open_ & (share > limits)
        if not over.any():
            out[open_] = share[open_]
            break
        out[over] = limits[over]
        left -= limits[over].sum()
        open_ &= ~over
    return out


def spread(counts: np.ndarray, share: float, salt: int) -> np.ndarray:
    """Draw a share of the documents, given how many there are of each length.

    Every document is as likely as any other, whether its length is common or not, and
    neighbouring lengths make up for each other's fractions.
    """
    ends = np.concatenate([[0.0], np.cumsum(counts) * share])
    whole = np.floor(ends)
    # One document is drawn in each unit of the running share, at a place given by the salt.
    place = mix(whole.astype(np.uint64) + mix(np.array([salt], np.uint64))) / 2.0**64
    return np.clip(np.diff(whole + (ends - whole > place)).astype(np.int64), 0, counts)


def _bulk(lengths: np.ndarray, counts: np.ndarray, budget: int, salt: int) -> tuple[np.ndarray, int]:
    """Draw documents until at most ``EXACT_WORDS`` of the budget are left, if possible."""
    taken, left, aside = np.zeros(len(lengths), np.int64), budget, EXACT_WORDS // 2
    for turn in range(64):
        rest = np.where((lengths > 0) & (lengths <= left), counts - taken, 0)
        if left <= EXACT_WORDS or not rest.any():
            break
        share = max(0, left - aside) / int((lengths * rest).sum())
        more = spread(rest, min(1.0, share), salt + turn)
        used = int((lengths * more).sum())
        if used <= left:
            taken, left, aside = taken + more, left - used, EXACT_WORDS // 2
        else:
            aside += used - left
    return taken, left


def _topped_up(lengths: np.ndarray, counts: np.ndarray, taken: np.ndarray, left: int, seed: int) -> np.ndarray:
    """Add documents that fill the words left as far as possible."""
    # Bounded knapsack: bit s of ``reach`` tells whether s words can be filled.
    reach, steps, full = 1, [], (1 << (left + 1)) - 1
    usable = np.flatnonzero((lengths > 0) & (lengths <= left) & (taken < counts))
    for i in np.random.default_rng(seed).permutation(usable).tolist():
        rest, part = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while rest and not reach >> left & 1:
            part = min(part, rest)
            steps.append((i, part, reach))
            reach |= reach << part * int(lengths[i]) & full
            rest, part = rest - part, part * 2
    at = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += part
            at -= part * int(lengths[i])
    return taken


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 1) -> np.ndarray:
    """How many documents of each length sum to ``budget`` words, or as close below as found."""
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    # Without a very long document that only just fits, the others may not suffice: then draw again.
    draws = []
    for attempt in range(16):
        bulk, left = _bulk(lengths, counts, budget, (seed << 16) + (attempt << 8))
        draws.append(_topped_up(lengths, counts, bulk, left, seed))
        if (lengths * draws[-1]).sum() == budget:
            break
    return max(draws, key=lambda taken: int((lengths * taken).sum()))


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 1,
) -> DataFrame:
    """How many words the mix takes of every document.

    Sources, ordered by name with null last, get ``weights`` in turn. Returns
    the id column, the source column, ``size`` (words of the document),
    ``source_size``, ``target`` (words the source should give) and ``taken``
    (words taken, repeats counted: at most three times ``size``). Texts that are
    null or empty have no words and none are taken.
    """
    spark = docs.sparkSession

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array(word_counts(batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], ["id", "source", "size"])

    sized = docs.select(F.col(id_col).cast("long"), F.col(source_col).cast("string"), F.col(text_col))
    sized = stored(spark, sized.mapInArrow(measure, "id long, source string, size long"), "sizes")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(BUCKETS)).cast("int")
    sized = sized.withColumn("bucket", bucket)
    buckets = sized.groupBy("source", "size", "bucket").count()

    def share(frame: pd.DataFrame) -> pd.DataFrame:
        named = frame.source.notna()
        frame = pd.concat([frame[named].sort_values("source", key=lambda s: s.map(lambda x: x.encode("utf-8"))), frame[~named]])
        turns = np.resize(np.array(weights, float), len(frame))
        return frame.assign(target=targets(frame.source_size.to_numpy(), turns))

    per_source = buckets.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size"))
    per_source = per_source.groupBy().applyInPandas(share, "source string, source_size long, target double")
    per_source = stored(spark, per_source, "targets")

    def plan(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("size")
        size, target = int(frame.source_size.iloc[0]), float(frame.target.iloc[0])
        whole = min(int(target // size), MOST_REPEATS) if size else 0
        counts = frame["count"].to_numpy()
        extra = fill(frame["size"].to_numpy(), counts, round(target) - whole * size, seed) if whole < MOST_REPEATS else 0 * counts
        return frame.assign(repeats=whole, extra=extra)[["source", "size", "source_size", "target", "repeats", "extra"]]

    lengths = buckets.groupBy("source", "size").agg(F.sum("count").alias("count"))
    lengths = lengths.join(per_source, lengths.source.eqNullSafe(per_source.source)).drop(per_source.source)
    plans = lengths.groupBy("source").applyInPandas(
        plan, "source string, size long, source_size long, target double, repeats long, extra long"
    )
    # Buckets of the seeded hash are taken whole, in order; only the last one is ranked.
    same = buckets.source.eqNullSafe(plans.source) & (buckets["size"] == plans["size"])
    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    quotas = buckets.join(plans, same).drop(plans.source).drop(plans["size"])
    quotas = quotas.withColumn("extra", F.col("extra") - F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    same = sized.source.eqNullSafe(quotas.source) & (sized["size"] == quotas["size"]) & (sized.bucket == quotas.bucket)
    rows = sized.join(quotas, same).drop(quotas.source).drop(quotas["size"]).drop(quotas.bucket)
    ranked = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy(F.xxhash64("id", F.lit(seed)), "id"))
    taken = F.col("size") * (F.col("repeats") + (ranked <= F.col("extra")).cast("long"))
    return rows.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", taken.alias("taken")
    )
