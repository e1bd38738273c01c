"""Near-duplicate texts: a set-similarity join on word shingles with token-combination prefixes.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches the threshold. The join finds every such link between different sets:

1. A fixed-size table counts, over all texts, how many hold each shingle (by
   hash bucket). Buckets far above the average hold frequent shingles.
2. All sets are ordered alike: rare shingles first, then the frequent ones by
   group. A text's prefix reaches so far that a similar text must share a
   signature in it. A rare shingle is a signature by itself; of a group of
   frequent shingles, every pair is one. A text may miss ``n // 4`` shingles of
   a similar one (at 0.75), so its prefix must hold one more rare shingle than
   that, where a group of g frequent shingles counts as g - 1.
3. Texts that share a signature are verified on their whole sets, unless 256 parity bits of
   each already show that too many of their members differ. Texts that meet on frequent
   shingles do so in large groups, so 1,024 bits of each are compared before they make a pair.

Texts with equal sets are joined once, through their least id. Within a
signature every text is first compared with an earlier one. Links found so far
form components, and only pairs between different components remain to be
verified: copies, however many, are never expanded into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.graph import MARKS, components, marked_ids, stored
from postlake.llm.words import mix, shingle_sets, words_of
from postlake.session import limit_batches

BUCKETS = 1 << 18
_BLOCK = 1 << 10
#: Of a shingle's hash, the bytes that verification compares: within a pair of texts 40 bits tell shingles apart.
BYTES = 5


def shingle_frequencies(texts: DataFrame, n: int) -> np.ndarray:
    """How many texts hold each shingle, summed by hash bucket: a table of fixed size.

    Every task counts its own texts and sends 256 blocks of counts; the blocks
    are added up one batch after another.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words in words_of(batch.column(0)):
                values, _ = shingle_sets(words, n)
                total += np.bincount((values & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        yield _blocks(range(BUCKETS // _BLOCK), total.reshape(-1, _BLOCK))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        yield _blocks(total.keys(), total.values())

    kind = "block int, counts binary"
    parts = texts.mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    out = np.zeros((BUCKETS // _BLOCK, _BLOCK), np.int64)
    for row in parts.collect():
        out[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)


def _blocks(numbers, counts) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(numbers), pa.int32()), pa.array([x.tobytes() for x in counts], pa.binary())], ["block", "counts"]
    )


def frequent_buckets(counts: np.ndarray) -> np.ndarray:
    """The buckets whose count chance alone does not explain: they hold a frequent shingle."""
    mean = counts.mean()
    return counts > mean + 8 * np.sqrt(mean) + 8


def _segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def _rank_in(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(int(sizes.sum())) - np.repeat(starts, sizes)


def prefix_signatures(
    values: np.ndarray, bounds: np.ndarray, frequent: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signatures of every set in ``values``/``bounds``: hashes, and the set each belongs to.

    For any two sets with a similarity of ``percent``/100 or more, at least one
    signature is common to both. Also tells which sets have rare shingles only
    in their prefix, so that signatures count shingles.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    budget = sizes - (percent * sizes + 99) // 100 + 1
    often = frequent[(values & np.uint64(BUCKETS - 1)).astype(np.int64)]
    rare, rare_owner = values[~often], owner[~often]
    starts, lengths = _segments(rare_owner)
    keep = _rank_in(starts, lengths) < budget[rare_owner]
    hashes, owners = [mix(rare[keep])], [rare_owner[keep]]

    n_rare = np.bincount(rare_owner, minlength=len(sizes))
    need = np.maximum(budget - n_rare, 0)
    some = often & (need[owner] > 0)
    common, common_owner = values[some], owner[some]
    scale = np.frexp(np.maximum(sizes, 1))[1] - 1
    for lower in (0, 1):
        # A text also takes part in the next smaller size class when partners can lie there.
        level = scale - lower
        joins = (level >= 0) & ((lower == 0) | (percent * sizes < (100 << scale)))
        mine = joins[common_owner]
        token, text = common[mine], common_owner[mine]
        if not len(token):
            continue
        groups = np.left_shift(np.uint64(1), level[text].astype(np.uint64))
        group = mix(token) % groups
        order = np.lexsort((token, group, text))
        token, text, group = token[order], text[order], group[order]
        starts, lengths = _segments(text * (1 << 32) + group.astype(np.int64))
        gain = lengths - 1
        run_text = text[starts]
        before = np.cumsum(gain) - gain
        first_run, runs = _segments(run_text)
        before -= np.repeat(before[first_run], runs)
        used = np.repeat(before < need[run_text], lengths)
        reached = np.zeros(len(sizes), np.int64)
        np.add.at(reached, run_text, gain)
        salt = mix(level.astype(np.uint64) + np.uint64(1))
        place, length = _rank_in(starts, lengths), np.repeat(lengths, lengths)
        for step in range(1, int(lengths.max(initial=0))):
            left = np.flatnonzero(used & (place + step < length))
            hashes.append(mix(mix(token[left]) + token[left + step] + salt[text[left]]))
            owners.append(text[left])
        # Sets whose groups do not reach the budget meet each other on single frequent shingles.
        first_text, per_text = _segments(text)
        alone = (reached < need)[text] & (_rank_in(first_text, per_text) < need[text])
        hashes.append(mix(token[alone] + salt[text[alone]] + np.uint64(7)))
        owners.append(text[alone])
    return np.concatenate(hashes), np.concatenate(owners), need == 0


def _set_digest(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that name each set: two sums over its mixed members."""
    totals = []
    for salt in (1, 2):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(salt << 60)), dtype=np.uint64)])
        totals.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
    return totals[0], totals[1]


PARITIES = ["p0", "p1", "p2", "p3"]
#: Parity bits of texts that meet on frequent shingles, where 256 are too few to tell their sets apart.
WIDE_BITS = 1024


def parities(values: np.ndarray, bounds: np.ndarray, bits: int = 256) -> np.ndarray:
    """A row of 64-bit numbers for each set: ``bits`` that tell whether an odd number of members fall on each.

    Every member that only one of two sets has changes one bit at most, so the bits in which
    two sets differ are never more than the members they do not share.
    """
    out, step = [np.zeros((0, bits // 64), np.int64)], (1 << 18) // bits
    for first in range(0, len(bounds) - 1, step):
        ends = bounds[first : first + step + 1]
        n, members = len(ends) - 1, mix(values[ends[0] : ends[-1]]) & np.uint64(bits - 1)
        place = np.repeat(np.arange(n) * bits, np.diff(ends)) + members.astype(np.int64)
        odd = (np.bincount(place, minlength=n * bits) & 1).astype(bool)
        out.append(np.packbits(odd.reshape(n, bits), axis=1).view("<i8"))
    return np.concatenate(out)


def _can_be_similar(percent: int, parts: list[str] = PARITIES) -> Column:
    """False only for sets ``l`` and ``r`` that differ in too many members to reach the similarity."""
    differ = sum(F.expr(f"bit_count(l.{p} ^ r.{p})") for p in parts)
    sizes = F.abs("l.size") + F.abs("r.size")
    return F.coalesce((100 + percent) * differ <= (100 - percent) * sizes, F.lit(True))


def _plausible(pairs: DataFrame, bits: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their parities do not rule out; far less to move than whole sets."""
    both = pairs.join(bits.alias("l"), F.col("a") == F.col("l.id")).join(bits.alias("r"), F.col("b") == F.col("r.id"))
    return both.filter(_can_be_similar(percent)).select("a", "b")


def _digests(texts: DataFrame, n: int) -> DataFrame:
    """Per text: its id, the size of its set, 128 bits that name the set and its parities, 256 and ``wide``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(1)):
                values, bounds = shingle_sets(words, n)
                ids = batch.column(0).slice(words.first, len(bounds) - 1)
                columns = [ids, pa.array(np.diff(bounds), pa.int64()), *map(pa.array, _set_digest(values, bounds))]
                columns += [pa.array(c) for c in parities(values, bounds).T]
                columns.append(pa.array(list(parities(values, bounds, WIDE_BITS)), pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, ["id", "size", "d1", "d2", *PARITIES, "wide"])

    kinds = ", ".join(f"{p} long" for p in PARITIES)
    return texts.mapInArrow(build, f"id long, size long, d1 long, d2 long, {kinds}, wide array<long>")


def _signatures(texts: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """One row per text and signature; ``size`` is the set's, negative unless all its signatures are single shingles."""
    packed = texts.sparkSession.sparkContext.broadcast(np.packbits(frequent))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = np.unpackbits(packed.value).astype(bool)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in words_of(batch.column(1)):
                values, bounds = shingle_sets(words, n)
                hashes, owners, plain = prefix_signatures(values, bounds, often, percent)
                sizes = np.where(plain, 1, -1) * np.diff(bounds)
                columns = [hashes.view(np.int64), ids[words.first + owners], sizes[owners].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "id", "size"])

    return texts.mapInArrow(build, "signature long, id long, size int")


def _least_shared(x: Column, y: Column, percent: int) -> Column:
    """How many signatures two sets of these signed sizes share at least when they are similar.

    Shingles behind both prefixes can match too, but no more than the longer rest.
    """
    both = F.ceil(F.lit(percent) * (x + y) / (100 + percent))
    rest = F.ceil(F.lit(percent) * F.greatest(x, y) / 100) - 1
    return F.when((x > 0) & (y > 0), F.greatest(both - rest, F.lit(1))).otherwise(1)


def _sets(texts: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """Id and distinct shingles, five bytes each, of at least the wanted texts."""
    marks = texts.sparkSession.sparkContext.broadcast(marked_ids(wanted))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.value[batch.column(0).to_numpy() % MARKS]))
            for words in words_of(batch.column(1)):
                values, bounds = shingle_sets(words, n)
                packed = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BYTES]).tobytes()
                data = pa.array([packed[BYTES * a : BYTES * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                ids = batch.column(0).slice(words.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([ids, data], ["id", "members"])

    return texts.mapInArrow(build, "id long, members binary")


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // BYTES, 8), np.uint8)
    wide[:, :BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, BYTES)
    return wide.view("<u8").reshape(-1)


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets reach the similarity."""
    sets = _sets(texts, pairs.select(F.explode(F.array("a", "b"))), n)
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
    both = both.join(sets.select(F.col("id").alias("a"), F.col("members").alias("x")), "a").select("a", "b", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = _unpack(batch.column(2)[i].as_py()), _unpack(batch.column(3)[i].as_py())
                merged = np.sort(np.concatenate([x, y]))
                shared = int((merged[1:] == merged[:-1]).sum())
                keep[i] = 100 * shared >= percent * (len(merged) - shared)
            yield batch.select([0, 1]).filter(pa.array(keep))

    return both.mapInArrow(compare, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 75
) -> DataFrame:
    """Group texts linked by a shingle similarity of ``percent``/100 or more.

    Returns one row per input row: the id column, ``n_shingles`` (size of the
    text's set of n-word shingles) and ``component_id`` (least id reachable by
    links). Texts without words, and null texts, have an empty set and stay
    alone; a text with fewer than n words has one shingle, the whole sequence.
    Rows that repeat an id are all returned, each with its own set size, in one
    common component; a row with a null id is returned in no component.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = frequent_buckets(shingle_frequencies(texts.select("text"), n))
    digests = stored(spark, _digests(texts, n), "digests")

    # Equal sets become one text; empty sets link with nothing.
    full = digests.filter("size > 0 AND id IS NOT NULL")
    least = full.groupBy("d1", "d2").agg(F.min("id").alias("first"))
    texts_of_id = full.groupBy("id").agg((F.min("d1") == F.max("d1")).alias("one_text"))
    copies = full.join(least, ["d1", "d2"]).filter("id > first").select("id", "first").distinct()
    copies = stored(spark, copies.join(texts_of_id, "id"), "copies")
    settled = copies.filter("one_text").select("id")

    near = texts.filter("id IS NOT NULL")
    by_signature = Window.partitionBy("signature").orderBy("id")
    shared = _signatures(near, n, percent, frequent).select(
        "signature",
        "id",
        "size",
        F.lag("id").over(by_signature).alias("previous"),
        F.lead("id").over(by_signature).alias("next"),
        F.first("id").over(by_signature).alias("first"),
        F.first("size").over(by_signature).alias("first_size"),
        F.lag("size").over(by_signature).alias("previous_size"),
    )
    shared = stored(spark, shared.filter("first < id OR next > id").drop("next"), "shared")

    # First each text against the earlier text it shares most signatures with.
    previous = F.struct(F.col("previous").alias("first"), F.col("previous_size").alias("first_size"))
    earlier = F.array(F.struct("first", "first_size"), previous)
    candidates = shared.filter("first < id").select("id", "size", F.explode(F.array_distinct(earlier)).alias("e"))
    candidates = candidates.groupBy(F.col("e.first").alias("a"), F.col("id").alias("b")).agg(
        F.count("*").alias("n"), F.first("size").alias("y"), F.first("e.first_size").alias("x")
    )
    best = candidates.filter((F.col("a") < F.col("b")) & (F.col("n") >= _least_shared(F.col("x"), F.col("y"), percent)))
    best = best.groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a"))
    best = best.join(settled, F.col("b") == F.col("id"), "left_anti")
    one_text = F.min("d1") == F.max("d1")
    bits = full.groupBy("id").agg(*[F.when(one_text, F.min(c)).alias(c) for c in ("size", *PARITIES)])
    best = stored(spark, _plausible(best.select("a", "b"), bits, percent), "candidates")
    links = stored(spark, _verified(best, near, n, percent), "links")
    joined = links.union(copies.select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = components(spark, joined)

    # Then every pair of different sets that shares signatures across components.
    once = shared.select("signature", "id", "size").join(settled, "id", "left_anti")
    placed = once.join(found, F.col("id") == F.col("node"), "left")
    placed = placed.select("signature", "id", "size", F.coalesce("component", "id").alias("component"))
    placed = stored(spark, placed, "placed")
    per_component = placed.groupBy("signature", "component").count()
    largest = per_component.groupBy("signature").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("n")
    )
    # Texts that share little more than a signature are told by their parities, before a pair is made.
    wide = full.groupBy("id").agg(F.when(one_text, F.min("wide")).alias("wide"))
    crowded = placed.filter("size < 0").select("id").distinct().join(wide, "id")
    met = placed.join(largest.filter("n > 1"), "signature").join(bits.drop("size").join(crowded, "id", "left"), "id")
    met = stored(spark, met, "met")
    left, right = met.filter("component != largest").alias("l"), met.alias("r")
    x, y = F.abs("l.size"), F.abs("r.size")
    across = left.join(
        right,
        (F.col("l.signature") == F.col("r.signature"))
        & (F.col("l.component") != F.col("r.component"))
        & ((F.col("r.component") == F.col("l.largest")) | (F.col("l.id") < F.col("r.id")))
        & (100 * F.least(x, y) >= percent * F.greatest(x, y))
        & _can_be_similar(percent)
        & _can_be_similar(percent, [f"wide[{i}]" for i in range(WIDE_BITS // 64)]),
    )
    across = across.groupBy(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b")).agg(
        F.count("*").alias("n"), F.first("l.size").alias("x"), F.first("r.size").alias("y")
    )
    across = across.filter(F.col("n") >= _least_shared(F.col("x"), F.col("y"), percent)).select("a", "b")
    more = _verified(stored(spark, across, "across"), near, n, percent)
    final = components(spark, joined.union(more))

    out = digests.select("id", "size").join(final, F.col("id") == F.col("node"), "left")
    return out.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
