"""Near copies by SimHash, found with fuzzy hashing: segments of fingerprints decoded by the Golay code.

A text's fingerprint has 64 bits; texts link when at most four of them differ.

The 23-bit Golay code has 4,096 codewords, and every value lies within three bits of one of them.
The codewords within four bits of a value, one to six, are its keys: two values that
differ in at most two bits always share a key, since the codeword nearest to the value halfway
between them is within four bits of both. A fingerprint is cut into three segments, each
padded to 23 bits. Four errors fall on three segments in one of two ways:

* One segment is equal and another differs in two bits at most. The equal segment's value
  together with a key of the other one is common to both fingerprints.
* Two segments differ in one bit each and the third in two at most. Then the codewords nearest
  to one fingerprint's two segments are among the keys of the other's, and the third segments
  share a key: one combination of three keys is common.

Fingerprints that meet on a combined key are compared bit by bit: each one first with two of
those it meets. What that links forms components, and only fingerprints of different
components still have to be compared. So a large group of near copies, whose
members meet on many keys, is not expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.graph import components, stored

SEED = 42
#: The lowest bit and the length of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: The Golay code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
CHECK_BITS = 11
MOST_KEYS = 6


def _check_bits() -> np.ndarray:
    """The remainder of each 12-bit message, shifted by 11, on division by the generator."""
    rest = np.arange(1 << 12) << CHECK_BITS
    for bit in range(22, CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ GENERATOR << (bit - CHECK_BITS), rest)
    return rest


_CHECKS = _check_bits()


def _errors_by_syndrome() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits that cause it: the lightest first, then -1."""
    errors = np.full((1 << CHECK_BITS, MOST_KEYS), -1)
    filled = np.zeros(1 << CHECK_BITS, int)
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            syndrome = _CHECKS[error >> CHECK_BITS] ^ (error & (1 << CHECK_BITS) - 1)
            errors[syndrome, filled[syndrome]] = error
            filled[syndrome] += 1
    return errors


_ERRORS = _errors_by_syndrome()


def segment_keys(values: np.ndarray) -> np.ndarray:
    """The numbers of the codewords within four bits of each 23-bit value: the nearest first, then -1."""
    errors = _ERRORS[_CHECKS[values >> CHECK_BITS] ^ (values & (1 << CHECK_BITS) - 1)]
    return np.where(errors < 0, -1, (values[:, None] ^ errors) >> CHECK_BITS)


def combined_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of every fingerprint: the keys, the fingerprint each belongs to, and whether it is a narrow one.

    Of two fingerprints within four bits, each one's narrow keys have one in common with all keys of the other.
    """
    at = np.arange(len(fingerprints))
    values = [(fingerprints >> np.uint64(low) & np.uint64((1 << n) - 1)).astype(np.int64) for low, n in SEGMENTS]
    near = [segment_keys(v) for v in values]
    keys, owners, narrow = [], [], []
    for number, (equal, other) in enumerate(permutations(range(3), 2)):
        for turn in range(MOST_KEYS):
            code = near[other][:, turn]
            some = code >= 0
            keys.append((number + 1 << 60 | values[equal] << 12 | code)[some])
            owners.append(at[some])
            narrow.append(np.ones(some.sum(), bool))
    for turns in product(range(MOST_KEYS), repeat=3):
        codes = [n[:, turn] for n, turn in zip(near, turns, strict=True)]
        some = (codes[0] >= 0) & (codes[1] >= 0) & (codes[2] >= 0)
        keys.append((codes[0] << 24 | codes[1] << 12 | codes[2])[some])
        owners.append(at[some])
        narrow.append(np.full(some.sum(), sum(turn > 0 for turn in turns) <= 1))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(narrow)


def fingerprint(text: str | None, n: int = 4) -> int:
    """The SimHash of a text's n-word shingles, repeats included; zero without words.

    Words lie between white space (U+0009 to U+000D and the space) and A-Z count as a-z.
    A shingle is its words joined by single spaces; fewer than n words are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)
    spans = zip(starts[: max(1, len(starts) - n + 1)].tolist(), ends[min(n, len(ends)) - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    votes = sum(
        np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for part in np.array_split(hashes, len(hashes) // 100_000 + 1)
    )
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, n: int = 4) -> DataFrame:
    """Id and fingerprint (as a signed number) of every row of id and text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(text.as_py(), n) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])

    return texts.mapInArrow(build, "id long, mark long")


def _keyed(marks: DataFrame) -> DataFrame:
    """One row for each fingerprint (column ``mark``) and combined key."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for part in np.array_split(own, len(own) // 2000 + 1):
                keys, owners, narrow = combined_keys(part.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[owners]), pa.array(narrow)], ["key", "mark", "narrow"])

    return marks.mapInArrow(build, "key long, mark long, narrow boolean")


def _close(a: Column, b: Column, most: int = 4) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= most


def close_fingerprints(marks: DataFrame) -> DataFrame:
    """Groups of different fingerprints (column ``mark``) that links of at most four bits connect.

    Returns ``node`` and ``component``, the group's least fingerprint, for all that have a link.
    """
    spark = marks.sparkSession
    by_key = Window.partitionBy("key").orderBy("mark")
    met = _keyed(marks).select(
        "key",
        "mark",
        "narrow",
        F.lag("mark").over(by_key).alias("previous"),
        F.first("mark").over(by_key).alias("first"),
        F.lead("mark").over(by_key).alias("next"),
    )
    # Hardly any key is shared, so little is left of the many rows.
    met = stored(spark, met.filter("previous IS NOT NULL OR next IS NOT NULL").drop("next"), "shared-keys")
    pairs = met.filter("previous IS NOT NULL").select("mark", F.explode(F.array("previous", "first")).alias("other"))
    links = stored(spark, pairs.filter(_close(F.col("mark"), F.col("other"))).distinct(), "close-marks")
    found = components(spark, links)

    placed = met.select("key", "mark", "narrow").join(found, F.col("mark") == F.col("node"), "left")
    placed = placed.select("key", "mark", "narrow", F.coalesce("component", "mark").alias("component"))
    placed = stored(spark, placed, "placed-marks")
    apart = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b")
    open_ = stored(spark, placed.join(apart.select("key"), "key"), "open-keys")
    left, right = open_.filter("narrow").alias("l"), open_.alias("r")
    across = left.join(
        right,
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.component") != F.col("r.component"))
        & _close(F.col("l.mark"), F.col("r.mark")),
    )
    across = across.select(F.col("l.mark"), F.col("r.mark").alias("other"))
    return components(spark, links.union(across))


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose SimHash fingerprints differ in four bits at most.

    Returns one row per input row: the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the least id that links reach. Null texts and texts without words have
    the fingerprint zero, which links like any other. Rows that repeat an id are all returned, each
    with its own fingerprint, in one common component; a row with a null id is in none.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = stored(spark, fingerprints(texts), "fingerprints")
    known = prints.filter("id IS NOT NULL")
    marks = stored(spark, known.groupBy("mark").agg(F.min("id").alias("least"), F.count("*").alias("n")), "marks")
    groups = close_fingerprints(marks.select("mark"))

    # An id with several fingerprints links them.
    several = known.groupBy("id").agg(F.min("mark").alias("a"), F.max("mark").alias("b")).filter("a < b").select("id", "a")
    several = stored(spark, known.join(several, "id").select("mark", "a"), "repeated-ids")
    if not several.isEmpty():
        groups = components(spark, several.union(groups))

    groups = stored(spark, groups, "mark-groups")
    ids = groups.join(marks, F.col("node") == F.col("mark")).groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(ids, "component").select(F.col("node").alias("mark"), "component_id")
    # Texts alone with their fingerprint are their own component and need no partner in the last join.
    copies = marks.filter("n > 1").select("mark", "least").join(linked, "mark", "full")
    copies = stored(spark, copies.select("mark", F.coalesce("component_id", "least").alias("component_id")), "mark-ids")
    out = prints.join(copies, "mark", "left")
    return out.select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )
