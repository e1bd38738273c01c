"""Benchmark passages in a corpus: rare shingles of the items, shingle counts, exact verification.

A document is contaminated by a benchmark item when a window of as many words
as the item has, or the whole of a shorter document, reaches the given similarity with it: the weighted Jaccard
similarity of their lower-cased word shingles, each weighing as often as it occurs.

A window that reaches it lacks only so many of the item's shingles. The index
holds one more than that of each item, the rarest ones, so every such window
contains one of them. Around these the shared shingles are counted, and windows
with enough of them are verified exactly. No similar window is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postlake.llm.words import Words, rolling, words_of

ITEMS_PER_PASS = 20_000


def simhash(hashes: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of some words, as eight bytes."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes))


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    values = np.unique(np.concatenate([a, b]))
    x = np.bincount(np.searchsorted(values, a), minlength=len(values))
    y = np.bincount(np.searchsorted(values, b), minlength=len(values))
    return float(np.minimum(x, y).sum() / max(np.maximum(x, y).sum(), 1))


class ItemIndex:
    """The benchmark items of one pass with their shingles, found by the rarest of them."""

    def __init__(self, items: list[tuple[int, np.ndarray]], n: int, similarity: float):
        self.n, self.similarity = n, similarity
        #: Id, words and ascending shingles of every item.
        self.items = [(i, h, np.sort(rolling(h, min(n, len(h))))) for i, h in items if len(h)]
        self.sizes = np.array([len(h) for _, h, _ in self.items], np.int64)
        #: For each shingle length: the shingles looked up, ascending, and the item of each.
        self.seeds = {}
        for gram in sorted({min(n, len(h)) for _, h, _ in self.items}):
            own = [k for k, (_, h, _) in enumerate(self.items) if min(n, len(h)) == gram]
            known, often = np.unique(np.concatenate([self.items[k][2] for k in own]), return_counts=True)
            found = []
            for k in own:
                bag = self.items[k][2]
                values, counts = np.unique(bag, return_counts=True)
                order = np.argsort(often[np.searchsorted(known, values)], kind="stable")
                spare = len(bag) - max(1, int(np.ceil(similarity * len(bag) - 1e-9)))
                found.append(values[order[: int(np.searchsorted(np.cumsum(counts[order]), spare + 1)) + 1]])
            values, owner = np.concatenate(found), np.repeat(own, [len(v) for v in found])
            order = np.argsort(values, kind="stable")
            self.seeds[gram] = (values[order], owner[order])
        self.filters = {}
        for gram, (values, _) in self.seeds.items():
            hit = np.zeros(1 << 20, bool)
            hit[(values & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.filters[gram] = hit

    def windows(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first and last word of every stretch that may hold a similar window."""
        for gram, (values, items) in self.seeds.items():
            rolled = rolling(words.hashes, gram)
            at = np.flatnonzero(self.filters[gram][(rolled & np.uint64((1 << 20) - 1)).astype(np.int64)])
            low, high = (np.searchsorted(values, rolled[at], side=s) for s in ("left", "right"))
            at, low, many = at[high > low], low[high > low], (high - low)[high > low]
            text = np.searchsorted(words.bounds, at, side="right") - 1
            inside = at + gram <= words.bounds[text + 1]
            at, low, many, text = at[inside], low[inside], many[inside], text[inside]
            within = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
            item = items[np.repeat(low, many) + within]
            size = self.sizes[item]
            at, text = np.repeat(at, many), np.repeat(text, many)
            first = np.maximum(at + gram - size, words.bounds[text])
            last = np.minimum(at + size, words.bounds[text + 1])
            order = np.lexsort((at, item, text))
            run = None
            for t, i, a, b in zip(*(x[order].tolist() for x in (text, item, first, last)), strict=True):
                if run and run[:2] == (t, i) and a <= run[3]:
                    run = (t, i, run[2], max(b, run[3]))
                else:
                    if run:
                        yield run
                    run = (t, i, a, b)
            if run:
                yield run

    def matches(self, words: Words) -> dict[tuple[int, int], tuple]:
        """For each text and item that match: first word, length, Hamming distance and similarity of the best window."""
        best: dict[tuple[int, int], tuple] = {}
        for text, item, first, last in self.windows(words):
            id_, own, bag = self.items[item]
            # A text shorter than the item is a single window.
            size, gram = min(len(own), last - first), min(self.n, len(own))
            rolled, wide = rolling(words.hashes[first:last], gram), size - gram + 1
            known = bag[np.minimum(np.searchsorted(bag, rolled), len(bag) - 1)] == rolled
            sums = np.concatenate([[0], np.cumsum(known)])
            # Windows share at most the shingles counted here.
            least = self.similarity * (wide + len(bag)) / (1 + self.similarity) - 1e-9
            for w in np.flatnonzero(sums[wide:] - sums[:-wide] >= least).tolist():
                score = weighted_similarity(rolled[w : w + wide], bag)
                key = (text, int(id_))
                if score >= self.similarity and (key not in best or score > best[key][3]):
                    window = words.hashes[first + w : first + w + size]
                    distance = int(np.bitwise_count(simhash(window) ^ simhash(own)).sum())
                    best[key] = (int(first + w - words.bounds[text]), size, distance, score)
        return best


def _items(rows: list[Row]) -> list[tuple[int, np.ndarray]]:
    texts = pa.array([r["text"] for r in rows], pa.string())
    out = []
    for words in words_of(pc.utf8_lower(texts)):
        for i in range(len(words.bounds) - 1):
            out.append((rows[words.first + i]["id"], words.hashes[words.bounds[i] : words.bounds[i + 1]]))
    return out


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 5,
    similarity: float = 0.75,
) -> DataFrame:
    """The documents that carry a benchmark item, with the best matching window.

    Returns the id column, ``item_id``, ``start_word`` (from 0), ``n_words``,
    ``distance`` (bits between the fingerprints) and ``similarity``, one row
    per document row and item. Documents without a match, null or empty texts
    and items without words return nothing; an item with fewer than ``n`` words
    matches its exact word sequence. Rows that repeat an id are judged one by one.

    The items are sent to every task, ``ITEMS_PER_PASS`` at a time; a longer
    benchmark takes several passes over the documents.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    items = items.filter("id IS NOT NULL AND text IS NOT NULL").distinct()
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    schema = f"`{id_col}` long, item_id long, start_word int, n_words int, distance int, similarity double"
    found = None
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        part = texts.mapInArrow(_search(spark.sparkContext.broadcast(_items(block)), id_col, n, similarity), schema)
        found = part if found is None else found.union(part)
    return found


def _search(items, id_col: str, n: int, similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items.value, n, similarity)
        for batch in batches:
            ids, rows = batch.column(0), []
            for words in words_of(pc.utf8_lower(batch.column(1))):
                for (text, item), best in sorted(index.matches(words).items()):
                    rows.append((ids[words.first + text].as_py(), item, *best))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            names = [id_col, "item_id", "start_word", "n_words", "distance", "similarity"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    return search
