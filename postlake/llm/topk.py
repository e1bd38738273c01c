"""Exact nearest vectors by inner product, with the three-phase uniform threshold method.

A score is the sum of partial scores over slices of the components. For each
block of queries:

1. Every task lists the k best partial scores per slice among its vectors and
   completes those candidates. The k-th best complete score of all tasks is a
   safe cutoff: k vectors reach it.
2. The cutoffs go to all tasks. A vector that reaches a query's cutoff has a
   partial score of at least cutoff / slices in some slice, so the entries that
   do are sufficient.
3. The missing parts of these entries are resolved exactly, and each task
   returns its best k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 4
QUERIES_PER_PASS = 4096
_ROWS = 1024


def integer_vectors(vectors: pa.Array, scale: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """floor(scale * x) of every vector with only finite components: by length, rows and matrix."""
    sizes = np.diff(vectors.offsets.to_numpy()) if len(vectors) else np.zeros(0, np.int64)
    flat = vectors.flatten()
    usable = np.ones(len(vectors), bool) if not vectors.null_count else np.asarray(vectors.is_valid())
    sizes = np.where(usable, sizes, 0)
    starts = np.cumsum(sizes) - sizes
    values = flat.cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
    out = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = np.floor(scale * values[starts[rows][:, None] + np.arange(size)])
        finite = np.isfinite(matrix).all(axis=1)
        out[size] = rows[finite], matrix[finite]
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of two sets of whole-numbered vectors."""
    bound = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1)
    return a @ b.T if bound < 2**53 else (a.astype(np.int64) @ b.astype(np.int64).T)


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The k best entries of every query: higher score first, then smaller id."""
    order = np.lexsort((ids, -scores, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < k]


def _parts(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(SLICES, size) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _search(block, cutoffs, k: int, scale: int):
    """Phase one without ``cutoffs``; with them, phases two and three."""

    def entries(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray | None):
        parts = _parts(vectors.shape[1])
        partial = [_product(queries[:, p], vectors[:, p]) for p in parts]
        if least is not None:
            chosen = np.zeros(partial[0].shape, bool)
            for scores in partial:
                chosen |= scores * len(parts) >= least[:, None]
        else:
            chosen = np.zeros(partial[0].shape, bool)
            for scores in partial:
                top = np.argpartition(-scores, min(k, scores.shape[1] - 1), axis=1)[:, : k + 1]
                np.put_along_axis(chosen, top, True, axis=1)
        query, vector = np.nonzero(chosen)
        total = sum(scores[query, vector] for scores in partial)
        if least is not None:
            enough = total >= least[query]
            query, vector, total = query[enough], vector[enough], total[enough]
        return query, vector, total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {size: (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)) for size in block.value}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for size, (rows, matrix) in integer_vectors(batch.column(1), scale).items():
                if size not in block.value:
                    continue
                query_ids, queries = block.value[size]
                least = None if cutoffs is None else np.array([cutoffs.value.get(q, -np.inf) for q in query_ids.tolist()])
                for at in range(0, len(rows), _ROWS):
                    own = ids[rows[at : at + _ROWS]]
                    query, vector, total = entries(queries, matrix[at : at + _ROWS], least)
                    other = own[vector] != query_ids[query]
                    found = (query[other], own[vector[other]], total[other])
                    merged = [np.concatenate(x) for x in zip(best[size], found, strict=True)]
                    keep = _best(*merged, k)
                    best[size] = tuple(x[keep] for x in merged)
        for size, (query, vector, total) in best.items():
            columns = [block.value[size][0][query], vector, total.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each query vector the ``k`` vectors with the highest inner product.

    Components x count as floor(scale * x). Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Vectors that
    are null, empty or hold a null or non-finite component take no part, nor do
    vectors of another length than the query's. Rows with the query's own id are
    no candidates; other rows that repeat an id each count. A query id that
    repeats is searched once, with its first vector by component order.

    Queries are sent to the tasks ``QUERIES_PER_PASS`` at a time.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).filter("id IS NOT NULL")
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    asked = asked.filter("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"))
    passes = max(1, -(-asked.count() // QUERIES_PER_PASS))
    schema = "query_id long, vec_id long, score long"
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    for number in range(passes):
        table = asked.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow().combine_chunks()
        block = {}
        for chunk in table.to_batches():
            ids = chunk.column(0).to_numpy(zero_copy_only=False)
            for size, (own, matrix) in integer_vectors(chunk.column(1), scale).items():
                held = block.get(size, (np.zeros(0, np.int64), np.zeros((0, size))))
                block[size] = np.concatenate([held[0], ids[own]]), np.concatenate([held[1], matrix])
        shared = spark.sparkContext.broadcast(block)
        first = rows.mapInArrow(_search(shared, None, k, scale), schema)
        reached = first.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") == k)
        cutoffs = spark.sparkContext.broadcast({r["query_id"]: r["score"] for r in reached.collect()})
        part = rows.mapInArrow(_search(shared, cutoffs, k, scale), schema)
        found = part if found is None else found.union(part)
    ranked = found.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
