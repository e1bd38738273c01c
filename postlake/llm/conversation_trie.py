"""The prefix trie of many conversations, from sorted sequences and their common prefixes.

Each conversation becomes one row: the digests of its turns, one behind the other. In
the order of these rows the members of every trie node lie side by side, so a node is an
interval of the order. Tasks take stretches of the sorted rows, a block at a time. In a
block, a table of minima over stretches of 1, 2, 4, ... common prefix lengths (LCPs) lets every
prefix of every conversation search its own interval: how far left and right can one go
before an LCP drops below the prefix length? No search needs the result of another.

Sums over a node's subtree are differences of running totals over its interval. A node
whose members lie in several blocks comes out of each in part, and the parts are added.
What two neighbouring blocks both counted, because the prefix reaches across, is taken off
again (``_shared_by_blocks``), so no node is ever gathered in one place, however many
conversations start alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.graph import stored

#: Bytes of a turn's digest.
DIGEST = 16
#: Turns, about, that are searched at once.
BLOCK_TURNS = 200_000
#: Ids in one piece of the text that is hashed.
IDS_AT_ONCE = 1000
ROOT = bytes(DIGEST)

_NODE = {
    "node": pa.binary(),
    "parent": pa.binary(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),  # null where the parent reaches beyond the block
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved": pa.int64(),
    "wide": pa.bool_(),  # whether members may lie in other blocks too
    "first_end": pa.int64(),
    "ends": pa.string(),
    "edge": pa.binary(),
    "edge_sizes": pa.list_(pa.int64()),
    "edge_conv": pa.int64(),
    "edge_last": pa.bool_(),
}
_SCHEMA = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long, wide boolean, first_end long, ends string, edge binary, edge_sizes array<long>, edge_conv long, "
    "edge_last boolean"
)


def turn_sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (its turns' digests in order) and ``sizes`` (bytes of each text).

    Turns are ordered by ``turn``, null first, and equal turn numbers by digest. A null role or text is empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("t")).filter("conv_id IS NOT NULL")
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id").filter("conv_id IS NOT NULL"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.unhex(F.array_join("t.digest", ""))
    return ordered.select(F.col("conv_id").cast("long"), path.alias("path"), F.col("t.size").alias("sizes"))


def prefix_keys(path: bytes, keys: list[bytes]) -> list[bytes]:
    """The keys of all prefixes of ``path``, from the empty one on; ``keys`` are those already known."""
    for at in range(DIGEST * (len(keys) - 1), len(path), DIGEST):
        keys.append(hashlib.md5(keys[-1] + path[at : at + DIGEST]).digest())
    return keys


def common_turns(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common at their start."""
    n = min(len(a), len(b))
    x, y = np.frombuffer(a, np.uint8, n), np.frombuffer(b, np.uint8, n)
    return (int(np.argmin(x == y)) if a[:n] != b[:n] else n) // DIGEST


class RangeMinima:
    """Minima over any stretch of an array, from a table of those over stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, step = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The least value from ``left`` up to and with ``right``."""
        level = np.frexp(right - left + 1)[1] - 1
        out = np.empty(len(left), self.levels[0].dtype)
        for k in np.unique(level):
            some = level == k
            table = self.levels[k]
            out[some] = np.minimum(table[left[some]], table[right[some] - 2**k + 1])
        return out

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far left and right of each row all LCPs are ``depth`` at least; value i lies between rows i - 1 and i."""
        left, right, n = at.copy(), at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            table, step = self.levels[k], 2**k
            fits = np.flatnonzero(right + step < n)
            fits = fits[table[right[fits] + 1] >= depth[fits]]
            right[fits] += step
            fits = np.flatnonzero(left - step >= 0)
            fits = fits[table[left[fits] - step + 1] >= depth[fits]]
            left[fits] -= step
        return left, right


def block_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[np.ndarray]) -> dict[str, list]:
    """The trie nodes of a block of sorted conversations, as columns of ``_NODE``."""
    n = len(paths)
    lengths = np.array([len(p) // DIGEST for p in paths])
    lcp = np.array([-1, *(common_turns(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True))])
    minima, least_id = RangeMinima(lcp), RangeMinima(ids)

    # Every prefix of every conversation, the empty one included, searches its interval.
    heads = np.concatenate([[0], np.cumsum(lengths + 1)])
    row = np.repeat(np.arange(n), lengths + 1)
    depth = np.arange(heads[-1]) - heads[row]
    left, right = minima.extents(row, depth)

    # One candidate stands for each node: the one in its interval's first row.
    first = left == row
    node = (np.cumsum(first) - 1)[heads[left] + depth]
    parent = np.append(0, node[:-1])  # the node of the same row's prefix with one turn less
    row, depth, left, right, parent = (x[first] for x in (row, depth, left, right, parent))
    child = depth > 0

    # Bytes before each depth, in all and in turns that the row before does not share.
    before = np.concatenate([np.concatenate([[0], np.cumsum(s)]) for s in sizes])
    total = before[heads[1:] - 1]
    new = total - before[heads[:-1] + np.maximum(lcp, 0)]
    ends_leaf = np.append(lcp[1:], -1) < lengths

    def over(values: np.ndarray, start: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[right + 1] - sums[start]

    above = before[heads[row] + np.maximum(depth - 1, 0)]
    members = right - left + 1
    saved = over(total, left) - above * members - over(new, left + 1) - (total[left] - above)
    conv = least_id.least(left, right)
    wide = (left == 0) | (right == n - 1)
    settled = child & ~wide[parent]

    keys, known = [], [ROOT]
    for i in range(n):
        known = prefix_keys(paths[i], known[: max(lcp[i], 0) + 1])
        keys += known[lcp[i] + 1 :]
    return {
        "node": keys,
        "parent": [keys[p] if c else None for p, c in zip(parent.tolist(), child.tolist(), strict=True)],
        "depth": depth,
        "conv_id": conv,
        "parent_conv_id": [c if s else None for c, s in zip(conv[parent].tolist(), settled.tolist(), strict=True)],
        "n_convs": members,
        "n_children": np.bincount(parent[child], minlength=len(keys)),
        "n_leaves": over(ends_leaf, left),
        "saved": saved,
        "wide": wide,
    }


def block_ends(ids: np.ndarray, paths: list[bytes]) -> dict[str, list]:
    """The ids of the conversations that end at each node, in pieces of text."""
    out: dict[str, list] = {"node": [], "first_end": [], "ends": []}
    start, known = 0, [ROOT]
    for i in range(1, len(paths) + 1):
        if i == len(paths) or paths[i] != paths[start] or i - start == IDS_AT_ONCE:
            known = prefix_keys(paths[start], known[: (common_turns(paths[start - 1], paths[start]) if start else 0) + 1])
            out["node"].append(known[-1])
            out["first_end"].append(int(ids[start]))
            out["ends"].append(",".join(map(str, ids[start:i].tolist())))
            start = i
    return out


def _rows(columns: dict[str, list]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    filled = [pa.array(columns[c], t) if c in columns else pa.nulls(n, t) for c, t in _NODE.items()]
    return pa.RecordBatch.from_arrays(filled, list(_NODE))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], list[np.ndarray]]]:
    """Rows of ``turn_sequences`` in blocks of about BLOCK_TURNS turns; a block may hold one long conversation."""
    ids, paths, sizes, turns = [], [], [], 0
    for batch in batches:
        for conv_id, path, size in zip(*batch.columns, strict=True):
            ids.append(conv_id.as_py())
            paths.append(path.as_py())
            sizes.append(size.values.to_numpy(zero_copy_only=False))
            turns += len(sizes[-1]) + 1
            if turns >= BLOCK_TURNS:
                yield np.array(ids), paths, sizes
                ids, paths, sizes, turns = [], [], [], 0
    if ids:
        yield np.array(ids), paths, sizes


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, paths, sizes in _blocks(batches):
        yield _rows(block_nodes(ids, paths, sizes))
        yield _rows(block_ends(ids, paths))
        yield _rows(
            {
                "edge": [paths[0], paths[-1]],
                "edge_sizes": [sizes[0], sizes[-1]],
                "edge_conv": [int(ids[0]), int(ids[-1])],
                "edge_last": [False, True],
            }
        )


def _shared_by_blocks(parts: DataFrame) -> DataFrame:
    """What neighbouring blocks both counted: rows that are added to the parts of the nodes.

    The last conversation of a block and the first one of the next meet in a window over
    two rows per block, which is little data in one task.
    """
    edges = parts.filter("edge IS NOT NULL").select("edge", "edge_sizes", "edge_conv", "edge_last")
    order = Window.orderBy("edge", "edge_conv", "edge_last")
    met = edges.withColumn("before", F.lag("edge").over(order)).filter("NOT edge_last AND before IS NOT NULL")

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for last, first, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shared = common_turns(last, first)
                keys = prefix_keys(first[: shared * DIGEST], [ROOT])
                below = np.concatenate([np.cumsum(sizes[:shared][::-1])[::-1], [0]]).astype(np.int64)
                saved = np.concatenate([below[:1], below[:-1]])
                children = np.append(np.full(shared, -1), 0)
                leaf = -1 if shared * DIGEST == len(last) else 0
                yield _rows({"node": keys, "n_children": children, "n_leaves": np.full(shared + 1, leaf), "saved": saved})

    return met.select("before", "edge", "edge_sizes").mapInArrow(correct, _SCHEMA)


def _end_hashes(parts: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, hashed piece by piece in order."""
    pieces = parts.filter("ends IS NOT NULL").select("node", "first_end", "ends")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "first_end")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[bytes, str]] = []
            for key, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if key == node:
                    digest.update(b"," + ends.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ends.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "sha"]
            )
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "sha"])

    return pieces.mapInArrow(hashed, "node binary, sha string")


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every distinct start of the conversations, from the empty one on, as a node of their prefix trie.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` (``conv_id``) may name
    further conversations, which count even without turns. A node's members are the
    conversations that start with its turns. Returned per node: ``conv_id``, its least member;
    ``depth``, its number of turns; ``parent_conv_id``; ``n_convs`` members; ``n_children``;
    ``n_leaves``, the childless nodes in its subtree (itself included); ``saved_tokens``, the bytes of
    text that storing shared turns once saves in its subtree; and ``ends_sha256``, a hash of the
    ids, ascending and joined by commas, of the members without further turns.

    Rows without a ``conv_id`` are left out, a null role or text counts as empty, repeated rows are
    turns of their own, and no conversations give no nodes. Each conversation takes 24 bytes of
    memory a turn in its task; only its number of turns bounds that.
    """
    spark = turns.sparkSession
    sequences = stored(spark, turn_sequences(turns, ids), "turn-sequences")
    in_order = sequences.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(spark, in_order.mapInArrow(_parts, _SCHEMA), "trie-parts")

    counted = parts.filter("depth IS NOT NULL").unionByName(_shared_by_blocks(parts))
    counted = counted.unionByName(_end_hashes(parts), allowMissingColumns=True)
    nodes = counted.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("parent", "depth", "parent_conv_id", "wide", "sha")],
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )
    nodes = stored(spark, nodes, "trie-nodes")
    # Most parents lie within one block and are known. The others are few: at most one path for each
    # edge of a block. Stored by themselves, Spark can measure them and send them to the nodes.
    wide = nodes.filter("wide").select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    wide = stored(spark, wide, "wide-nodes")
    known = nodes.filter("parent IS NULL OR parent_conv_id IS NOT NULL")
    looked_up = nodes.filter("parent IS NOT NULL AND parent_conv_id IS NULL").join(wide, "parent", "left")
    looked_up = looked_up.withColumn("parent_conv_id", F.col("found"))
    return known.unionByName(looked_up.drop("found")).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
