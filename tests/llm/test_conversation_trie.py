"""The conversation trie against a dictionary of all prefixes; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from postlake.llm import conversation_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string, node int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    out: Counter = Counter()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        row = (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node])
        out[*row, sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def found(spark, conversations, ids=None) -> Counter:
    # The last two columns bear names that the operator uses itself.
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return Counter(tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, TURNS), every).collect())


@pytest.mark.parametrize("block", [1, 7, 100, 200_000])
def test_nodes_match_all_prefixes_whatever_the_blocks(spark, monkeypatch, block):
    rng = random.Random(block)
    said = [("user", "hi"), ("assistant", "hi"), ("", ""), ("user", "però"), ("userh", "i")]
    conversations = {c: [rng.choice(said) for _ in range(rng.randrange(5))] for c in range(-5, 90)}
    # Copies of one conversation, some that go on, and a long one.
    conversations |= {c: [("user", "the same"), ("assistant", "answer")] for c in range(100, 140)}
    conversations |= {c: [("user", "the same"), ("assistant", "answer"), ("user", str(c % 3))] for c in range(140, 170)}
    conversations[500] = [("user", f"turn {i % 7}") for i in range(80)]
    monkeypatch.setattr(trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", 3)
    assert found(spark, conversations) == expected(conversations)


def test_order_nulls_repeats_and_empty_tables(spark):
    rows = [
        (1, 2, "user", "c", "x", 1),
        (1, None, None, "a", "x", 1),
        (1, 1, "user", None, "x", 1),
        (2, 5, "", "a", "x", 1),
        (2, 6, "user", "", "x", 1),
        (3, 1, "user", "b", "x", 1),
        (3, 1, "user", "b", "x", 1),
        (None, 1, "user", "b", "x", 1),
    ]
    got = Counter(tuple(r) for r in trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect())
    first = [("", "a"), ("user", "")]
    assert got == expected({1: [*first, ("user", "c")], 2: first, 3: [("user", "b")] * 2})
    assert trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
    assert found(spark, {7: [], 8: []}) == expected({7: [], 8: []})


def test_intervals_are_searched_in_both_directions():
    import numpy as np

    rng = np.random.default_rng(2)
    lcp = np.append(-1, rng.integers(0, 4, 60))
    minima = trie.RangeMinima(lcp)
    at, depth = (x.ravel() for x in np.meshgrid(np.arange(61), np.arange(5)))
    left, right = minima.extents(at, depth)
    for i, d, a, b in zip(at, depth, left, right, strict=True):
        assert all(lcp[a + 1 : b + 1] >= d) and lcp[a] < d and (b == 60 or lcp[b + 1] < d) and a <= i <= b
