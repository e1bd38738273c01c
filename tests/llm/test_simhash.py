"""SimHash groups against a comparison of all fingerprints; the texts are made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np
import xxhash

from postlake.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows: list[tuple[int | None, int]]) -> dict[int, int]:
    """The least id each id reaches, comparing all pairs of rows."""
    least = {i: i for i, _ in rows if i is not None}

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for (i, a), (j, b) in itertools.combinations([r for r in rows if r[0] is not None], 2):
        if (a ^ b).bit_count() <= 4:
            low, high = sorted((root(i), root(j)))
            least[high] = low
    return {i: root(i) for i in least}


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (30, 200, 900)]
    texts: list[str | None] = [" ".join(b) for b in base] + [None, "", " \t\r\n", "One", "one", "a b c", "Été X y z q"]
    for i in range(150):
        copy = list(base[i % 3])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = f"x{i}"
        texts.append("  ".join(copy))
    texts += [texts[2]] * 30 + ["long " * 60_000 + "text"]
    rows = [*enumerate(texts), (3, texts[0]), (1, texts[1]), (None, texts[0])]
    # The other columns bear names that the operator uses itself.
    df = spark.createDataFrame([(i, t, 7, "k") for i, t in rows], "doc_id long, text string, mark int, component string")
    marks = [(i, plain_fingerprint(t)) for i, t in rows]
    root = groups(marks)
    got = [tuple(r) for r in simhash.fingerprint_components(df).collect()]
    expected = [(i, f"{m:016x}", None if i is None else root[i]) for i, m in marks]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert simhash.fingerprint_components(df.limit(0)).collect() == []


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(500):
        x = int(rng.integers(0, 1 << 63))
        y = x
        for bit in rng.choice(64, 4, replace=False):
            y ^= 1 << int(bit)
        keys, owner, narrow = simhash.combined_keys(np.array([x, y], np.uint64))
        assert set(keys[(owner == 0) & narrow]) & set(keys[owner == 1])


def test_a_dense_group_keeps_every_link(spark):
    rng = random.Random(8)
    marks = {0, (1 << 64) - 1}
    # A group around zero, chains of far-reaching links and unrelated fingerprints.
    marks |= {sum(1 << b for b in rng.sample(range(20), rng.randint(1, 7))) for _ in range(500)}
    chain = rng.getrandbits(64)
    for _ in range(40):
        for bit in rng.sample(range(64), 4):
            chain ^= 1 << bit
        marks.add(chain)
    marks |= {rng.getrandbits(64) for _ in range(100)}
    signed = {m: m - (1 << 64) if m >> 63 else m for m in marks}
    root = groups([(signed[m], m) for m in marks])
    got = simhash.close_fingerprints(spark.createDataFrame([(m,) for m in signed.values()], "mark long")).collect()
    found = {r["node"]: r["component"] for r in got}
    assert {m: found.get(m, m) for m in root} == root and len(got) == len(found)
