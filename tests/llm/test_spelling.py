"""Spelling variants against a brute-force comparison of all words; the words are made up for the test."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from postlake.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or (len(a) == len(b) and a[same + 1 :] == b[same + 1 :]))


def expected(texts: list[str | None]) -> set[tuple]:
    counts: Counter = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts["".join(c.lower() if "A" <= c <= "Z" else c for c in word)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near: dict[str, list[str]] = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


def test_words_one_edit_apart_match_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeé×") for _ in range(rng.randint(4, 11))) for _ in range(60)]
    texts: list[str | None] = []
    for stem in stems:
        for _ in range(rng.randint(1, 12)):
            at, word = rng.randrange(len(stem)), stem
            kind = rng.randrange(4)
            if kind == 0:
                word = stem[:at] + stem[at + 1 :]
            elif kind == 1:
                word = stem[:at] + "a" + stem[at:]
            elif kind == 2:
                word = stem[:at] + "b" + stem[at + 1 :]
            texts += [f"{word}, {stem}! {word.upper() if word.isascii() else word}"] * rng.randint(1, 4)
    # Chains of ever more frequent forms, equally frequent neighbours, a very long text and odd rows.
    texts += ["chain " * 3 + "chaine " * 6 + "chainee " * 12 + "chaineee " * 24 + "chaineeee " * 48]
    texts += ["tiesa tiesb " * 8 + "tiesc " * 4, None, "", "1234 -- \n", "É" * 30_000, " ".join(stems * 3000)]
    # The column names are those the operator uses itself.
    rows = [(t, 1, "x") for t in texts]
    got = spelling_variants(spark.createDataFrame(rows, "text string, n int, word string"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts)
    assert next(r for r in got if r[0] == "chain")[2] == "chaineeee"


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).collect() == []
