"""The corpus operators against brute-force versions, reference tokenizers and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlake.llm import decontaminate, jaccard, licenses, mixing, quality, token_counts, topk, toxicity, urls
from postlake.llm.license_texts import SHORT_TEXTS
from postlake.llm.linear import SparseRows

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def table(spark, texts, source="a"):
    rows = [(i, t, "en", source, None if t is None else len(t)) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def edited(text: list[str], seed: int, every: int) -> list[str]:
    rng = random.Random(seed)
    return [f"x{rng.randrange(99)}" if rng.randrange(every) == 0 else w for w in text]


@pytest.fixture(scope="module")
def odd_texts():
    """Copies, near copies, very short and very long texts, nulls and repeated rows."""
    base = [prose(s, 40 + 30 * s) for s in range(6)]
    texts = [" ".join(b) for b in base]
    texts += [" ".join(edited(base[i % 6], i, 40)) for i in range(60)]
    texts += [texts[0]] * 20 + [None, "", " \n\t", "one", "One", "two words", "a b c d e", "  ".join(prose(9, 30_000))]
    rows = list(enumerate(texts))
    return rows + [rows[3], (3, texts[4]), (None, texts[0])]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    got = jaccard.near_duplicate_components(table(spark, odd_texts)).collect()
    sets = []
    for _, text in odd_texts:
        w = words(text)
        sets.append({tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set())
    parent = {i: i for i, _ in odd_texts if i is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (i, x), (j, y) in itertools.combinations(zip([i for i, _ in odd_texts], sets, strict=True), 2):
        if i is not None and j is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    expected = [(i, len(s), None if i is None else root(i)) for (i, _), s in zip(odd_texts, sets, strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark):
    docs = table(spark, [(0, "one text"), (1, "another")])
    jaccard.near_duplicate_components(docs).collect()

    def largest(batches):
        yield pa.RecordBatch.from_pydict({"size": [max((b.nbytes for b in batches), default=0)]})

    texts = spark.range(0, 24, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    assert 0 < texts.mapInArrow(largest, "size long").first()["size"] < 8 << 20


def test_prefix_signatures_of_frequent_shingles_lose_no_similar_pair():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 1 << 48, 400, dtype=np.uint64))
    for frequent in (np.zeros(jaccard.BUCKETS, bool), np.ones(jaccard.BUCKETS, bool), rng.random(jaccard.BUCKETS) < 0.8):
        for size in (1, 2, 3, 5, 9, 30, 63, 65, 130, 380):
            x = base[:size]
            keep = max(1, int(np.ceil(0.75 * size)))
            y = np.sort(rng.permutation(x)[:keep])
            values, bounds = np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)])
            hashes, owners, _ = jaccard.prefix_signatures(values, bounds, frequent, 75)
            assert set(hashes[owners == 0].tolist()) & set(hashes[owners == 1].tolist()), (size, frequent.mean())


def test_parities_differ_in_no_more_bits_than_members():
    rng = np.random.default_rng(6)
    for _ in range(200):
        x = np.unique(rng.integers(0, 1 << 48, rng.integers(0, 300), dtype=np.uint64))
        y = np.unique(np.concatenate([x[rng.random(len(x)) < 0.8], rng.integers(0, 1 << 48, rng.integers(0, 60), dtype=np.uint64)]))
        a, b = jaccard.parities(np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)]))
        assert np.bitwise_count((a ^ b).view(np.uint64)).sum() <= len(np.setxor1d(x, y))


def test_wide_parities_tell_crowded_texts_apart():
    rng = np.random.default_rng(8)
    x = np.unique(rng.integers(0, 1 << 48, 400, dtype=np.uint64))
    y = np.unique(np.concatenate([x[:310], rng.integers(0, 1 << 48, 90, dtype=np.uint64)]))
    values, bounds = np.concatenate([x, y]), np.array([0, len(x), len(x) + len(y)])
    # At a similarity of 0.75, two sets of 400 differ in 114 members at most; these differ in 180.
    differ = [np.bitwise_count((a ^ b).view(np.uint64)).sum() for a, b in (jaccard.parities(values, bounds, n) for n in (256, 1024))]
    assert differ[0] <= 114 < differ[1] <= len(np.setxor1d(x, y))


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    items = [(0, prose(50, 40)), (1, prose(51, 17)), (2, ["just", "three", "words"]), (3, [])]
    changed = list(items[0][1])
    changed[3] = "other"
    docs = [
        (10, " ".join(prose(1, 300) + items[0][1] + prose(2, 50))),
        (11, " ".join(prose(3, 20) + changed).upper()),
        (12, " ".join(items[1][1])),
        (13, " ".join(prose(4, 500))),
        (14, " ".join(items[0][1][:20])),
        (15, "here are just Three words again"),
        (16, None),
        (17, ""),
    ]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(4, None)], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, docs), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(10, 0), (11, 0), (12, 1), (15, 2)}
    assert next(r["start_word"] for r in found if r["doc_id"] == 10) == 300
    assert decontaminate.benchmark_matches(table(spark, docs), bench.limit(0)).count() == 0


def test_no_window_with_enough_shared_shingles_is_lost(spark):
    items = [(i, prose(1000 + i, 200)) for i in range(400)]
    # The first 172 of 200 words: 168 shingles shared and 28 on either side, a similarity of 0.75.
    docs = [(i, " ".join(prose(2000 + i, 40) + w[:172] + prose(3000 + i, 40))) for i, w in items]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, docs), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(400)}


def test_documents_shorter_than_the_item_are_compared_as_a_whole(spark):
    item = prose(55, 40)
    docs = [(0, " ".join(item[:-1])), (1, " ".join(item[3:])), (2, " ".join(item[:25])), (3, " ".join(item[:3]))]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontaminate.benchmark_matches(table(spark, docs), bench).collect()
    got = {(r["doc_id"], r["start_word"], r["n_words"], round(r["similarity"], 4)) for r in found}
    assert got == {(0, 0, 39, round(35 / 36, 4)), (1, 0, 37, round(33 / 36, 4))}


def test_toxicity_on_held_out_documents(spark, tables_dir):
    base = tables_dir("sf0.1")
    scored = toxicity.scored_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
    rows = scored.filter("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) / len(toxic) > 0.7 and sum(clean) / len(clean) < 0.03


def test_toxicity_weights_do_not_hang_on_the_last_step():
    # Made-up texts of feature numbers: toxic ones hold 3 of 40 telling features, as does a tenth of the others.
    rng = np.random.default_rng(4)

    def rows(n: int, share: float) -> SparseRows:
        found = [rng.choice(np.arange(40, 3000), 60, replace=False) for _ in range(n)]
        found = [np.concatenate([f, rng.choice(40, 3, replace=False)]) if rng.random() < share else f for f in found]
        return SparseRows.unpack([f.astype("<i4").tobytes() for f in found])

    toxic, unlabelled, fresh = rows(1500, 1), rows(1500, 0.1), rows(500, 1)
    models = [toxicity.fit(toxic, unlabelled, 0.1, rounds=n) for n in range(300, 308)]
    sums = np.array([fresh.dot(m.weights).mean() for m in models])
    assert np.ptp(sums) < 0.005 * sums.mean()


def test_toxicity_threshold_follows_all_documents(spark):
    # Made-up texts: one in 25 holds some of twelve telling words, half of those are labelled.
    telling = [f"bad{i}" for i in range(12)]
    docs = [(i, " ".join(prose(i, 20) + (random.Random(i).sample(telling, 4) if i % 25 == 0 else []))) for i in range(4000)]
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i in range(4000)], "doc_id long, toxic int")
    frame = table(spark, docs)
    model = toxicity.train(frame, labels, most=300)
    scores = model.scores(frame.select("text").toArrow().column(0).combine_chunks())
    evidence = np.sort(np.log(scores / (1 - scores)) - model.bias)
    assert evidence[3919] > 2 and model.bias == pytest.approx(-evidence[3919])


def test_quality_on_labelled_documents(spark, tables_dir):
    base = tables_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    taught = labels.filter("doc_id % 4 != 0")
    rows = quality.quality_scores(docs, taught).join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r["keep"] == (r["quality"] == 1) for r in rows) / len(rows) > 0.9


def test_models_without_examples_give_every_text_a_score(spark):
    docs = table(spark, [(1, "a b"), (2, None), (None, "")])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["predicted"] for r in toxicity.scored_documents(docs, labels).collect()} == {0}
    assert quality.quality_scores(docs, labels).count() == 3


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[7][1]) for i in range(40)]
    bad = [(400, None), (450, []), (401, [1.0] * 15 + [None]), (402, [float("inf")] * 16), (None, [1.0] * 16)]
    frame = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, topk.nearest_vectors(frame, frame.filter("vec_id % 50 = 0")).collect()))
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors}
    expected = []
    for q in range(0, 340, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert got == sorted(expected)


def test_mix_fills_every_source_to_its_target(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 90)), "en", rng.choice(["a", "b", "b", "b", "c", None]), 0) for i in range(900)]
    rows += [(1000, None, "en", "a", 0), (1001, "", "en", "d", 0)]
    frame = spark.createDataFrame(rows, DOCS)
    got = mixing.mixed(frame).collect()
    assert len(got) == len(rows)
    for source in ("a", "b", "c", "d", None):
        own = [r for r in got if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert sorted(map(str, mixing.mixed(frame.repartition(5)).collect())) == sorted(map(str, got))


def test_mix_draws_evenly_from_lengths_that_one_document_has():
    lengths = np.arange(100, 4100, 4)
    counts = np.ones(len(lengths), np.int64)
    budget = int(lengths.sum()) * 3 // 10
    draws = [mixing.fill(lengths, counts, budget, seed) for seed in (1, 2)]
    for taken in draws:
        assert (lengths * taken).sum() == budget and set(taken) == {0, 1}
        assert all(0.2 < part.mean() < 0.4 for part in np.split(taken, 10))
    assert (draws[0] != draws[1]).any()


def test_targets_reshare_what_small_sources_cannot_use():
    out = mixing.targets(np.array([10, 1000, 1000]), np.array([5.0, 2.0, 1.0]))
    assert out.tolist() == pytest.approx([30, 1980 * 2 / 3, 660])


def test_token_counts_equal_the_reference_tokenizer(spark, tables_dir):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.unigram_vocabulary()
    reference = Tokenizer(models.Unigram(vocabulary, 0, True))
    split = pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed")
    reference.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.Metaspace("▁", "always", False)])
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "漢字 ▁x   🙂🙂 aaaa" + "b" * 5000)], "doc_id long, text string")
    docs = docs.union(odd)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    expected = {i: len(reference.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.token_counts(docs, vocabulary).collect()} == expected


def test_urls_follow_rules_then_vocabulary(spark):
    cases = {
        "https://www.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://blog.example.com/en/": ("blog.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://a.net/es/1#t": ("a.net", "/es/1", "net/es/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://spam.org/": ("spam.org", "/", None, "block"),
        "http://spammer.org/": ("spammer.org", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judged_urls(frame).collect()}
    assert got == dict(enumerate(cases.values()))


def test_license_wordings_share_a_digest(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + SHORT_TEXTS["MIT"].lower().replace(",", " ,").replace("\n", "\r\n")
    docs = [
        (1, mit),
        (2, "some words\nRELEASED under the MIT licence!\nmore"),
        (3, "We never released anything under the MIT License."),
        (4, "intro\n\n" + SHORT_TEXTS["ISC"] + "\n\noutro"),
        (5, None),
        (6, ""),
    ]
    got = {(r["doc_id"], r["license_id"], r["whole_text"]) for r in licenses.license_matches(table(spark, docs)).collect()}
    assert got == {(1, "MIT", True), (2, "MIT", False), (4, "ISC", False)}


def test_whole_license_files_are_found_with_their_titles(spark):
    mit = SHORT_TEXTS["MIT"].replace("conditions:\n", "conditions:\n\n").replace("\nTHE SOFTWARE IS", "\n\nTHE SOFTWARE IS")
    bsd = SHORT_TEXTS["BSD-3-Clause"].replace("\nTHIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS")
    for number in "123":
        bsd = bsd.replace(f"\n{number}. ", "\n\n* ")
    owner = "\n\nCopyright (c) 2020 Someone\n"  # made up for the test
    docs = [
        (1, f"MIT License{owner}\n{mit}\n"),
        (2, f"The MIT License (MIT){owner}\n{mit}\n"),
        (3, f"ISC License{owner}\n{SHORT_TEXTS['ISC']}\n"),
        (4, f"BSD 3-Clause License{owner}All rights reserved.\n\n{bsd}\n"),
        (5, f"BSD 2-Clause License{owner}\n{SHORT_TEXTS['BSD-2-Clause']}\n"),
    ]
    got = {(r["doc_id"], r["license_id"]) for r in licenses.license_matches(table(spark, docs)).collect() if r["whole_text"]}
    assert got == {(1, "MIT"), (2, "MIT"), (3, "ISC"), (4, "BSD-3-Clause"), (5, "BSD-2-Clause")}


def test_pipeline_runs_over_odd_rows_and_keeps_its_columns(spark, tables_dir):
    folder = tables_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).columns == columns, name
    mixed = corpus_pipeline.run(spark, folder)
    assert 0 < mixed.count() < before and mixed.agg(F.max("repeats")).first()[0] <= 3
