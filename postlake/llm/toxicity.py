"""Toxic texts: a linear classifier learned from confirmed toxic examples and unlabelled text.

The model never sees a text as "not toxic". Its risk is the non-negative
positive-unlabelled estimate: the loss of confirmed toxic texts called
harmless, weighed by the class prior, plus the loss of unlabelled texts called
toxic, less the part of it that the toxic texts among them account for. When
that difference falls below zero, the step is taken against it, which keeps
the model from learning its toxic examples by heart.

Features are the distinct words of the whole text, hashed; only words that are
clearly more frequent in toxic examples than in unlabelled text get a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.linear import Adam, SparseRows, bounded_sample, sigmoid
from postlake.llm.words import Words, words_of
from postlake.session import limit_batches

FEATURE_BITS = 18
#: Most texts of either kind that a model is trained on.
TRAINING_TEXTS = 10_000
#: How far a word must exceed its expected number of toxic examples, in standard deviations.
LEAST_DEVIATION = 3.5
#: Every ASCII character but letters and digits ends a word.
BREAKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def word_features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of every text: feature numbers, and the bounds of each text."""
    features = words.hashes >> np.uint64(64 - FEATURE_BITS)
    owner = words.owner.astype(np.uint64)
    if wanted is not None:
        keep = wanted[features.astype(np.int64)]
        features, owner = features[keep], owner[keep]
    keys = np.unique((owner << np.uint64(FEATURE_BITS)) | features)
    bounds = np.searchsorted(keys, np.arange(len(words.bounds), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), bounds


@dataclass
class ToxicityModel:
    """Weights of the hashed words and the value of a text without any of them."""

    weights: np.ndarray
    bias: float

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The summed weights of every text's distinct words."""
        wanted = self.weights != 0
        out = np.zeros(len(texts))
        for words in words_of(texts, BREAKS):
            features, bounds = word_features(words, wanted)
            out[words.first : words.first + len(bounds) - 1] += SparseRows(features, bounds).dot(self.weights)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of every text to be toxic."""
        return sigmoid(self.evidence(texts) + self.bias)


def threshold_bias(quantile: float) -> float:
    """The bias for which texts above a quantile of the evidence are called toxic.

    No text is called toxic on less than two units of evidence.
    """
    return -max(2.0, quantile)


def fit(
    toxic: SparseRows, unlabelled: SparseRows, prior: float, rounds: int = 800, penalty: float = 1e-5, seed: int = 7
) -> ToxicityModel:
    """Minimise the non-negative positive-unlabelled risk of a linear model with logistic loss.

    The weights are the mean over the second half of the steps. Steps against the risk keep the
    weights moving to the end, so those of any one step may miss many toxic texts.
    """
    size = 1 << FEATURE_BITS
    prior = float(np.clip(prior, 1e-4, 0.9))
    start = float(np.log(prior / (1 - prior)))
    if not len(toxic) or not len(unlabelled):
        return ToxicityModel(np.zeros(size), start)
    often, expected = toxic.occurrences(size), unlabelled.occurrences(size) * (len(toxic) / len(unlabelled))
    known = np.flatnonzero((often >= 3) & (often - expected >= LEAST_DEVIATION * np.sqrt(expected + 1)))
    place = np.full(size, len(known), np.int64)
    place[known] = np.arange(len(known))
    p, u = (SparseRows(place[x.features], x.bounds) for x in (toxic, unlabelled))
    n = len(known) + 1
    weights, bias, total = np.zeros(n), start, np.zeros(n)
    steps, rng = Adam(n + 1, 0.1), np.random.default_rng(seed)
    for step in range(rounds):
        a = p.take(rng.integers(0, len(p), min(len(p), 1024)))
        b = u.take(rng.integers(0, len(u), min(len(u), 2048)))
        xa, xb = sigmoid(a.dot(weights) + bias), sigmoid(b.dot(weights) + bias)
        # Logistic losses: -log(1 - s) for "called toxic", -log(s) for "called harmless".
        excess = -np.log1p(-np.minimum(xb, 1 - 1e-9)).mean() + prior * np.log1p(-np.minimum(xa, 1 - 1e-9)).mean()
        ga, gb = -prior * xa / len(a), xb / len(b)
        if excess >= 0:
            ga = ga - prior * (1 - xa) / len(a)
        else:
            ga, gb = -ga, -gb
        gradient = a.gradient(ga, n) + b.gradient(gb, n) + penalty * weights
        gradient[-1] = 0
        change = steps.change(np.append(gradient, ga.sum() + gb.sum()))
        weights, bias = weights + change[:-1], bias + change[-1]
        weights[-1] = 0
        if step >= rounds // 2:
            total += weights
    weights = total / (rounds - rounds // 2)
    bias = threshold_bias(float(np.quantile(u.dot(weights), 1 - prior)))
    full = np.zeros(size)
    full[known] = weights[:-1]
    return ToxicityModel(full, bias)


def _packed(texts: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), BREAKS):
                features, bounds = word_features(words)
                data = features.tobytes()
                parts = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["features"])

    return texts.mapInArrow(build, "features binary")


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most: int = TRAINING_TEXTS,
) -> ToxicityModel:
    """Train on at most about ``most`` confirmed toxic and ``most`` unlabelled texts.

    The class prior is the toxic share of all labelled ids. Without toxic
    examples every text gets the same low score.
    """
    limit_batches(docs.sparkSession)
    marked = labels.select(id_col, F.col(label_col).alias("mark")).filter(f"`{id_col}` IS NOT NULL AND mark IS NOT NULL")
    marked = marked.groupBy(id_col).agg(F.max("mark").alias("mark"))
    share = marked.agg(F.avg((F.col("mark") == 1).cast("double"))).first()[0]
    positives = bounded_sample(marked.filter("mark = 1"), id_col, most).select(id_col)
    texts = docs.select(id_col, text_col).filter(F.col(text_col).isNotNull())
    # About ``most`` ids at most, whatever the size of the labels, so they go to the texts.
    toxic = _packed(texts.join(F.broadcast(positives), id_col, "left_semi").select(text_col)).collect()
    unlabelled = _packed(bounded_sample(texts, id_col, most).select(text_col)).collect()
    rows = [SparseRows.unpack([r["features"] for r in found]) for found in (toxic, unlabelled)]
    model = fit(*rows, prior=share or 0.0)
    if not model.weights.any():
        return model
    # The share of texts called toxic follows the class prior over all texts, not only the sample.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.evidence(batch.column(0)))], ["evidence"])

    evidence = texts.select(text_col).mapInArrow(weigh, "evidence double")
    quantile = evidence.agg(F.percentile_approx("evidence", 1 - float(np.clip(share, 1e-4, 0.9)), 1_000_000)).first()[0]
    return replace(model, bias=threshold_bias(quantile))


def held_out(id_col: Column) -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text is less likely to be toxic than ``threshold``; only the texts go to Python."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.filter(F.arrow_udf(judge, "double")(F.col(text_col)) < threshold)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (probability to be toxic) to the columns ``keep`` of every row.

    Null and empty texts are scored like a text without any telling word.
    """
    keep = keep if keep is not None else [c for c in docs.columns if c != text_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    chosen = docs.select(F.col(text_col).alias("__text"), *[F.col(c) for c in keep])
    fields = ", ".join(f"`{c}` {t}" for c, t in chosen.dtypes[1:])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*keep, "score"])

    return chosen.mapInArrow(judge, f"{fields}, score double")


def scored_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with ``held_out``, its ``score`` and whether it is ``predicted`` toxic.

    Held-out documents are neither trained on nor counted in the class prior.
    """
    seen = ~held_out(F.col(id_col))
    model = train(docs.filter(seen), labels.filter(seen), id_col, text_col)
    out = score(docs.select(id_col, text_col), model, text_col, [id_col])
    return out.select(
        id_col, held_out(F.col(id_col)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
