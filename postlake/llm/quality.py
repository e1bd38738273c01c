"""Text quality: two classifiers that teach each other, each with its own view of a page.

One sees the words of the text, the other its metadata: language, source,
length and layout figures. Both start from the labelled pages. In each round either
labels the unlabelled pages it is most sure of, and the other learns from them. In
the end both are calibrated on labelled pages that neither was trained on, and
their log-odds are combined into one score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.linear import Adam, SparseRows, bounded_sample, sigmoid
from postlake.llm.toxicity import FEATURE_BITS, word_features
from postlake.llm.words import Words, mix, words_of

#: Most labelled and most unlabelled texts that the classifiers are trained on.
TRAINING_TEXTS = 8_000
ROUNDS = 4
PAGE_BITS = 10
_SIZE = 1 << FEATURE_BITS
_STEPS = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 90)


def _classes(text: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(chosen[text])])
    return sums[bounds[1:]] - sums[bounds[:-1]]


_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES < 91)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES < 123)) | (_BYTES >= 128)
_SYMBOL = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~((_BYTES >= 48) & (_BYTES < 58))


def page_features(words: Words, lang: pa.Array, source: pa.Array) -> np.ndarray:
    """Hashed metadata of every text: language, source, and layout figures by size class."""
    n_bytes = np.maximum(np.diff(words.text_bounds), 1)
    shares = [100 * _classes(words.data, words.text_bounds, c) / n_bytes for c in (_UPPER, _SYMBOL, _LETTER)]
    _, distinct = word_features(words)
    n_words = np.maximum(words.counts, 1)
    lines = _classes(words.data, words.text_bounds, _BYTES == 10)
    figures = [*shares, 100 * np.diff(distinct) / n_words, 4 * np.log2(n_words), n_bytes / n_words, 4 * np.log2(lines + 1)]
    columns = [np.searchsorted(_STEPS, f).astype(np.uint64) for f in figures]
    for column in (lang, source):
        names = [int.from_bytes((x or "").encode("utf-8")[-7:], "little") for x in column.to_pylist()]
        columns.append(np.array(names, np.uint64))
    hashed = [mix(c + (np.uint64(i + 1) << np.uint64(57))) >> np.uint64(64 - PAGE_BITS) for i, c in enumerate(columns)]
    return np.stack(hashed, axis=1).astype(np.int32)


def _dense(pages: np.ndarray) -> SparseRows:
    return SparseRows(pages.reshape(-1), np.arange(len(pages) + 1) * pages.shape[1])


@dataclass
class View:
    """A logistic model of one view: weights by feature, a bias and the scale found by calibration."""

    weights: np.ndarray
    bias: float
    scale: float = 1.0

    def odds(self, rows: SparseRows) -> np.ndarray:
        return self.scale * (rows.dot(self.weights) / np.sqrt(np.maximum(np.diff(rows.bounds), 1)) + self.bias)


def fit_view(rows: SparseRows, labels: np.ndarray, size: int, steps: int = 200, penalty: float = 1e-3) -> View:
    """Logistic regression on length-normed feature sums, both classes weighing the same."""
    weights, bias, moves = np.zeros(size), 0.0, Adam(size + 1, 0.1)
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    norm = 1 / np.sqrt(np.maximum(np.diff(rows.bounds), 1))
    for _ in range(steps):
        error = share * (sigmoid(rows.dot(weights) * norm + bias) - labels)
        change = moves.change(np.append(rows.gradient(error * norm, size) + penalty * weights / len(labels), error.sum()))
        weights, bias = weights + change[:-1], bias + change[-1]
    return View(weights, float(bias))


def calibrate(view: View, rows: SparseRows, labels: np.ndarray) -> View:
    """Fit scale and bias of a view's log-odds to labelled pages it has not seen."""
    raw, scale, bias, moves = view.odds(rows), 1.0, 0.0, Adam(2, 0.05)
    for _ in range(300):
        error = sigmoid(scale * raw + bias) - labels
        change = moves.change(np.array([(error * raw).mean() + 0.01 * (scale - 1), error.mean()]))
        scale, bias = max(scale + change[0], 0.05), bias + change[1]
    return View(view.weights, view.bias + bias / scale, scale)


@dataclass
class QualityModel:
    text: View
    page: View
    prior: float

    def scores(self, texts: SparseRows, pages: np.ndarray) -> np.ndarray:
        """Both views are independent witnesses, so the prior odds they share count once."""
        return sigmoid(self.text.odds(texts) + self.page.odds(_dense(pages)) - self.prior)


def co_train(
    texts: SparseRows, pages: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, confident: float = 0.1
) -> QualityModel:
    """Train both views; ``labels`` holds 1, 0 or -1 for unlabelled.

    In each round either view passes on its surest ``confident`` share of the
    unlabelled pages, in the proportion of the labelled classes.
    """
    labelled = np.flatnonzero(labels >= 0)
    share = float(np.clip(labels[labelled].mean() if len(labelled) else 0.5, 0.01, 0.99))
    prior = float(np.log(share / (1 - share)))
    if len(labelled) < 10 or len(set(labels[labelled].tolist())) < 2:
        return QualityModel(View(np.zeros(_SIZE), prior), View(np.zeros(1 << PAGE_BITS), prior), prior)
    kept, trained = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    free = np.flatnonzero(labels < 0)
    views = {"text": (texts, _SIZE), "page": (_dense(pages), 1 << PAGE_BITS)}
    taught = {name: labels.copy() for name in views}
    models: dict[str, View] = {}
    for number in range(rounds + 1):
        for name, (rows, size) in views.items():
            known = np.concatenate([trained, free[taught[name][free] >= 0]])
            models[name] = fit_view(rows.take(known), taught[name][known], size)
        if number == rounds or not len(free):
            break
        for name, other in (("text", "page"), ("page", "text")):
            odds = models[name].odds(views[name][0].take(free))
            order, many = np.argsort(odds), confident * (number + 1) / rounds * len(free)
            low, high = order[: int(many * (1 - share))], order[len(order) - int(many * share) :]
            taught[other][free] = -1
            taught[other][free[low[odds[low] < -1]]] = 0
            taught[other][free[high[odds[high] > 1]]] = 1
    models = {name: calibrate(m, views[name][0].take(kept), labels[kept]) for name, m in models.items()}
    return QualityModel(models["text"], models["page"], prior)


def _views(docs: DataFrame) -> DataFrame:
    """Both views of texts with columns text, lang, source, label: packed bytes for training."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, lang, source, label = batch.columns
            for words in words_of(text):
                here = slice(words.first, words.first + len(words.bounds) - 1)
                features, bounds = word_features(words)
                pages = page_features(words, lang[here], source[here])
                data = features.tobytes()
                parts = [data[4 * a : 4 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                arrays = [pa.array(parts, pa.binary()), pa.array([p.tobytes() for p in pages], pa.binary()), label[here]]
                yield pa.RecordBatch.from_arrays(arrays, ["words", "page", "label"])

    return docs.mapInArrow(build, "words binary, page binary, label int")


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> QualityModel:
    """Train on at most about ``most`` labelled and ``most`` unlabelled documents."""
    marked = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    columns = ["text", "lang", "source", "label"]
    known = docs.join(bounded_sample(marked, "doc_id", most), "doc_id").select(columns)
    rest = bounded_sample(docs, "doc_id", most).join(marked.select("doc_id"), "doc_id", "left_anti")
    rows = _views(known.union(rest.withColumn("label", F.lit(-1)).select(columns))).collect()
    texts = SparseRows.unpack([r["words"] for r in rows])
    pages = np.frombuffer(b"".join(r["page"] for r in rows), "<i4").reshape(len(rows), -1 if rows else 0)
    return co_train(texts, pages, np.array([r["label"] for r in rows], np.int64))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``score`` (probability of good quality) and whether to ``keep`` it.

    ``docs`` has the columns doc_id, text, lang and source; ``labels`` doc_id and
    quality. Null and empty texts are scored on their metadata. Without usable
    labels every document gets the same score.
    """
    docs = docs.select("doc_id", "text", "lang", "source")
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text, lang, source = batch.columns
            for words in words_of(text):
                here = slice(words.first, words.first + len(words.bounds) - 1)
                scores = model.value.scores(SparseRows(*word_features(words)), page_features(words, lang[here], source[here]))
                yield pa.RecordBatch.from_arrays([ids[here], pa.array(scores)], ["doc_id", "score"])

    scored = docs.mapInArrow(judge, "doc_id long, score double")
    return scored.withColumn("keep", F.col("score") >= 0.5)
