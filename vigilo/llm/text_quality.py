"""A text quality classifier learned from trusted good texts and unlabelled ones.

No text has to be marked as bad: among unlabelled texts a share ``prior`` is good, so the loss
of calling them all bad, less that share of the loss of calling trusted texts bad, is the loss
on the bad ones alone. Such a difference of averages can fall below zero when the model fits
the sample too closely. The non-negative risk stops there: a step that would lower it further
goes the other way. The prior is estimated first, from the highest scores that a plain
classifier of trusted against unlabelled texts gives to both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.words import hash_words, text_slices

#: Byte classes: lower case and non-ASCII letters, capitals, digits, blanks, line ends, each punctuation mark.
_MARKS = ".,;:!?'\"()-_/|#$%&*+<>=@[]{}\\~^`"
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[:33], _CLASS[10] = 1, 2, 3, 4
_CLASS[[ord(c) for c in _MARKS]] = np.arange(5, 5 + len(_MARKS))
_CLASSES = 5 + len(_MARKS)
_WORD_FEATURES = 3
_FEATURES = _CLASSES * _CLASSES + _WORD_FEATURES
_PIECE = 1 << 20

#: The share of good texts among unlabelled ones is kept within these bounds.
_PRIORS = (0.05, 0.98)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the features of a text; ``prior`` is the estimated share of good texts."""

    weights: np.ndarray
    bias: float
    prior: float


def learn_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", sample: int = 4000) -> QualityModel:
    """Learn from the column ``text`` of ``docs``, of which those with a ``key`` in ``trusted`` are good.

    The ``sample`` keys with the lowest hashes are learned from, once among trusted texts and once
    among all. Null texts count as empty. Without any trusted text every text scores 0.5.
    """
    good = _sampled_features(docs, docs.select(key).join(trusted.select(key), key, "left_semi"), key, sample)
    web = _sampled_features(docs, docs.select(key), key, sample)
    if not len(good):
        return QualityModel(np.zeros(_FEATURES, np.float32), 0.0, 0.5)
    found = np.flatnonzero(good.any(axis=0) | web.any(axis=0))
    good, web = _with_one(good[:, found]), _with_one(web[:, found])
    prior = _estimate_prior(good, web)
    learned = _minimise_risk(good, web, prior)
    weights = np.zeros(_FEATURES, np.float32)
    weights[found] = learned[:-1]
    return QualityModel(weights, float(learned[-1]), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the estimated chance that a text is good, to ``docs``, replacing such a column.

    Only ``text`` is read, and read whole; null texts count as empty and are scored too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        margins = [f @ shared.value.weights + shared.value.bias for f in _features(texts)]
        return pa.array(_sigmoid(np.concatenate(margins).astype(np.float64)) if margins else [], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def _sampled_features(docs: DataFrame, keys: DataFrame, key: str, sample: int) -> np.ndarray:
    chosen = keys.distinct().orderBy(F.xxhash64(key), key).limit(sample)
    texts = docs.join(F.broadcast(chosen), key, "left_semi")  # ``sample`` keys at most
    rows = texts.select("text").mapInArrow(_list_features, "feature array<float>").toArrow()["feature"].combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, _FEATURES) if len(rows) else np.zeros((0, _FEATURES))


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in _features(batch.column(0)):
            rows = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel(), pa.float32()), _FEATURES)
            yield pa.RecordBatch.from_arrays([rows.cast(pa.list_(pa.float32()))], ["feature"])


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Features of all texts in order, about a megabyte of text at a time.

    They are the roots of the shares of each pair of neighbouring byte classes and of words
    that repeat the one before, the share of distinct words, and the length.
    """
    batch = pa.RecordBatch.from_arrays([pc.fill_null(texts, "").cast(pa.large_string())], ["text"])
    for part in text_slices(batch, "text"):
        for start in range(0, len(part), 1000):
            yield _features_of(part.column(0).slice(start, 1000))


def _features_of(texts: pa.Array) -> np.ndarray:
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    pairs = np.zeros(len(texts) * _CLASSES * _CLASSES)
    for start in range(int(at[0]), int(at[-1]), _PIECE):
        stop = min(start + _PIECE, int(at[-1]))
        text = np.searchsorted(at, np.arange(start, stop), side="right") - 1
        kind = _CLASS[raw[max(start - 1, 0): stop]]
        before = kind[:-1] if start else np.concatenate([[3], kind[:-1]])
        before = np.where(np.arange(start, stop) == at[text], 3, before)
        found = (text * _CLASSES + before) * _CLASSES + kind[-(stop - start):]
        first = int(text[0]) * _CLASSES * _CLASSES
        counts = np.bincount(found - first)
        pairs[first: first + len(counts)] += counts
    sizes = np.maximum(np.diff(at), 1)[:, None]
    words = hash_words(texts)
    total = np.maximum(np.bincount(words.row, minlength=len(texts)), 1)
    again = (words.row[1:] == words.row[:-1]) & (words.hash[1:] == words.hash[:-1])
    order = np.lexsort((words.hash, words.row))
    row, value = words.row[order], words.hash[order]
    new = np.concatenate([[True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])]) if len(row) else np.zeros(0, bool)
    own = np.stack([np.sqrt(np.bincount(words.row[1:][again], minlength=len(texts)) / total),
                    np.bincount(row[new], minlength=len(texts)) / total, np.log1p(total) / 10], axis=1)
    return np.concatenate([np.sqrt(pairs.reshape(len(texts), -1) / sizes), own], axis=1).astype(np.float32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class _Steps:
    """Gradient steps of a linear model, each weight at its own pace (Adam)."""

    def __init__(self, size: int, pace: float = 0.05) -> None:
        self.weights, self.mean, self.square = np.zeros((3, size), np.float32)
        self.n, self.pace = 0, pace

    def take(self, gradient: np.ndarray) -> None:
        self.n += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.999 * self.square + 0.001 * gradient * gradient
        scale = np.sqrt(self.square / (1 - 0.999**self.n)) + 1e-8
        self.weights = self.weights - self.pace * self.mean / (1 - 0.9**self.n) / scale


def _with_one(features: np.ndarray) -> np.ndarray:
    return np.concatenate([features, np.ones((len(features), 1), features.dtype)], axis=1)


def _estimate_prior(good: np.ndarray, web: np.ndarray, steps: int = 200) -> float:
    """Share of good texts among unlabelled ones.

    A classifier of one against the other learns from half of each, drawn at random since rows may
    alternate in kind. Where its scores are
    highest, unlabelled texts are good ones only, so there they are rarer than trusted ones by
    the share sought. The bound on the chance error keeps thresholds with few texts out.
    """
    draw = np.random.default_rng(0)
    halves = [np.array_split(draw.permutation(len(x)), 2) for x in (good, web)]
    (learn_good, test_good), (learn_web, test_web) = [(x[a], x[b]) for x, (a, b) in zip((good, web), halves)]
    if not len(test_good) or not len(test_web):
        return 0.5
    model = _Steps(learn_good.shape[1])
    for _ in range(steps):
        miss_good, miss_web = _sigmoid(learn_good @ model.weights) - 1, _sigmoid(learn_web @ model.weights)
        model.take(miss_good @ learn_good / len(learn_good) + miss_web @ learn_web / len(learn_web) + 1e-3 * model.weights)
    scores_good, scores_web = np.sort(test_good @ model.weights), np.sort(test_web @ model.weights)
    share_good = 1 - np.searchsorted(scores_good, scores_good) / len(scores_good)
    share_web = 1 - np.searchsorted(scores_web, scores_good) / len(scores_web)
    error = np.sqrt(np.log(40) / 2) * (1 / np.sqrt(len(scores_good)) + 1 / np.sqrt(len(scores_web)))
    best = np.argmin((share_web + error) / share_good)
    return float(np.clip(share_web[best] / share_good[best], *_PRIORS))


def _minimise_risk(good: np.ndarray, web: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Weights with the least non-negative risk under the logistic loss."""
    model = _Steps(good.shape[1])
    for _ in range(steps):
        margin_good, margin_web = good @ model.weights, web @ model.weights
        as_good = (_sigmoid(margin_good) - 1) @ good / len(good)
        as_bad = _sigmoid(margin_web) @ web / len(web) - prior * (_sigmoid(margin_good) @ good) / len(good)
        risk_of_bad = np.logaddexp(0, margin_web).mean() - prior * np.logaddexp(0, margin_good).mean()
        gradient = prior * as_good + as_bad if risk_of_bad >= 0 else -as_bad
        model.take(gradient + 1e-4 * model.weights)
    return model.weights
