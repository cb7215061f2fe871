"""A quality classifier on pooled word vectors.

Word vectors come from random indexing: every word has a fixed sparse random
vector, and a word's own vector is the sum of those of its neighbours.  A
document is the mean of its words' vectors, taken over the whole text, and a
two-layer network turns it into a probability that is calibrated by one
temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.training import Adam, prior_shift, sigmoid, temperature
from sentiflow.llm.words import Words, split_words, text_chunks

_SLOTS, _SIZE, _ONES = 1 << 14, 32, 4
_STEP = 1 << 15  # words whose vectors are in memory at a time


def _signs(words: Words) -> np.ndarray:
    """Three slots for each word: the word, its form, and whether it repeats the word before it."""
    own = words.hashes(lower=True)
    again = np.zeros(len(own), bool)
    again[1:] = own[1:] == own[:-1]
    again[words.first[:-1][words.first[:-1] < len(own)]] = False
    half = np.uint64(_SLOTS // 2 - 2)
    return np.stack([(own % half).astype(np.int32), (words.shapes() % half).astype(np.int32) + _SLOTS // 2,
                     np.where(again, _SLOTS - 1, _SLOTS - 2)]).astype(np.int32)


def word_vectors(signs: np.ndarray, reach: int = 2) -> np.ndarray:
    """Random indexing over a sequence of words: each slot's mean context, of unit length."""
    rng = np.random.default_rng(7)
    index = np.zeros((_SLOTS, _SIZE), np.float32)
    for _ in range(_ONES):
        index[np.arange(_SLOTS), rng.integers(_SIZE, size=_SLOTS)] += rng.choice([-1.0, 1.0], _SLOTS)
    vectors, n = index.copy(), signs.shape[1]  # a slot that the sample lacks keeps its own random vector
    for at in range(0, n, _STEP):
        begin, end, size = max(0, at - reach), min(n, at + _STEP + reach), min(_STEP, n - at)
        own = np.pad(index[signs[:, begin:end]].sum(0), ((begin - at + reach, at + size + reach - end), (0, 0)))
        context = sum(own[reach + d:reach + d + size] for d in range(-reach, reach + 1) if d)
        for slots in signs[:, at:at + size]:
            order = np.argsort(slots, kind="stable")
            seen, first = np.unique(slots[order], return_index=True)
            vectors[seen] += np.add.reduceat(context[order], first, axis=0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(words: Words, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text, separately for words, forms and repetition; zeros if it has no word."""
    signs, size = _signs(words), np.diff(words.first)
    pooled, full = np.zeros((len(size), 3 * _SIZE), np.float32), np.flatnonzero(size)
    total = np.zeros((len(size), 3 * _SIZE))
    for at in range(0, signs.shape[1], _STEP):  # a long text is summed piece by piece
        part = vectors[signs[:, at:at + _STEP]].transpose(1, 0, 2).reshape(-1, 3 * _SIZE)
        text = np.searchsorted(words.first, np.arange(at, at + len(part)), side="right") - 1
        begin = np.flatnonzero(np.diff(text, prepend=-1))
        total[text[begin]] += np.add.reduceat(part, begin, axis=0, dtype=np.float64)
    pooled[full] = total[full] / size[full, None]
    return pooled


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0
    shift: float = 0.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh(pooled @ w + b) @ v + c[0]

    def scores(self, words: Words) -> np.ndarray:
        return sigmoid(self.logits(pool(words, self.vectors)) / self.temperature + self.shift)


def fit_quality(sample: pd.DataFrame, share: float, hidden: int = 24, epochs: int = 150) -> QualityModel:
    """Learn from columns ``text`` and ``label``; every fifth row only serves calibration."""
    texts = [split_words(b["text"]) for b in text_chunks([pa.record_batch({"text": pa.array(sample["text"], pa.string())})])]
    rng, y = np.random.default_rng(3), sample["label"].to_numpy(np.float64)
    x = 3 * _SIZE
    layers = [rng.normal(0, x**-0.5, (x, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    signs = [_signs(words) for words in texts]
    model = QualityModel(word_vectors(np.concatenate([np.zeros((3, 0), np.int32), *signs], axis=1)), layers)
    if not len(y):
        return model
    pooled, held = np.concatenate([pool(words, model.vectors) for words in texts]).astype(np.float64), np.arange(len(y)) % 5 == 4
    rows, steps = np.flatnonzero(~held), Adam(layers, 0.005)
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(rows), len(rows) // 128 + 1):
            inner = np.tanh(pooled[batch] @ layers[0] + layers[1])
            error = (sigmoid(inner @ layers[2] + layers[3][0]) - y[batch]) / len(batch)
            back = error[:, None] * layers[2] * (1 - inner**2)
            steps.update([pooled[batch].T @ back + 1e-4 * layers[0], back.sum(0), inner.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)])
    model.temperature = temperature(model.logits(pooled[held]), y[held])
    model.shift = prior_shift(y, share)
    return model


def score_texts(docs: DataFrame, model, column: str, text: str = "text") -> DataFrame:
    """Add the model's score of the whole text, from 0 to 1, as ``column``; null texts count as empty.

    ``model`` is anything with ``scores(words)``.  Other columns stay as they
    are; one of the same name is replaced.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text):
            scores = pa.array(shared.value.scores(split_words(batch[text])), pa.float64())
            yield pa.record_batch([*batch.columns, scores], [*batch.schema.names, column])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).cast("double").alias(column)).schema)
