"""A convolutional classifier of toxic text.

Words are looked up by hash, as a whole and by their first letters; filters of
several widths slide over the whole text, and the strongest response of each
decides.  Everything is trained in numpy.  Each language has its own threshold;
scores are shifted so that it stands at 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa

from sentiflow.llm.training import Adam, prior_shift, sigmoid, temperature
from sentiflow.llm.words import Words, split_words

_SLOTS, _SIZE, _FILTERS, _WIDTHS = 1 << 13, 12, 12, (1, 2, 3)
_STEMS = 4, 6, 8  # bytes of a word's beginning that are looked up as well
_PAD = max(_WIDTHS) - 1

#: Frequent words by which the language of a text is told.
FUNCTION_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die und das ist den von zu ein auf",
    "es": "el los que en un las por una del se",
    "fr": "le les et des est une du dans pour sur",
}
_LISTS = [split_words(pa.array([w])).hashes(lower=True) for w in FUNCTION_WORDS.values()]


def language(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Number of the language whose function words a text holds most of; one more if it holds none."""
    sums = [np.concatenate([[0], np.cumsum(np.isin(hashes, own))]) for own in _LISTS]
    counts = np.stack([s[words.first[1:]] - s[words.first[:-1]] for s in sums])
    return np.where(counts.max(0) > 0, counts.argmax(0), len(_LISTS))


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slots of each word and its stems, with empty words after each text; where texts begin; and languages."""
    starts, ends = words.bare()
    own = words.hashes(True, starts, ends)
    looked = [own, *(words.hashes(True, starts, np.minimum(ends, starts + n)) for n in _STEMS)]
    at = np.arange(len(own)) + _PAD * words.text_of_word()
    slots = np.zeros((len(looked), len(own) + _PAD * (len(words.first) - 1)), np.int32)
    for i, hashes in enumerate(looked):
        slots[i, at] = hashes % np.uint64(_SLOTS - 1) + np.uint64(1 + i * _SLOTS)
    return slots, words.first + _PAD * np.arange(len(words.first)), language(words, own)


@dataclass
class ToxicityModel:
    embedding: np.ndarray                   # slots x size; row 0 is the empty word
    filters: list[np.ndarray]               # per width: width x size x filters
    top: list[np.ndarray]                   # bias of the filters, weights, bias
    temperature: float = 1.0
    shift: np.ndarray = field(default_factory=lambda: np.zeros(len(_LISTS) + 1))

    def strongest(self, slots: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each text, and its position."""
        best = np.full((len(first) - 1, _FILTERS * len(_WIDTHS)), -np.inf, np.float32)
        where = np.zeros(best.shape, np.int64)
        for at in range(0, slots.shape[1], 1 << 15):  # a long text is read piece by piece
            words = self.embedding[slots[:, at:at + (1 << 15) + _PAD]].sum(0)
            n = min(1 << 15, slots.shape[1] - at)
            words = np.concatenate([words, np.zeros((n + _PAD - len(words), _SIZE), np.float32)])
            out = np.concatenate([sum(words[j:j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)
            text = np.searchsorted(first, np.arange(at, at + n), side="right") - 1
            begin = np.flatnonzero(np.diff(text, prepend=-1))
            for row, s, e in zip(text[begin], begin, np.append(begin[1:], n)):
                place = out[s:e].argmax(0)
                value = out[s:e][place, np.arange(out.shape[1])]
                better = value > best[row]
                best[row, better], where[row, better] = value[better], at + s + place[better]
        return best, where

    def logits(self, best: np.ndarray) -> np.ndarray:
        bias, weights, last = self.top
        return np.maximum(best + bias, 0) @ weights + last[0]

    def scores(self, words: Words) -> np.ndarray:
        slots, first, languages = _slots(words)
        return sigmoid(self.logits(self.strongest(slots, first)[0]) / self.temperature + self.shift[languages])


def fit_toxicity(sample: pd.DataFrame, share: float, updates: int = 500) -> ToxicityModel:
    """Learn from columns ``text`` and ``label``; every fifth row only serves calibration."""
    rng, wide = np.random.default_rng(11), _FILTERS * len(_WIDTHS)
    model = ToxicityModel(rng.normal(0, 0.03, (_SLOTS * (1 + len(_STEMS)), _SIZE)).astype(np.float32),
                          [rng.normal(0, (k * _SIZE)**-0.5, (k, _SIZE, _FILTERS)).astype(np.float32) for k in _WIDTHS],
                          [np.zeros(wide, np.float32), rng.normal(0, wide**-0.5, wide).astype(np.float32), np.zeros(1, np.float32)])
    model.embedding[0] = 0
    if not len(sample):
        return model
    slots, first, languages = _slots(split_words(pa.array(sample["text"], pa.string())))
    y = sample["label"].to_numpy(np.float32)
    held = np.arange(len(y)) % 5 == 4
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-3), 0.5 / max(1 - y.mean(), 1e-3)).astype(np.float32)  # both classes count alike
    steps = Adam([model.embedding, *model.filters, *model.top], 0.01)
    while steps.step < updates:
        for batch in np.array_split(rng.permutation(np.flatnonzero(~held)), (~held).sum() // 64 + 1):
            own = np.concatenate([slots[:, first[i]:first[i + 1]] for i in batch], axis=1)
            begin = np.concatenate([[0], np.cumsum(first[batch + 1] - first[batch])])
            best, where = model.strongest(own, begin)
            error = (sigmoid(model.logits(best)) - y[batch]) * weight[batch] / len(batch)
            live = np.maximum(best + model.top[0], 0)
            back = (error[:, None] * model.top[1] * (live > 0)).astype(np.float32)
            wide_own = np.concatenate([own, np.zeros((len(own), _PAD), np.int32)], axis=1)
            change, filters = np.zeros_like(model.embedding), []
            for i, f in enumerate(model.filters):
                mine = slice(i * _FILTERS, (i + 1) * _FILTERS)
                moved = np.zeros_like(f)
                for j in range(len(f)):
                    at = wide_own[:, where[:, mine] + j]
                    moved[j] = np.einsum("bf,bfe->ef", back[:, mine], model.embedding[at].sum(0))
                    delta = back[:, mine, None] * f[j].T
                    for half in at:
                        np.add.at(change, half.ravel(), delta.reshape(-1, _SIZE))
                filters.append(moved)
            change[0] = 0
            steps.update([change, *filters, back.sum(0), live.T @ error, error.sum(keepdims=True)])
    logits = model.logits(model.strongest(slots, first)[0])
    model.temperature = temperature(logits[held], y[held], weight[held])
    shift, every = prior_shift(np.array([0, 1]), share), logits[held] / model.temperature
    common = _threshold(every, y[held], share, -shift, least=3)
    for k in range(len(_LISTS) + 1):
        own = languages[held] == k
        model.shift[k] = -_threshold(every[own], y[held][own], share, common, least=10)
    return model


def _threshold(logits: np.ndarray, labels: np.ndarray, share: float, otherwise: float, least: int) -> float:
    """Log-odds at which the fewest of all texts are judged wrongly, in the middle of the widest such gap.

    ``otherwise`` if there are fewer than ``least`` texts of either class.
    """
    if min((labels == 0).sum(), (labels == 1).sum()) < least:
        return otherwise
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    order = np.argsort(logits)
    wrong = np.concatenate([[0], np.cumsum(np.where(labels == 1, weight, -weight)[order])])
    edges = np.concatenate([[logits.min() - 1], logits[order], [logits.max() + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    at = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[at] + edges[at + 1]) / 2)
