"""Scores documents by masked pseudo-likelihood.

A network sees the words on both sides of a position and predicts the word that
stands there.  The sum of the log-probabilities of all words of a text is its
score.  A word's probability is its share of all words of the corpus, times what
the network makes of it between its neighbours, divided by the same for all
words.  That last sum is exact for the most frequent words and drawn for the
others.  Word counts are a Spark table that grows with the corpus.  Every word
of every document is a target in training: each partition trains its own copy of
the network, and the copies are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.training import Adam
from sentiflow.llm.words import Words, split_words, text_chunks

#: Size of context vectors; hidden units; words seen on either side.
SIZE, HIDDEN, REACH = 12, 24, 2
#: Positions of a step; rounds of averaging; words a partition trains on at least, repeating its texts.
BATCH, ROUNDS, LEAST = 4096, 2, 50_000
#: Words that a prediction is always weighed against, words drawn from the others, and how many of these a step of training and of scoring takes.
FREQUENT, DRAWN, TRAIN_DRAWN, SCORE_DRAWN = 32, 1 << 15, 32, 128
#: Bytes of text that are scored with one table of word counts.
GROUP_BYTES = 1 << 21
_VECTORS = 1 << 13
_PIECE = 2048


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each group of texts: ``part, word, n``, words by their 64-bit hash."""
    def run(group: pa.Table) -> pa.Table:
        found = [split_words(b["text"]).hashes(lower=True).view(np.int64) for b in text_chunks(group.to_batches())]
        words, n = np.unique(np.concatenate(found or [np.zeros(0, np.int64)]), return_counts=True)
        return pa.table({"part": pa.array([group["part"][0].as_py()] * len(words), pa.int64()), "word": words, "n": n.astype(np.int64)})

    return docs.groupBy("part").applyInArrow(run, "part bigint, word bigint, n bigint")


@dataclass
class Rivals:
    """The words that predictions are weighed against, by their hashes.

    The most frequent words stand for their own ``shares`` of the corpus.  The
    ``drawn`` words stand for all others, whose share is ``rest``; a word is
    among them as often as its count demands.
    """

    frequent: np.ndarray
    shares: np.ndarray
    drawn: np.ndarray
    rest: float

    def take(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vector numbers of the frequent and the chosen words, and the log of the share each stands for."""
        each = np.full(len(chosen), self.rest / max(len(chosen), 1))
        return _slots(np.concatenate([self.frequent, chosen])), np.log(np.concatenate([self.shares, each])).astype(np.float32)


def rivals(counts: DataFrame, total: int) -> Rivals:
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    others, rest = counts.where(~F.col("word").isin([r.word for r in top])), total - sum(r.n for r in top)
    # The hash of a word decides whether the fraction of its number of draws counts as one.
    fraction = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = others.select("word", F.floor(F.col("n") * F.lit(DRAWN / max(rest, 1)) + fraction).alias("times")).where("times > 0").toPandas()  # about DRAWN rows
    words = np.sort(np.repeat(drawn["word"].to_numpy(np.int64), drawn["times"].to_numpy(np.int64)))
    return Rivals(np.array([r.word for r in top], np.int64).view(np.uint64), np.array([r.n / max(total, 1) for r in top]),
                  np.random.default_rng(2).permutation(words).view(np.uint64), rest / max(total, 1))


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Two numbers of vectors for each word; their sum is the word's own, as hardly two words share both."""
    return np.stack([hashes % np.uint64(_VECTORS), (hashes >> np.uint64(32)) % np.uint64(_VECTORS)], 1).astype(np.int64)


def _add_rows(shape: tuple[int, int], rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A table of zeros to whose rows the values are added."""
    at = rows.reshape(-1, 1) * shape[1] + np.arange(shape[1])
    table = np.zeros(shape[0] * shape[1], np.float32)
    np.add.at(table, at.ravel(), values.astype(np.float32, copy=False).ravel())
    return table.reshape(shape)


class WindowNetwork:
    """Word vectors of both sides, a hidden layer, and a vector for every word that may stand between them."""

    def __init__(self, parameters: np.ndarray | None = None):
        wide = 2 * REACH * SIZE
        self.shapes = [(_VECTORS, SIZE), (wide, HIDDEN), (HIDDEN,), (_VECTORS, HIDDEN)]
        if parameters is None:
            rng = np.random.default_rng(1)
            parts = [rng.normal(0, s, shape) for s, shape in zip((0.3, wide**-0.5, 0, 0), self.shapes)]
            parameters = np.concatenate([p.ravel() for p in parts])
        self.parameters = parameters.astype(np.float32)
        sizes = [int(np.prod(s)) for s in self.shapes]
        self.parts = [p.reshape(s) for p, s in zip(np.split(self.parameters, np.cumsum(sizes)[:-1]), self.shapes)]  # views

    def hidden(self, context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors, w, b, _ = self.parts
        seen = vectors[context].reshape(len(context), -1)
        return seen, np.tanh(seen @ w + b)

    def word_vectors(self, slots: np.ndarray) -> np.ndarray:
        return self.parts[3][slots[:, 0]] + self.parts[3][slots[:, 1]]

    def log_probabilities(self, context: np.ndarray, target: np.ndarray, log_share: np.ndarray, known: np.ndarray,
                          others: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Of each target, given its share of the corpus; ``known`` tells which targets are among the frequent ``others``."""
        _, hidden = self.hidden(context)
        own = (hidden * self.word_vectors(target)).sum(1) + log_share
        out = hidden @ self.word_vectors(others).T + weights
        top = out.max(1)
        rest = np.log(np.exp(out - top[:, None]).sum(1)) + top
        return np.minimum(own - np.where(known, rest, np.logaddexp(rest, own)), 0)

    def train(self, context: np.ndarray, target: np.ndarray, others: np.ndarray, weights: np.ndarray, steps: Adam) -> None:
        vectors, w, _, words = self.parts
        seen, hidden = self.hidden(context)
        against = self.word_vectors(others)
        out = hidden @ against.T + weights
        share = np.exp(out - out.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True) * len(target)
        back = (share @ against - self.word_vectors(target) / len(target)) * (1 - hidden**2)
        pushed = np.concatenate([share.T @ hidden, hidden / -len(target)])
        steps.update([_add_rows(vectors.shape, context, (back @ w.T).reshape(-1, SIZE)), seen.T @ back, back.sum(0),
                      _add_rows(words.shape, np.concatenate([others, target]), np.repeat(pushed, 2, axis=0))])


def _contexts(words: Words, slots: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Vector numbers of the words around each position; 0 beyond the ends of the text."""
    text = np.searchsorted(words.first, at, side="right") - 1
    sides = at[:, None] + np.array([d for d in range(-REACH, REACH + 1) if d])
    inside = (sides >= words.first[text][:, None]) & (sides < words.first[text + 1][:, None])
    return np.where(inside, slots[np.clip(sides, 0, len(slots) - 1), 0] % (_VECTORS - 1) + 1, 0)


def _average(docs: DataFrame, start: np.ndarray, others: Rivals, turn: int) -> np.ndarray:
    """Train a copy of the network in each partition and average them by the positions they saw.

    Each of the ``ROUNDS`` turns takes other positions; together they take every one.
    """
    shared = docs.sparkSession.sparkContext.broadcast((start, others))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, rival = shared.value
        network, seen, rng = WindowNetwork(parameters.copy()), 0, np.random.default_rng(turn)
        steps = Adam(network.parts, 0.005)
        for batch in text_chunks(batches):
            words = split_words(batch["text"])
            slots = _slots(words.hashes(lower=True))
            own = np.arange(turn, len(slots), ROUNDS)
            size = int(np.clip(len(own) // 32, 32, BATCH))
            for _ in range(1 + LEAST // len(slots) if len(own) and seen < LEAST else 1):
                for at in np.split(own, np.arange(size, len(own), size)):
                    if len(at):
                        chosen = rival.drawn[rng.integers(len(rival.drawn), size=TRAIN_DRAWN)] if len(rival.drawn) else rival.drawn
                        network.train(_contexts(words, slots, at), slots[at], *rival.take(chosen), steps)
            seen += len(slots)
        if seen:
            pieces = [network.parameters[s:s + _PIECE] * np.float32(seen) for s in range(0, len(parameters), _PIECE)]
            yield pa.record_batch({"piece": pa.array(range(len(pieces)), pa.int32()), "seen": pa.array([float(seen)] * len(pieces)),
                                   "sums": pa.array([p.astype(np.float64).tobytes() for p in pieces], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = sums.setdefault(row["piece"], [0.0, 0.0])
                own[0] += row["seen"]
                own[1] = own[1] + np.frombuffer(row["sums"])
        if sums:
            yield pa.record_batch({"piece": pa.array(sums, pa.int32()), "seen": pa.array([s for s, _ in sums.values()]),
                                   "sums": pa.array([p.tobytes() for _, p in sums.values()], pa.binary())})

    kind = "piece int, seen double, sums binary"
    trained = docs.mapInArrow(run, kind).repartition("piece").mapInArrow(add, kind).collect()  # as many rows as the network has pieces
    if not trained:
        return start
    return np.concatenate([np.frombuffer(r.sums) / r.seen for r in sorted(trained, key=lambda r: r.piece)]).astype(np.float32)


def pseudo_likelihood(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on all texts and score each: ``key, n_words, log_likelihood, mean_log_likelihood, perplexity``.

    Higher likelihood means more usual text.  A null or blank text has no word
    and a log-likelihood of 0; its mean and perplexity are null.  Repeated rows
    are scored each, extra columns are ignored, an empty table gives an empty
    result.
    """
    kind = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parted = docs.withColumn("part", F.pmod(F.xxhash64("key", "text"), F.lit(size // GROUP_BYTES + 1)))
    # One row per word, with the groups that hold it, so that the counts of all groups are moved by word only once.
    held = word_counts(parted).groupBy("word").agg(F.sum("n").alias("n"), F.collect_list("part").alias("parts")).checkpoint()
    counts = held.select("word", "n")
    total = counts.agg(F.sum("n")).first()[0] or 0
    others = rivals(counts, total)
    parameters = WindowNetwork().parameters
    for turn in range(ROUNDS if total else 0):
        parameters = _average(docs.select("text"), parameters, others, turn)
    shared = docs.sparkSession.sparkContext.broadcast((parameters, others))

    def run(group: pa.Table, table: pa.Table) -> pa.Table:
        own, rival = shared.value
        network, rows, against = WindowNetwork(own), [], rival.take(rival.drawn[:SCORE_DRAWN])
        order = np.argsort(table["word"].to_numpy())
        known, n = (np.append(table[c].to_numpy()[order], 1) for c in ("word", "n"))  # the last entry is for words beyond all others
        for batch in text_chunks(group.to_batches()):
            words = split_words(batch["text"])
            hashes = words.hashes(lower=True)
            slots, log = _slots(hashes), np.zeros(len(hashes) + 1)
            for s in range(0, len(slots), _PIECE):
                at = np.arange(s, min(s + _PIECE, len(slots)))
                own_words = hashes[at].view(np.int64)
                place = np.searchsorted(known[:-1], own_words)
                share = np.log(np.where(known[place] == own_words, n[place], 1) / total)
                log[at + 1] = network.log_probabilities(_contexts(words, slots, at), slots[at], share, np.isin(hashes[at], rival.frequent), *against)
            sums = np.cumsum(log)
            rows.append(pa.record_batch({"key": batch["key"], "n_words": pa.array(np.diff(words.first), pa.int64()),
                                         "log_likelihood": pa.array(sums[words.first[1:]] - sums[words.first[:-1]])}))
        return pa.Table.from_batches(rows)

    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    needed = held.where("n > 1").select(F.explode("parts").alias("part"), "word", "n")  # any other word of a text occurs once
    return (parted.groupBy("part").cogroup(needed.groupBy("part")).applyInArrow(run, f"key {kind}, n_words bigint, log_likelihood double")
            .select(F.col("key").alias(key), "n_words", "log_likelihood", mean.alias("mean_log_likelihood"), F.exp(-mean).alias("perplexity")))
