"""What the text classifiers share: the sample they learn from, and calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts of each class that a classifier learns from, and bytes of them from which on no more are taken.
FIT_ROWS, FIT_BYTES = 2000, 16 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
                    rows: int = FIT_ROWS, size: int = FIT_BYTES) -> tuple[pd.DataFrame, float]:
    """A bounded sample of labelled texts, and the share of label 1 among all labels.

    Keys of each class are drawn by a hash of the key, whatever the length of
    their text, until there are ``rows`` of them or their texts reach ``size``
    bytes.  So the driver gets at most that and one more text of each class, at
    any size of the tables.  Null keys and labels are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    known = known.withColumn("draw", F.xxhash64(F.col(key), F.lit(label)))
    drawn = known.where("label = 0").orderBy("draw", key).limit(rows).union(known.where("label = 1").orderBy("draw", key).limit(rows))
    lengths = (docs.select(key, F.coalesce(F.octet_length(text), F.lit(0)).alias("size")).join(F.broadcast(drawn), key)
               .groupBy(key, "label", "draw").agg(F.max("size").alias("size")).toPandas().sort_values(["draw", key]))
    before = lengths.groupby("label")["size"].cumsum() - lengths["size"]
    taken = docs.sparkSession.createDataFrame([(k, int(v)) for k, v in lengths.loc[before < size, [key, "label"]].itertuples(index=False)],
                                              drawn.select(key, "label").schema)
    texts = docs.select(F.col(key), F.col(text).alias("text"))
    sample = texts.join(F.broadcast(taken), key).dropDuplicates([key]).toPandas()
    return sample.sort_values(key, ignore_index=True), share or 0.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def temperature(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> float:
    """The divisor of the logits under which the held-back labels are likeliest."""
    def loss(t: float) -> float:
        p = np.clip(sigmoid(logits / t), 1e-9, 1 - 1e-9)
        return -np.average(np.where(labels == 1, np.log(p), np.log(1 - p)), weights=weights)
    return min(np.geomspace(0.25, 8, 41), key=loss) if len(logits) else 1.0


def prior_shift(labels: np.ndarray, share: float) -> float:
    """What takes the log-odds of a sample drawn by class to those of all labels."""
    drawn = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return float(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn)))


class Adam:
    """Adam steps for a list of arrays, updated in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self.parameters, self.rate, self.step = parameters, rate, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for p, g, (m, v) in zip(self.parameters, gradients, self.moments):
            m *= 0.9
            m += 0.1 * g
            v *= 0.999
            v += 0.001 * g * g
            p -= rate * m / (np.sqrt(v) + 1e-8)
