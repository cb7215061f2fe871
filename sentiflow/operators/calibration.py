"""Isotonic regression: scores turned into probabilities that never fall as the score rises.

Neighbouring scores whose shares of positives would fall are pooled until none
does.  Pooling first within slices of the scores and then between the pools of
all slices gives the same result as pooling all scores in turn.  Pools have
rising shares, so ``n`` rows leave far fewer of them than ``n``: about its
cube root on noisy labels, and at most in proportion to ``n ** (2 / 3)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.operators.evaluation import NEGATIVE, POSITIVE, with_slice


def pool(positive: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Number the pool of each of some counts, which are in the order of their scores."""
    pools: list[list[int]] = []  # positives, rows, counts pooled
    for p, m in zip(positive.tolist(), n.tolist()):
        pools.append([p, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.repeat(np.arange(len(pools)), [size for _, _, size in pools])


def isotonic(scored: DataFrame, group: str, score: str = "score", label: str = "label", power: int = 8) -> DataFrame:
    """``(group, score, n, positive, probability)`` for every distinct score of a group.

    Rows without a label of either class or without a score do not count.  The
    scores of a group are cut into ``2 ** power`` slices that are pooled side by side.
    """
    rows = scored.where(F.col(label).isin(POSITIVE, NEGATIVE) & F.col(score).isNotNull() & ~F.isnan(score))
    counts = rows.groupBy(F.col(group).alias("of"), (F.col(score) + F.lit(0.0)).alias("at")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == POSITIVE).alias("positive"))

    def within(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at", ignore_index=True)
        return part.assign(first=part["at"].groupby(pool(part["positive"].to_numpy(), part["n"].to_numpy())).transform("min")).drop(columns="slice")

    def between(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first", ignore_index=True)
        sums = part[["positive", "n"]].groupby(pool(part["positive"].to_numpy(), part["n"].to_numpy())).transform("sum")
        return part.assign(probability=sums["positive"] / sums["n"])[["of", "first", "probability"]]

    kind = scored.schema[group].dataType.simpleString()
    sliced = with_slice(counts, ["of"], "at", power).withColumnRenamed("_slice", "slice").select("of", "slice", "at", "n", "positive")
    pooled = sliced.groupBy("of", "slice").applyInPandas(within, f"of {kind}, at double, n bigint, positive bigint, first double").checkpoint()
    pools = pooled.groupBy("of", "first").agg(F.sum("positive").alias("positive"), F.sum("n").alias("n"))
    shares = pools.groupBy("of").applyInPandas(between, f"of {kind}, first double, probability double")
    return (pooled.join(shares, ["of", "first"])
            .select(F.col("of").alias(group), F.col("at").alias(score), "n", "positive", "probability"))
