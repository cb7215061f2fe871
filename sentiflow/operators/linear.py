"""Linear models over long-form features: scoring and one gradient step per batch.

Weights live in a table of at most ``width`` rows per model, so scoring
broadcasts them and sums ``weight * count`` per row.  Gradient steps are
sequential by definition: each batch starts from the previous weights.  A task
therefore takes the steps of many batches in a row, up to a bounded number of
bytes, and only the weight vector (model-sized) reaches the driver between
tasks; training rows never do.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH, md5_buckets
from sentiflow.operators.features import bucket_counts, model_tokens, buckets_by_row
from sentiflow.operators.sparse_blocks import Block, build_blocks, loose_blocks, step_by_group, sum_over
from sentiflow.session import work_dir

ALPHA = 0.0005


def linear_scores(counts: DataFrame, rows: DataFrame, weights: DataFrame, intercepts: DataFrame,
                  id_col: str = "row_no", value: str = "count", negative: int = 0,
                  positive: int = 4) -> DataFrame:
    """``score = intercept + sum of weight * value`` per row and model; positive when score > 0.

    ``weights`` is ``(family, feature, weight)`` and ``intercepts``
    ``(family, intercept)``; both are model-sized and broadcast.  A row with
    no tokens scores its model's intercept.
    """
    families = intercepts.select("family")
    per_row = (counts.join(F.broadcast(weights), "feature")
               .groupBy(id_col, "family").agg(F.sum(F.col("weight") * F.col(value)).alias("_dot")))
    # One row per model family: a handful of names.
    fam_list = [r[0] for r in families.collect()]
    base = rows.select(id_col, F.explode(F.array(*[F.lit(f) for f in fam_list])).alias("family"))
    scored = (base.join(F.broadcast(intercepts), "family")
              .join(per_row, [id_col, "family"], "left")
              .select(id_col, "family",
                      (F.col("intercept") + F.coalesce("_dot", F.lit(0.0))).alias("score")))
    return scored.withColumn("prediction", F.when(F.col("score") > 0, F.lit(positive))
                             .otherwise(F.lit(negative)).cast("bigint"))


def text_scores(rows: DataFrame, keys: list[str], text: str, weights: DataFrame, intercept: float | None) -> DataFrame:
    """``(*keys, score)`` of one linear model for the text of each row; ``keys`` name a row.

    ``weights`` is ``(feature, weight)``, model-sized and broadcast.  An empty
    text scores the intercept; without an intercept there is no model and every
    score is null.
    """
    bag = bucket_counts(md5_buckets(model_tokens(text), FEATURE_WIDTH))
    terms = rows.select(*keys, F.explode_outer(bag).alias("_term")).select(*keys, F.col("_term.feature").alias("feature"), "_term.count")
    known = terms.join(F.broadcast(weights), "feature", "left")
    dot = F.coalesce(F.sum(F.col("weight") * F.col("count")), F.lit(0.0))
    return known.groupBy(*keys).agg((dot + F.lit(intercept).cast("double")).alias("score"))


def sgd_steps(blocks: DataFrame, batch_ids: list[int], loss: str = "log", alpha: float = ALPHA, eta0: float = 1.0,
              width: int = FEATURE_WIDTH, decay: bool = True) -> tuple[np.ndarray, float]:
    """One gradient step per batch, in the given order, from zero weights.

    For step ``t`` (1-based) with ``eta = eta0 / sqrt(t)`` (``eta0`` without
    ``decay``): log loss uses
    ``r = sigmoid(w.x + b) - y``; hinge loss uses ``r = -s`` when
    ``s (w.x + b) < 1`` (``s`` = +1/-1), else 0.  Then
    ``w -= eta (mean(r x) + alpha w)`` and ``b -= eta mean(r)``, means over all
    rows of the batch.  ``blocks`` come from ``batch_blocks``: the files of
    each batch are read once.
    """
    def add(block: Block, table: np.ndarray, weights: np.ndarray) -> None:
        margin, y = block.margins(weights), block.labels[:, None]
        if loss == "log":
            residual = 1 / (1 + np.exp(-np.clip(margin, -700, 700))) - y
        else:
            side = 2 * y - 1
            residual = np.where(side * margin < 1, -side, 0.0)
        block.add_products(residual, table[:-1])
        table[-1] += len(y)

    def step(weights: np.ndarray, sums: np.ndarray, t: int) -> np.ndarray:
        pull = alpha * weights
        pull[-1] = 0.0
        return weights - (eta0 / math.sqrt(t) if decay else eta0) * (sums[:-1] / sums[-1, 0] + pull)

    start = np.zeros((width + 1, 1))  # the intercept comes last
    weights = step_by_group(blocks, batch_ids, start, (width + 2, 1), add, step)
    return weights[:-1, 0], float(weights[-1, 0])


def batch_blocks(rows: DataFrame) -> DataFrame:
    """Write rows ``(batch_id, label, indices, values)`` as blocks, in one folder per batch; label 1 is positive."""
    folder = work_dir(rows.sparkSession, "batches")
    build_blocks(rows, "batch_id", apart=True).write.partitionBy("group").parquet(folder)
    return rows.sparkSession.read.schema("block binary, group bigint").parquet(folder)


def gradient_step(counts: DataFrame | None, rows: DataFrame, weights: DataFrame, intercepts: DataFrame, eta: float,
                  penalties: dict[str, float], id_col: str = "row_no", positive: int = 4,
                  width: int = FEATURE_WIDTH) -> tuple[DataFrame, DataFrame]:
    """One log-loss gradient step of several models at once, each with its own penalty.

    Returns new ``(family, feature, weight)`` and ``(family, intercept, n,
    correct)``; ``correct`` counts the rows predicted right before the step.
    Without ``counts``, rows hold the buckets of their tokens, as ``(label,
    indices)``.  They are then read once, where they lie; only sums as large as
    the models are moved.
    """
    spark, families = rows.sparkSession, {r.family: r.intercept for r in intercepts.collect()}
    start, place = np.zeros((width + 1, len(families))), {f: i for i, f in enumerate(families)}
    known = weights.where(F.col("family").isin(*families) & F.col("feature").between(0, width - 1))
    for family, feature, weight in known.groupBy("family", "feature").agg(F.sum("weight")).toPandas().itertuples(index=False):
        start[feature, place[family]] = weight
    start[-1] = list(families.values())
    shared = spark.sparkContext.broadcast(start)

    def add(block: Block, table: np.ndarray) -> None:
        margin, label = block.margins(shared.value), block.labels[:, None]
        residual = 1 / (1 + np.exp(-np.clip(margin, -700, 700))) - (label == positive)
        block.add_products(np.column_stack([residual, np.ones(len(label))]), table[:-1])
        table[-1, :-1] += (np.where(margin > 0, positive, 0) == label).sum(0)

    posts = rows if counts is None else buckets_by_row(counts, rows, id_col)
    table = sum_over(loose_blocks(posts), (width + 2, len(families) + 1), add)
    n, met = int(table[-2, -1]), np.flatnonzero(table[:-2, -1])
    sums = spark.createDataFrame([(f, n, float(table[-2, i]), int(table[-1, i])) for f, i in place.items() if n],
                                 "family string, n bigint, r double, correct bigint")
    slopes = spark.createDataFrame(pd.DataFrame({"family": np.repeat(list(families), len(met)), "feature": np.tile(met, len(families)),
                                                 "_g": table[met, :-1].T.ravel()}), "family string, feature bigint, _g double")
    after = intercepts.join(F.broadcast(sums), "family").select(
        "family", (F.col("intercept") - eta * F.col("r") / F.col("n")).alias("intercept"), "n", "correct")
    shrink = F.coalesce(*[F.when(F.col("family") == f, F.lit(1 - eta * a)) for f, a in penalties.items()])
    moved = weights.join(slopes, ["family", "feature"], "full").join(F.broadcast(sums.select("family", "n")), "family")
    weight = F.coalesce("weight", F.lit(0.0)) * shrink - eta * F.coalesce("_g", F.lit(0.0)) / F.col("n")
    return moved.select("family", "feature", weight.alias("weight")), after
