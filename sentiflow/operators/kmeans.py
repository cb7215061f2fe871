"""K-means over long-form features: assignment, inertia, silhouette and updates.

Distances use ``||x - c||^2 = ||x||^2 - 2 x.c + ||c||^2``, so a row only
meets the centre entries of its own buckets.  Centre tables are at most
``k x width`` rows and are broadcast.  The silhouette with squared
Euclidean distance needs, per group and cluster, only the count, the sum of
squared norms and the sum vector ``S``:
``sum over y in C of ||x - y||^2 = |C| ||x||^2 - 2 x.S_C + sum ||y||^2``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH
from sentiflow.operators.sparse_blocks import Block, loose_blocks, step_by_group, sum_over


def cluster_ids(centres: DataFrame, k: int = 2) -> list[int]:
    """The numbers of a model's centres: ``k`` from 0, and any others; none for a model without entries."""
    known = {r[0] for r in centres.select("cluster").distinct().collect()}
    return sorted(known | set(range(k))) if known else []


def distances(counts: DataFrame, rows: DataFrame, centres: DataFrame, id_col: str = "row_no",
              value: str = "count", k: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """Squared distance of every row to every centre: ``(id, *keep, cluster, distance)``, with the columns ``keep`` of ``rows``.

    ``centres`` is ``(cluster, feature, value)`` with absent buckets 0.  There
    are ``k`` centres, numbered from 0; one without any entry lies at the
    origin.  Without any entry at all there is no model and no distance.  A
    bucket of a row meets all centres at once.
    """
    clusters = cluster_ids(centres, k)
    if not clusters:
        return rows.select(id_col, *keep, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")).limit(0)
    own = {c: F.when(F.col("cluster") == c, F.col("value")) for c in clusters}
    norms = centres.agg(*(F.coalesce(F.sum(x * x), F.lit(0.0)).alias(f"_norm_{c}") for c, x in own.items()))
    wide = centres.groupBy("feature").agg(*(F.max(x).alias(f"_c_{c}") for c, x in own.items()))
    sums = counts.join(F.broadcast(wide), "feature", "left").groupBy(id_col).agg(
        F.sum(F.col(value) * F.col(value)).alias("_xn"), *(F.sum(F.col(value) * F.col(f"_c_{c}")).alias(f"_dot_{c}") for c in clusters))
    far = F.array(*(F.struct(F.lit(c).alias("cluster"), (F.coalesce("_xn", F.lit(0.0)) - 2 * F.coalesce(f"_dot_{c}", F.lit(0.0))
                                                         + F.col(f"_norm_{c}")).alias("distance")) for c in clusters))
    return rows.select(id_col, *keep).join(sums, id_col, "left").join(F.broadcast(norms)).select(id_col, *keep, F.inline(far))


def assign(dist: DataFrame, id_col: str = "row_no", keep: tuple[str, ...] = ()) -> DataFrame:
    """Nearest centre per row, with the row's columns ``keep``; ties go to the lower cluster id."""
    best = F.min(F.struct("distance", "cluster", *keep)).alias("_b")
    return dist.groupBy(id_col).agg(best).select(
        id_col, *(F.col(f"_b.{c}") for c in keep), F.col("_b.cluster").cast("bigint").alias("cluster"), F.col("_b.distance").alias("distance"))


def silhouette(counts: DataFrame, assigned: DataFrame, group: list[str], id_col: str = "row_no",
               value: str = "count", clusters: list[int] | tuple[int, ...] = (0, 1)) -> DataFrame:
    """Mean squared-Euclidean silhouette per group, with a status.

    ``assigned`` is ``(id, *group, cluster)``.  A row alone in its cluster, or
    with ``a = b = 0``, scores 0.  A group using one cluster gets a null
    silhouette and status ``one_cluster``.
    """
    terms = assigned.select(id_col, *group, "cluster").join(counts.select(id_col, "feature", F.col(value).alias("value")), id_col, "left")
    return silhouette_of_terms(terms, group, id_col, clusters)


def silhouette_of_terms(terms: DataFrame, group: list[str], id_col: str = "row_no",
                        clusters: list[int] | tuple[int, ...] = (0, 1)) -> DataFrame:
    """``silhouette`` of rows that carry their cluster: ``(id, *group, cluster, feature, value)``.

    A row without entries has one with nulls.  Every step works within groups,
    so rows that already lie by group are not moved again.
    """
    x, whole = F.coalesce("value", F.lit(0)), Window.partitionBy(*group)

    def within(c: int, number: Column, window) -> Column:
        return F.sum(F.when(F.col("cluster") == c, number).otherwise(0)).over(window)

    met = terms.select("*", *(within(c, x, Window.partitionBy(*group, "feature")).alias(f"_s_{c}") for c in clusters))
    rows = met.groupBy(id_col, *group, "cluster").agg(F.sum(x * x).cast("double").alias("_xn"), *(F.sum(x * F.col(f"_s_{c}")).alias(f"_dot_{c}") for c in clusters))
    rows = rows.select("*", *(within(c, F.lit(1), whole).alias(f"_m_{c}") for c in clusters), *(within(c, F.col("_xn"), whole).alias(f"_q_{c}") for c in clusters))
    total = {c: F.col(f"_m_{c}") * F.col("_xn") - 2 * F.col(f"_dot_{c}") + F.col(f"_q_{c}") for c in clusters}
    own = {c: F.col("cluster") == c for c in clusters}
    size = F.coalesce(*(F.when(own[c], F.col(f"_m_{c}")) for c in clusters))
    a = F.try_divide(F.coalesce(*(F.when(own[c], total[c]) for c in clusters)), size - 1)
    b = F.array_min(F.array(*(F.when(~own[c] & (F.col(f"_m_{c}") > 0), F.try_divide(total[c], F.col(f"_m_{c}"))) for c in clusters)))
    used = sum((F.when(F.col(f"_m_{c}") > 0, 1).otherwise(0) for c in clusters), F.lit(0))
    rows = rows.select(*group, size.alias("_own_m"), a.alias("a"), b.alias("b"), used.alias("_k"))
    a, b = F.col("a"), F.col("b")
    s = F.when((F.col("_own_m") <= 1) | b.isNull() | ((a == 0) & (b == 0)), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    out = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("_sil"), F.max("_k").alias("_k"))
    sil = F.when(F.col("_k") >= 2, F.col("_sil"))
    return out.select(*group, "n", sil.alias("silhouette"), F.abs(sil).alias("abs_silhouette"),
                      F.when(F.col("_k") >= 2, F.lit("ok")).otherwise(F.lit("one_cluster")).alias("status"))


def centres_from_terms(terms: DataFrame) -> DataFrame:
    return terms.select(F.col("slot").alias("cluster"), "feature", "value")


def minibatch_update(centres: np.ndarray, counts_n: np.ndarray, sums: np.ndarray,
                     sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``centre = (n c + sum x) / (n + m)`` and ``n += m`` for clusters with ``m > 0`` rows."""
    new = centres.copy()
    for k in range(len(centres)):
        m = sizes[k]
        if m > 0:
            new[k] = (counts_n[k] * centres[k] + sums[k]) / (counts_n[k] + m)
    return new, counts_n + sizes


def _add_nearest(block: Block, table: np.ndarray, centres: np.ndarray) -> None:
    """Add each row, and 1 in the last row of the table, to the column of its nearest centre; ties go to the first."""
    weights = np.vstack([centres.T, np.zeros(len(centres))])
    nearest = ((centres**2).sum(1) - 2 * block.margins(weights)).argmin(1)
    block.add_products(np.eye(len(centres))[nearest], table)


def assign_and_sum(blocks: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per centre, the sum and the number of the rows nearest to it, in one pass; ties go to the first centre."""
    shared = blocks.sparkSession.sparkContext.broadcast(centres)
    sums = sum_over(blocks, (centres.shape[1] + 1, len(centres)), lambda block, table: _add_nearest(block, table, shared.value))
    return sums[:-1].T, sums[-1]


def minibatch_steps(blocks: DataFrame, batch_ids: list[int], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One ``minibatch_update`` per batch, in the given order; returns the centres and the rows that each has averaged."""
    def step(state: np.ndarray, sums: np.ndarray, _: int) -> np.ndarray:
        return np.column_stack(minibatch_update(state[:, :-1], state[:, -1], sums[:-1].T, sums[-1]))

    start = np.column_stack([centres, np.zeros(len(centres))])
    state = step_by_group(blocks, batch_ids, start, start.T.shape, lambda block, table, now: _add_nearest(block, table, now[:, :-1]), step)
    return state[:, :-1], state[:, -1]


def dense_centres(centres: DataFrame, k: int, width: int = FEATURE_WIDTH) -> np.ndarray:
    """Centres as a ``k x width`` array (model-sized)."""
    out = np.zeros((k, width))
    for cluster, feature, val in centres.select("cluster", "feature", "value").collect():
        out[int(cluster), int(feature)] = val
    return out


def refine(posts: DataFrame, state: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """One assign-and-average step over a batch, on ``state`` of ``(slot, feature, value)``.

    ``posts`` hold the buckets of their tokens, as ``(label, indices)``, and are
    read once, where they lie.
    Feature -1 holds the number of rows a centre has averaged; without it the
    centre counts as a start only and moves to the mean of its first batch.
    """
    spark, seen = posts.sparkSession, F.col("feature") == -1
    centres = centres_from_terms(state.where(~seen))
    clusters = cluster_ids(centres)
    vectors, norms = np.zeros((width + 1, len(clusters))), np.zeros(len(clusters))
    entries = centres.groupBy("cluster", "feature").agg(F.max("value"), F.sum(F.col("value") * F.col("value")))
    for cluster, feature, value, square in entries.toPandas().itertuples(index=False):
        norms[clusters.index(cluster)] += square
        if feature < width:
            vectors[feature, clusters.index(cluster)] = value
    shared = spark.sparkContext.broadcast((vectors, norms))

    def add(block: Block, table: np.ndarray) -> None:
        own, norm = shared.value
        block.add_products(np.eye(len(norm))[(norm - 2 * block.margins(own)).argmin(1)], table)

    table = sum_over(loose_blocks(posts), (width + 1, len(clusters)), add) if clusters else np.zeros((width + 1, 0))
    new = spark.createDataFrame([(c, float(m)) for c, m in zip(clusters, table[-1])], "slot bigint, _m double")
    sizes = (state.select("slot").distinct().join(state.where(seen).select("slot", F.col("value").alias("_n")), "slot", "left")
             .join(new, "slot", "left").na.fill(0.0, ["_n", "_m"]))
    met, at = np.nonzero(table[:-1])
    sums = spark.createDataFrame(pd.DataFrame({"slot": np.array(clusters, np.int64)[at], "feature": met, "_sum": table[met, at]}),
                                 "slot bigint, feature bigint, _sum double")
    n, m, old = F.col("_n"), F.col("_m"), F.coalesce("value", F.lit(0.0))
    value = F.when(m > 0, (n * old + F.coalesce("_sum", F.lit(0.0))) / (n + m)).otherwise(old)
    moved = state.where(~seen).join(sums, ["slot", "feature"], "full").join(F.broadcast(sizes), "slot")
    return moved.select("slot", "feature", value.alias("value")).union(
        sizes.select("slot", F.lit(-1).cast("bigint"), n + m))
