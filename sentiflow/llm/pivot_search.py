"""Exact search for the largest inner products, with a table of distances to pivots.

Vectors get one more component that makes them equally long; then a larger
product means a smaller distance, and the triangle inequality applies.  Every
vector's distances to a set of pivots are computed once.  The largest
difference to a query's own distances is the best lower bound; candidates are
evaluated in order of that bound, until none that is left can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block of candidates, and queries of a block; pivots; candidates evaluated first.
BLOCK, QUERIES, PIVOTS, STEP = 8192, 512, 32, 256


def is_complete(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _distances(vectors: np.ndarray, extra: np.ndarray, pivots: np.ndarray, pivot_extra: np.ndarray) -> np.ndarray:
    """Distances of lengthened vectors to the pivots: one row per pivot."""
    a, b = vectors.astype(np.float64), pivots.astype(np.float64)
    square = (a**2).sum(1)[:, None] + extra[:, None]**2 + (b**2).sum(1) + pivot_extra**2 - 2 * (a @ b.T + np.outer(extra, pivot_extra))
    return np.ascontiguousarray(np.sqrt(np.maximum(square, 0)).T, np.float32)


def _nearest(query: np.ndarray, own: int, far: np.ndarray, limit: float, ids: np.ndarray, vectors: np.ndarray,
             table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of one block for a query, by score and then by smaller id."""
    difference = table - far[:, None]
    bound = np.abs(difference, out=difference).max(0)
    order = np.argsort(bound)
    # The highest score a candidate can have; the slack is far above the rounding of the distances.
    highest = (limit - bound[order].astype(np.float64)**2) / 2 + 1e-5 * limit + 1e-5
    best, score = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, STEP
    while at < len(order) and not (len(score) == k and highest[at] < score[-1]):
        part = order[at:at + step]
        part = part[ids[part] != own]
        found = (vectors[part] @ query).astype(np.int64)
        if len(score) == k:
            part, found = part[found >= score[-1]], found[found >= score[-1]]
        best, score = np.append(best, ids[part]), np.append(score, found)
        top = np.lexsort((best, -score))[:k]
        best, score = best[top], score[top]
        at, step = at + step, 2 * step
    return best, score


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 20, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, ties to the smaller key.

    Both tables hold a ``key`` and a ``vector`` of whole numbers whose products
    fit 64 bits.  Returns ``query_id, rank, vec_id, score``.  A query is not its
    own candidate.  Vectors that are null, empty, or hold a null take no part,
    nor do null keys and vectors of another length than most; of rows that
    repeat a key one counts.  Extra columns are ignored.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("v"))
        return rows.where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull())).groupBy("id").agg(F.min("v").alias("v"))

    spark, all_ = vectors.sparkSession, clean(vectors).checkpoint()
    result = "query_id bigint, vec_id bigint, score bigint"
    sizes = all_.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("longest")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    width, longest, blocks = sizes["size"], sizes["longest"], sizes["n"] // BLOCK + 1
    all_ = all_.where(F.size("v") == width)
    pivots = np.array([r.v for r in all_.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()], np.int64)

    def extra(rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(longest - (rows.astype(np.float64)**2).sum(1), 0))

    def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return rows["id"].to_numpy(), rows["v"].combine_chunks().flatten().to_numpy().reshape(-1, width)

    def row(block: pa.Scalar, ids: np.ndarray, rows: np.ndarray, table: np.ndarray) -> pa.Table:
        return pa.table({"block": pa.array([block.as_py()], pa.int64()), **{n: pa.array([a.tobytes()], pa.binary()) for n, a in (("ids", ids), ("vectors", rows), ("far", table))}})

    def candidates(rows: pa.Table) -> pa.Table:
        ids, own = matrix(rows)
        return row(rows["block"][0], ids, own, _distances(own, extra(own), pivots, extra(pivots)))

    def asked(rows: pa.Table) -> pa.Table:
        ids, own = matrix(rows)
        return row(rows["block"][0], ids, own, _distances(own, np.zeros(len(own)), pivots, extra(pivots)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                q, ids = np.frombuffer(pair["q_ids"], np.int64), np.frombuffer(pair["ids"], np.int64)
                own, vectors = (np.frombuffer(pair[n], np.int64).reshape(-1, width) for n in ("q_vectors", "vectors"))
                far, table = (np.frombuffer(pair[n], np.float32).reshape(len(pivots), -1) for n in ("q_far", "far"))
                limit = (own.astype(np.float64)**2).sum(1) + longest
                if longest < 1 << 52:  # products are then exact in doubles, which multiply faster
                    own, vectors = own.astype(np.float64), vectors.astype(np.float64)
                found = [_nearest(own[i], q[i], far[:, i], limit[i], ids, vectors, table, k) for i in range(len(q))]
                yield pa.record_batch({"query_id": pa.array(np.repeat(q, [len(b) for b, _ in found])),
                                       "vec_id": pa.array(np.concatenate([b for b, _ in found])), "score": pa.array(np.concatenate([s for _, s in found]))})

    packed = "block bigint, ids binary, vectors binary, far binary"
    tables = (all_.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(candidates, packed))
    wanted = clean(queries).where(F.size("v") == width).checkpoint()
    asking = (wanted.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(wanted.count() // QUERIES + 1)))
              .groupBy("block").applyInArrow(asked, packed)
              .select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                      *(F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "far"))))
    found = asking.join(tables, "block").select("q_ids", "q_vectors", "q_far", "ids", "vectors", "far").mapInArrow(run, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
