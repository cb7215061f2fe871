"""Near-duplicate vectors by cosine, compared between cells of a spherical k-means.

Each vector lives in the cell of its nearest centre.  It is compared with the
vectors of its own cell and of every cell that a vector linked to it can live
in, so no link is missed.  Vectors without any clusters are then all compared
with each other; clusters that lie apart are not.  Pairs of blocks are
multiplied; only counts and one link per vector leave a pair of blocks, never
the pairs of vectors.  A crowded cell is cut into several blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components
from sentiflow.llm.pivot_search import is_complete

#: Vectors the centres are learned from; vectors per cell aimed at; most cells; vectors in a block.
SAMPLE, PER_CELL, MOST_CELLS, BLOCK = 20_000, 6000, 1024, 8192
_SLICE = 256  # rows of a block that are multiplied at a time


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of unit vectors; a cell that loses all its vectors keeps its centre."""
    centres = rows[np.random.default_rng(5).permutation(len(rows))[:cells]].copy()
    for _ in range(rounds):
        own = (rows @ centres.T).argmax(1)
        order = np.argsort(own, kind="stable")
        used, begin = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(rows[order], begin, axis=0)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres[used] = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres[used])
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's home cell, and a table of the cells that vectors linked to it can live in.

    Unit vectors with a cosine of ``threshold`` are sqrt(2 - 2 * threshold)
    apart, so a vector further than that from the border of a cell has no link
    into it.
    """
    products = rows @ centres.T
    home = products.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    from_border = (products[np.arange(len(rows)), home][:, None] - products) / apart[home]
    return home, from_border <= np.sqrt(max(2 - 2 * threshold, 0)) + 1e-6


def _roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of a table of links reaches within it."""
    last, far = None, np.iinfo(np.int64).max
    while last is None or (left != last).any():
        last, left, right = left, left.copy(), right.copy()
        for at in range(0, len(left), _SLICE):
            part = slice(at, at + _SLICE)
            left[part] = np.minimum(left[part], np.where(linked[part], right, far).min(1))
            right = np.minimum(right, np.where(linked[part], left[part, None], far).min(0))
    return left, right


def vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``, and group what is linked.

    Returns one row per key: ``n_links``, the other vectors linked directly,
    ``component_id``, the smallest key reached by links, and ``kept``, true for
    that one.  Vectors that are null, zero, not finite, or of another length
    than most link with nothing.  Rows that repeat a key count once, rows
    without one are left out.  Extra columns are ignored.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"))
            .where("id is not null").groupBy("id").agg(F.min("v").alias("v")).checkpoint())
    whole = rows.where(is_complete("v")).where(F.exists("v", lambda x: x != 0))
    size = whole.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width, n = size["size"], size["count"]
    whole = whole.where(F.size("v") == width)

    def unit(column: pa.ChunkedArray) -> np.ndarray:
        flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        own = flat.flatten().to_numpy().reshape(-1, width)
        own = own / np.abs(own).max(1, keepdims=True)  # so that no square leaves the range of a double
        return own / np.linalg.norm(own, axis=1, keepdims=True)

    sample = whole.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    centres = spherical_kmeans(unit(sample["v"]), min(MOST_CELLS, n // PER_CELL + 1))

    def place(batches):
        for batch in batches:
            own = unit(batch["v"])
            home, near = cells_of(own, centres, threshold)
            yield pa.record_batch({
                "id": batch["id"], "home": pa.array(home.astype(np.int32)), "v": pa.array([v.tobytes() for v in own], pa.binary()),
                "cells": pa.array([np.flatnonzero(n).astype(np.int32) for n in near], pa.list_(pa.int32()))})

    placed = whole.mapInArrow(place, "id bigint, home int, v binary, cells array<int>").checkpoint()
    cut, blocks = [], 0
    for cell, count in sorted(placed.groupBy("home").count().collect()):  # as many rows as there are cells
        cut.append((cell, blocks, count // BLOCK + 1))
        blocks += count // BLOCK + 1
    cut = F.broadcast(spark.createDataFrame(cut, "cell int, first int, parts int"))
    paired = (placed.join(cut.withColumnRenamed("cell", "home"), "home")
              .select("id", "v", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("block"), F.explode("cells").alias("cell"))
              .join(cut, "cell").withColumn("other", F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)))
              .select("id", "v", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(group: pa.Table) -> pa.Table:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        ids, lower = group["id"].to_numpy(), group["block"].to_numpy() == low
        own = np.frombuffer(b"".join(group["v"].to_pylist())).reshape(-1, width)
        left, right = np.flatnonzero(lower), np.flatnonzero(lower if low == high else ~lower)
        others, linked = own[right].T, np.zeros((len(left), len(right)), bool)
        for at in range(0, len(left), _SLICE):
            linked[at:at + _SLICE] = own[left[at:at + _SLICE]] @ others >= threshold
        if low == high:
            np.fill_diagonal(linked, False)
        some, met = linked.any(1), linked.any(0)
        left, right, linked = ids[left[some]], ids[right[met]], linked[some][:, met]
        sides = list(zip((left, right), (linked.sum(1), linked.sum(0)), _roots(linked, left, right)))
        sides = sides[:1] if low == high else sides  # within a block, the columns repeat the rows
        return pa.table({n: np.concatenate(c).astype(np.int64) for n, c in zip(("id", "links", "root"), zip(*sides))})

    found = paired.groupBy("low", "high").applyInArrow(compare, "id bigint, links bigint, root bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("id", "root"))
    component = F.coalesce("component", "id")
    return (rows.select("id").join(links, "id", "left").join(roots, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")))
