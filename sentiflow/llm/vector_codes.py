"""Compresses vectors to short codes: the nearest entry of a codebook for each of their parts.

Codebooks are learned by k-means over whole numbers, so results are exact
whatever the order of the rows.  Every block of vectors holds a metric tree for
each part position, built once from the middle out: about as many anchors as
the square root of the points attract the points nearest to them, are merged
pairwise up to one ball, and are divided further below.  A ball keeps the sum
and the number of its points.  An assignment walks down the tree with the
entries that may still be nearest to some point of the ball; once one is left,
the whole ball is counted for it without a look at its points.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.pivot_search import is_complete
from sentiflow.session import checkpoint_root

#: Vectors of a block; points of a ball that is not divided; largest size of a component after scaling.
BLOCK, LEAF, LARGEST = 4096, 48, 1 << 26


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Deal points to about the square root of their number of anchors, each to the nearest one."""
    far = np.linalg.norm(points - points[0], axis=1)
    chosen, owner = [0], np.zeros(len(points), np.int64)
    while len(chosen)**2 < len(points):
        new = int(far.argmax())  # the point worst served becomes the next anchor
        if far[new] == 0:
            break
        gaps = np.linalg.norm(points[chosen] - points[new], axis=1)
        maybe = np.flatnonzero(2 * far > gaps[owner])  # nearer points cannot change their anchor
        distance = np.linalg.norm(points[maybe] - points[new], axis=1)
        nearer = distance < far[maybe]
        far[maybe[nearer]], owner[maybe[nearer]] = distance[nearer], len(chosen)
        chosen.append(new)
    order = np.argsort(owner, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(owner[order])) + 1)


def _grow(points: np.ndarray, rows: np.ndarray):
    """A tree over some rows of points: an array of rows, or a pair of trees."""
    groups = [rows[g] for g in _anchors(points[rows])] if len(rows) > LEAF else [rows]
    if len(groups) == 1:
        return rows
    balls = [_grow(points, g) for g in groups]
    centres = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres)])
    sizes = np.array([len(g) for g in groups], float)
    joint = (np.linalg.norm(centres[:, None] - centres, axis=2) + radii + radii[:, None]) / 2
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(balls) - 1):  # merge the two balls that fit in the smallest one
        a, b = np.unravel_index(joint.argmin(), joint.shape)
        radii[a] = max(joint[a, b], radii[a], radii[b])
        centres[a] = (sizes[a] * centres[a] + sizes[b] * centres[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        balls[a] = (balls[a], balls[b])
        joint[b] = joint[:, b] = np.inf
        live = np.isfinite(joint[a])
        joint[a, live] = joint[live, a] = (np.linalg.norm(centres[live] - centres[a], axis=1) + radii[live] + radii[a]) / 2
        root = a
    return balls[root]


@dataclass
class Tree:
    """Balls over the points of a block; the points of a ball stand together."""

    order: np.ndarray    # the row of each point in the block
    points: np.ndarray   # whole numbers
    begin: np.ndarray    # of each ball: its first point, the one after its last, and its second child, 0 if it has none
    end: np.ndarray
    second: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(points: np.ndarray) -> Tree:
        floats, order, begin, end, second = points.astype(np.float64), [], [], [], []
        stack, at = [(_grow(floats, np.arange(len(points))), None)], 0
        opened = []  # balls whose end is not known yet, with the number of points still to come
        while stack:
            ball, parent = stack.pop()
            me = len(begin)
            if parent is not None:
                second[parent] = me
            begin.append(at), end.append(0), second.append(0)
            if isinstance(ball, tuple):
                stack += [(ball[1], me), (ball[0], None)]  # the first child follows its parent
                opened.append(me)
            else:
                order.append(ball)
                at += len(ball)
                end[me] = at
        for ball in reversed(opened):
            end[ball] = end[second[ball]]
        order = np.concatenate(order)
        points, floats, begin, end = points[order], floats[order], np.array(begin), np.array(end)
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
        sums = running[end] - running[begin]
        centres = sums / (end - begin)[:, None]
        radii = np.array([np.sqrt(((floats[b:e] - c)**2).sum(1).max()) for b, e, c in zip(begin, end, centres)])
        return Tree(order, points.astype(np.int32), begin, end, np.array(second), centres, radii, sums)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """The nearest entry of each point, the lower one of equals; sums and counts by entry; and points looked at."""
        exact = np.float64 if max(np.abs(entries).max(), np.abs(self.points).max()) < 1 << 20 else np.int64
        own, floats = entries.astype(exact), entries.astype(np.float64)
        lengths = (own**2).sum(1)
        squares = (floats**2).sum(1)
        gaps = np.sqrt(np.maximum(squares[:, None] + squares - 2 * floats @ floats.T, 0)) * (1 + 1e-9) + 1e-3
        codes, looked = np.zeros(len(self.points), np.int64), np.zeros(len(self.points), bool)
        sums, counts = np.zeros(entries.shape, np.int64), np.zeros(len(entries), np.int64)
        stack = [(0, np.sort(np.unique(entries, axis=0, return_index=True)[1]))]  # of equal entries only the first can win
        while stack:
            ball, left = stack.pop()
            away = ((floats[left] - self.centres[ball])**2).sum(1)
            best = away.argmin()
            # Beyond this difference at the centre, the best entry is nearer to every point of the ball.
            left = left[away - away[best] <= 2 * self.radii[ball] * gaps[left[best], left] + 1e-9 * away + 1e-6]
            begin, end = self.begin[ball], self.end[ball]
            if len(left) == 1:
                codes[begin:end] = left[0]
                sums[left[0]] += self.sums[ball]
                counts[left[0]] += end - begin
            elif self.second[ball]:
                stack += [(self.second[ball], left), (ball + 1, left)]
            else:
                codes[begin:end] = left[(lengths[left] - 2 * (self.points[begin:end].astype(exact) @ own[left].T)).argmin(1)]
                looked[begin:end] = True
        np.add.at(sums, codes[looked], self.points[looked].astype(np.int64))
        return codes, sums, counts + np.bincount(codes[looked], minlength=len(entries)), int(looked.sum())


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part position and encode every vector; returns the codes and the codebooks.

    A component x counts as ``floor(scale * x)``, at most 2**26 in size.  Vectors
    are cut into ``parts`` equal parts.  A codebook starts from the vectors with
    the smallest keys, ``entries`` of them (256 at most); each round replaces an
    entry by the floored mean of the parts nearest to it, an unused one stays.

    The codes have all columns of ``vectors`` but the vector itself, and ``code``
    (two hexadecimal digits for each part) and ``error`` (the squared distance to
    the entries).  Input columns of these names are replaced.  Vectors that are
    null, not finite, or of another length than most are left out; repeated rows
    count each; null keys come last.  An empty table gives no codes and empty
    codebooks.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    others = [f for f in vectors.schema if f.name not in (vector, "code", "error")]
    whole = vectors.where(is_complete(vector)).select(F.struct(*(F.col(f"`{f.name}`") for f in others)).alias("row"), F.col(key).alias("key"),
                                                      F.col(vector).cast("array<double>").alias("v"))
    coded = T.StructType([*others, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    size = whole.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], coded), [np.zeros((0, 0), np.int64)] * parts
    width = size["size"]
    whole = whole.where(F.size("v") == width)
    edges = [width * p // parts for p in range(parts + 1)]

    def scaled(rows: np.ndarray) -> list[np.ndarray]:
        own = np.clip(np.floor(rows.reshape(-1, width) * scale), -LARGEST, LARGEST).astype(np.int64)
        return [own[:, a:b] for a, b in zip(edges, edges[1:])]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole_batch in batches:
            for at in range(0, len(whole_batch), BLOCK):
                batch = whole_batch.slice(at, BLOCK)
                trees = [pickle.dumps(Tree.of(p)) for p in scaled(batch["v"].flatten().to_numpy(zero_copy_only=False))]
                yield pa.record_batch({"rows": pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["row"]),
                                       "trees": pa.array([trees], pa.list_(pa.binary()))})

    kind = T.StructType([T.StructField("rows", T.ArrayType(whole.schema["row"].dataType)), T.StructField("trees", T.ArrayType(T.BinaryType()))])
    blocks = whole.select("row", "v").mapInArrow(plant, kind).checkpoint()
    start = whole.orderBy(F.asc_nulls_last("key"), "v").select("v").limit(entries).collect()
    books = scaled(np.array([r.v for r in start], np.float64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = [np.zeros(b.shape, np.int64) for b in books], [np.zeros(len(b), np.int64) for b in books]
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                for p, tree in enumerate(trees):
                    _, more, n, _ = pickle.loads(tree).assign(books[p])
                    sums[p] += more
                    counts[p] += n
        for p, (own, n) in enumerate(zip(sums, counts)):
            used = np.flatnonzero(n)
            yield pa.record_batch({"part": pa.array([p] * len(used), pa.int32()), "entry": pa.array(used, pa.int32()), "n": pa.array(n[used]),
                                   "sums": pa.array(list(own[used]), pa.list_(pa.int64()))})

    for _ in range(rounds):
        found = blocks.select("trees").mapInArrow(count, "part int, entry int, n bigint, sums array<bigint>")
        total = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(max(np.diff(edges))))).alias("sums"))
        new = [b.copy() for b in books]
        for r in total.collect():  # as many rows as the codebooks have entries
            new[r.part][r.entry] = [s // r.n for s in r.sums[:new[r.part].shape[1]]]
        books = new

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, trees in enumerate(batch["trees"].to_pylist()):
                rows = batch["rows"].slice(i, 1).flatten()
                codes, error = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
                for p, tree in enumerate(map(pickle.loads, trees)):
                    own = tree.assign(books[p])[0]
                    codes[tree.order, p] = own
                    error[tree.order] += ((tree.points - books[p][own])**2).sum(1)
                yield pa.record_batch([*rows.flatten(), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], coded.names)

    return blocks.mapInArrow(encode, coded), books
