"""Vector codes against plain k-means on small rows, odd ones included."""

import math

import numpy as np
import pytest

from sentiflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code int"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    own = np.array([[math.floor(1024 * float(np.float32(x))) for x in v] for _, v in vectors], np.int64)
    first = np.array([i for i, _ in sorted(enumerate(vectors), key=lambda r: (r[1][0] is None, r[1][0], r[1][1]))][:entries])
    codes, error, books = [], np.zeros(len(own), np.int64), []
    for part in np.split(own, parts, axis=1):
        book = part[first]
        for turn in range(rounds + 1):
            away = ((part[:, None] - book)**2).sum(2)
            near = away.argmin(1)
            if turn < rounds:
                book = np.array([part[near == e].sum(0) // (near == e).sum() if (near == e).any() else book[e] for e in range(len(book))])
        codes.append(near)
        error += away.min(1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in np.array(codes).T], error, books


@pytest.mark.parametrize("spread, largest", [(0.02, 1.0), (1.0, 1.0), (0.3, 3000.0)])
def test_compress(spark, spread, largest, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAF", 8)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (largest * (centres[i % 12] + spread * rng.normal(size=16))).astype(np.float32).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[3][1]) for i in range(200)] + [vectors[8], (-1, vectors[5][1]), (-2, vectors[5][1])]  # copies, equal entries
    odd = [(2000, None), (2001, []), (2002, [None] * 16), (-5, [float("nan")] * 16), (-6, [float("inf")] + [0.0] * 15), (2003, [1.0])]
    table = spark.createDataFrame([(*v, i % 3 or None, 5) for i, v in enumerate(vectors + odd)], SCHEMA).repartition(3)
    found, books = vector_codes.compress(table, entries=40, rounds=3)
    codes, error, plain_books = plain_codes(vectors, 4, 40, 3)
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert all((a == b).all() for a, b in zip(books, plain_books, strict=True))
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(
        str((v[0], i % 3 or None, c, int(e))) for i, (v, c, e) in enumerate(zip(vectors, codes, error)))


def test_balls_are_owned_as_a_whole():
    rng = np.random.default_rng(5)
    centres = rng.integers(-5000, 5000, (20, 8))
    points = np.repeat(centres, 100, axis=0) + rng.integers(-50, 50, (2000, 8))
    tree = vector_codes.Tree.of(points)
    assert sorted(tree.order.tolist()) == list(range(2000)) and (tree.points == points[tree.order]).all()
    codes, sums, counts, looked = tree.assign(centres)
    plain = ((points[:, None] - centres)**2).sum(2).argmin(1)
    assert (codes == plain[tree.order]).all() and (counts == np.bincount(plain, minlength=20)).all()
    assert all((sums[e] == points[plain == e].sum(0)).all() for e in range(20))
    assert looked < 200


def test_empty_table(spark):
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, 1)], SCHEMA))
    assert codes.collect() == [] and len(books) == 4
