"""Vector operators and web archives against brute force on small rows, odd ones included."""

import hashlib

import numpy as np
import pytest

from sentiflow.llm import pivot_search, vector_dedup, warc


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + rng.normal(size=16) * (0.05 if i % 3 else 0.5)).tolist()) for i in range(900)]
    return [*rows, (900, None), (901, []), (902, [float("nan")] * 16), (903, [0.0] * 16), (904, [1.0, None] * 8), (905, [1.0]),
            (906, [float("inf")] + [0.0] * 15), (907, rows[5][1]), rows[6], (None, rows[7][1])]


def test_vector_groups(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PER_CELL", 150)
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)  # crowded cells are cut
    table = spark.createDataFrame([(*r, 1) for r in vectors], "vec_id bigint, embedding array<double>, n_links int")
    found = vector_dedup.vector_groups(table).toPandas().sort_values("vec_id", ignore_index=True)
    assert found.vec_id.tolist() == list(range(908))
    ids = np.array([*range(900), 907])
    own = np.array([dict(r for r in vectors if r[0] is not None)[i] for i in ids])
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    linked = own @ own.T >= 0.9
    np.fill_diagonal(linked, False)
    got = found.set_index("vec_id")
    assert (got.n_links[ids].to_numpy() == linked.sum(1)).all()
    root = ids.copy()
    for _ in range(50):
        root = np.minimum(root, np.where(linked, root, 10**6).min(1))
    assert (got.component_id[ids].to_numpy() == root).all()
    assert (found.kept == (found.vec_id == found.component_id)).all()


@pytest.mark.parametrize("threshold", [0.9, 0.7])
def test_links_across_cells(spark, monkeypatch, threshold):
    monkeypatch.setattr(vector_dedup, "PER_CELL", 50)
    rng = np.random.default_rng(3)
    one, step = rng.normal(size=(2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    step -= (step * one).sum(1, keepdims=True) * one
    step /= np.linalg.norm(step, axis=1, keepdims=True)
    cosine = threshold + 0.001  # each vector has one partner, just near enough
    rows = np.concatenate([one, cosine * one + np.sqrt(1 - cosine**2) * step])
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>")
    found = vector_dedup.vector_groups(table, threshold=threshold).toPandas().set_index("vec_id").sort_index()
    assert (found.n_links == 1).all() and (found.component_id == found.index % 1000).all()


def test_top_products(spark, vectors, monkeypatch):
    monkeypatch.setattr(pivot_search, "BLOCK", 200)
    monkeypatch.setattr(pivot_search, "QUERIES", 10)
    whole = {i: np.floor(np.array(v) * 8).astype(int) for i, v in vectors if i is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all()}
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in whole.items()), (950, None), (951, [1]), (952, [None] * 16)], "vec_id bigint, vector array<bigint>")
    found = pivot_search.top_products(table.where("vec_id % 20 = 0"), table, k=7).collect()
    expected = {(q, rank + 1, i, -s) for q in whole if q % 20 == 0
                for rank, (s, i) in enumerate(sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:7])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert pivot_search.top_products(table.limit(0), table.limit(0)).count() == 0


def test_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK", 7)
    monkeypatch.setattr(warc, "PART", 20)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 2000)
    long = "<p>" + "word " * 50
    pages = [(i, f"https://www.site{i % 4}.example/a?p={i % 9}", long if i % 5 == 0 else f"<b>{i}</b>\r\n\r\né" + "x" * i) for i in range(80)]
    pages += [(80, None, None), (81, "http://[broken", ""), (82, "no address\nat all", None), (None, "https://a.example/", "nameless"), (5, pages[5][1], long)]
    table, folder = spark.createDataFrame(pages, "page_id bigint, url string, html string"), tmp_path.as_uri()
    captures = warc.write_archives(table, folder)
    index = warc.CaptureIndex(captures)
    assert captures.count() == len(pages) and len(index.tops) > 1
    found = warc.read_captures(index.find(captures.select("key")), folder).collect()
    key = lambda rows: sorted(rows, key=str)
    assert key((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in found) == key(
        (i, "revisit" if h == long and i else "response", 0 if h == long and i else None, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
        for i, _, h in pages)
    one = index.find(spark.createDataFrame([(warc.reversed_key(pages[3][1], 3),), ("missing",)], "key string"))
    assert [bytes(r.payload).decode() for r in warc.read_captures(one, folder).collect()] == [pages[3][2]]
    assert warc.CaptureIndex(captures.limit(0)).find(captures.select("key")).count() == 0
