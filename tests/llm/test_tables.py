"""The queries over a folder of tables, against plain calculations over the same tables."""

import hashlib
import re

import duckdb
import pyarrow.parquet as pq
import pytest

from sentiflow.llm import tables


def read(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_exact_copies(spark, folder):
    found = tables.exact_copies(spark, folder)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    expected = con.execute(tables.EXACT_COPIES_SQL)
    assert [c[0] for c in expected.description] == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = sorted(tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())
    assert rows == sorted(expected.fetchall()) and rows
    texts = {r["doc_id"]: re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "") for r in read(folder, "documents")}
    assert all(hashlib.sha256(texts[r[0]].encode()).hexdigest() == r[4] for r in rows)


def test_sample_like_benchmark(spark, folder):
    found = tables.sample_like_benchmark(spark, folder).collect()
    documents = read(folder, "documents")
    assert len(found) == len(documents)
    drawn = [r for r in found if r["rank"] is not None]
    assert sorted(r["rank"] for r in drawn) == list(range(1, 10 * sum(r.n_features >= 20 for r in found) // 100 + 1))


def test_vector_codes_by_label(spark, folder):
    found = tables.vector_codes_by_label(spark, folder).collect()
    labels = {r["vec_id"]: r["label"] for r in read(folder, "embeddings")}
    sums = {}
    for r in found:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert found and all(r.label_error == sums[labels[r.vec_id]] and re.fullmatch("[0-9a-f]{8}", r.code) for r in found)
    assert len({r.codebooks_sha256 for r in found}) == 1
