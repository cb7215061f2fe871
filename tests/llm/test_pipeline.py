"""The stages from raw documents to packed sequences, on made-up documents with odd rows."""

import random

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from sentiflow.session import work_dir

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words int, score string, row int"


@pytest.fixture(scope="module")
def folder(spark):
    rnd, root = random.Random(5), work_dir(spark, "documents")
    good, junk, bad = ([f"{stem}{i}" for i in range(300)] for stem in ("word", "zz#", "hate"))

    def text(words, n=60):
        return " ".join(rnd.choice(words) for _ in range(n))

    shared = text(good, 50)  # a passage that several documents hold
    rows, labels = [], []
    for i in range(400):
        kind = ("good", "junk", "toxic", "good")[i % 4]
        own = {"good": text(good), "junk": text(junk), "toxic": text(good) + " " + text(bad, 20)}[kind]
        rows.append((i, own + (" " + shared if i in (4, 8) else "")))
        labels.append((i, int(kind != "junk"), int(kind == "toxic")))
    rows += [(1000, rows[0][1]), (0, rows[0][1]), (0, text(good)), (None, text(good)), (1001, None), (1002, ""), (1003, " ".join([text(good)] * 400))]
    docs = spark.createDataFrame([(k, t, "en", f"s{(k or 0) % 3}" if k != 8 else None, len(t or ""), -1, "kept", 7) for k, t in rows], SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1, 0), (0, None, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        before, path = docs, work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == before.columns
        assert docs.where("n_words <> -1 or score <> 'kept' or row <> 7").count() == 0
        kept[name] = [r.doc_id for r in docs.collect()]
    judged = [set(range(400)) & set(kept[n]) for n in ("keep_good", "drop_toxic")]
    assert len(judged[0] & set(range(1, 400, 4))) < 10 and len(judged[0] - set(range(1, 400, 4))) > 290
    assert len(judged[1] & set(range(2, 400, 4))) < 10 and len(judged[1] - set(range(2, 400, 4))) > 180
    assert 1000 not in kept["drop_near_duplicates"] and kept["drop_near_duplicates"].count(0) == 2  # two texts share this id
    texts = {r.doc_id: r.text for r in docs.where("doc_id in (4, 8, 12)").collect()}
    assert {k: len(t.split()) for k, t in texts.items()} == {4: 60, 8: 60, 12: 60}
    assert docs.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id", "doc_tokens").distinct().count() >= len(set(kept["cut_repeats"]))


def test_stages_of_an_empty_table(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, none, folder).count() for _, stage in pipeline.STAGES] == [0] * 5
