"""Queries over small folders of made-up tables whose results are plain to see or to count."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from sentiflow.operators import batches as B
from sentiflow.operators import evaluation as EV
from sentiflow.operators import features as FE
from sentiflow.plans import file_queries, model_queries, saved_model_queries, text_queries
from sentiflow.session import work_dir
from sentiflow.sources.tables import PREDICTION_LOG_SCHEMA, TWEETS_SCHEMA

NOON = dt.datetime(2026, 3, 2, 12)


def bucket(word):
    return int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 65536


def folder_of(spark, posts, **tables):
    """A folder with ``tweets`` of (label, text), in this order, and other tables as (rows, schema)."""
    root = work_dir(spark, "made-up")
    spark.createDataFrame([(i, label, text, "someone", NOON, "train") for i, (label, text) in enumerate(posts)], TWEETS_SCHEMA).write.parquet(f"{root}/tweets.parquet")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


# The saved centres stand at the two words; the version that was not committed does not count.
CENTRES = {
    "saved_models": ([(7, "kmeans", 1, 1, None, 65536, True, NOON), (8, "kmeans", 2, 1, None, 65536, False, NOON)],
                     "model_id bigint, family string, version bigint, batches_seen bigint, intercept double, "
                     "feature_width bigint, committed boolean, saved_at timestamp"),
    "model_terms": ([(7, 0, bucket("good"), 1.0), (7, 1, bucket("bad"), 1.0), (8, 0, bucket("bad"), 5.0)],
                    "model_id bigint, slot bigint, feature bigint, value double"),
}


@pytest.fixture(scope="module")
def separable(spark):
    """One word decides the label."""
    return folder_of(spark, [(4, "good"), (0, "bad"), (4, "good good")] * 100 + [(0, "good"), (2, "bad"), (None, "bad"), (4, None)], **CENTRES)


def test_idf_and_tfidf(spark):
    texts = ["good good day", *["good day"] * 4, "bad day"]
    counts = FE.murmur_term_counts(spark.createDataFrame(list(enumerate(texts)), "row_no int, tweet string"), ["row_no"], "tweet")
    weights = FE.idf_weights(counts, F.lit(6))
    good, bad, day = 47896, 14308, 57453
    assert {r.feature: (r.df, r.weight) for r in weights.collect()} == {good: (5, pytest.approx(math.log(7 / 6))), bad: (1, 0.0), day: (6, 0.0)}
    found = {(r.row_no, r.feature): r.value for r in FE.tfidf(counts, weights).collect()}
    assert found[0, good] == pytest.approx(0.308301, abs=1e-6) and found[1, good] == pytest.approx(0.154151, abs=1e-6) and found[5, bad] == 0


def test_label_index_and_text_rank(spark):
    texts = ["b", "B", "a", " a", "b", "", "10", "9"]
    folder = folder_of(spark, [*zip([4, 4, 0, 0, 2, 4, 0, 2], texts), (None, "c"), (4, None)])
    found = {r.label: (r.n, r.label_index) for r in text_queries.label_index_by_batch(spark, folder).collect()}
    assert found == {0: (3, 0.0), 4: (3, 1.0), 2: (2, 2.0)}
    ranks = {r.row_no: r["rank"] for r in text_queries.text_rank_by_batch(spark, folder).collect()}
    order = sorted({t.strip(" ") for t in texts})
    assert ranks == {i: order.index(t.strip(" ")) for i, t in enumerate(texts)}


def test_folds_are_dealt_in_turn(spark):
    labels = [4 if i % 3 else 0 for i in range(38)]
    found = {r.row_no: r.fold for r in B.stratified_folds(spark.createDataFrame(list(enumerate(labels)), "row_no bigint, label bigint")).collect()}
    dealt = [(label, i % 5) for i, label in enumerate(sorted(labels))]
    expected = {}
    for c in (0, 4):
        folds = sorted(f for label, f in dealt if label == c)  # the first rows of a class fill fold 0, and so on
        expected |= dict(zip((i for i, label in enumerate(labels) if label == c), folds))
    assert found == expected


@pytest.mark.parametrize("query", [model_queries.logistic_regression_holdout, model_queries.linear_svm_holdout, model_queries.multinomial_nb_holdout])
def test_one_word_decides(spark, separable, query):
    r = query(spark, separable).first()
    assert r.n_train + r.n_valid == 301 and r.n_valid > 10
    assert r.roc_auc > 0.9 and r.accuracy > 0.9  # a single post has the wrong label


def test_clusters_of_two_words(spark):
    found = model_queries.kmeans_tfidf_clusters(spark, folder_of(spark, [(4, "good"), (0, "bad")] * 100)).collect()
    assert sum(r.n_valid_in_cluster for r in found) > 5 and all(r.silhouette == pytest.approx(1.0) and r.status == "ok" for r in found)


def test_saved_centres(spark, separable):
    r = saved_model_queries.saved_kmeans_inertia(spark, separable).first()
    assert (r.batch_id, r.n, r.inertia, r.score) == (0, 302, pytest.approx(100.0), pytest.approx(-100.0))  # "good good" lies 1 away
    agreement = saved_model_queries.cluster_label_agreement(spark, separable)
    r = agreement.first()
    assert (r.n, r.raw_agreement, r.mapped_agreement) == (301, pytest.approx(1 / 301), pytest.approx(300 / 301))
    assert agreement._jdf.queryExecution().optimizedPlan().toString().count("Generate inline(") == 1  # posts meet the centres once


def test_agreement_of_odd_posts(spark):
    unusable = [(None, "good"), (4, None), (2, "good")]
    posts = [(4, "good"), (4, "good"), (0, "good"), (4, ""), (0, ""), (0, "..."), (0, "bad"), (0, "bad")]  # without words, the first centre is taken
    found = saved_model_queries.cluster_label_agreement(spark, folder_of(spark, unusable + posts, **CENTRES)).collect()
    assert [tuple(r) for r in found] == [(0, 8, 3 / 8, 5 / 8)]  # the first cluster has as many posts of either label


def test_pooled_metrics_and_their_long_form(spark):
    rows = [(0, 4, 4, 0.9), (0, 4, 4, 0.8), (0, 4, 0, 0.4), (0, 4, 0, 0.3), (0, 0, 4, 0.8), (0, 0, 0, 0.2), (0, 0, 0, 0.1), (0, 0, 0, 0.1), (1, 4, 0, 0.4), (1, 2, 2, None)]
    log = spark.createDataFrame([(1, b, "linear_svm", i, label, p, s, NOON) for i, (b, label, p, s) in enumerate(rows)], PREDICTION_LOG_SCHEMA)
    assert {r.batch_no: (r.micro_precision, r.micro_recall) for r in EV.micro_precision_recall(log).collect()} == {0: (0.625, 0.625), 1: (0.5, 0.5)}
    found = {(r.batch_no, r.metric): r.value for r in EV.metrics_long_form(EV.batch_metrics(log)).collect()}
    assert {k: v for (b, k), v in found.items() if b == 0} == pytest.approx(
        {"accuracy": 0.625, "f1_micro": 0.625, "f1_binary": 4 / 7, "recall": 0.5, "precision": 2 / 3, "roc_auc": 0.84375})
    assert (1, "roc_auc") not in found and found[1, "precision"] == 0


def test_metric_files(spark):
    kind = "run_id bigint, model string, batch bigint, batch_size bigint, accuracy double, f1 double, recall double, precision double, logged_at timestamp"
    rows = [(1, "svm", b, 5000, 0.5 + b / 10, 0.5, None if b else 0.25, float("nan"), NOON) for b in (0, 1)]
    restart = (1, "svm", 1, 5000, 0.9, 0.9, 0.9, 0.9, NOON + dt.timedelta(hours=1))
    root = work_dir(spark, "metric-files")

    def written(log):
        file_queries.write_metric_files(spark.createDataFrame(log, kind), root)
        return {r.batch: (r.accuracy, r.recall, str(r.precision)) for r in file_queries.read_metric_files(spark, root).collect()}

    first = written([*rows, restart])
    assert first == written([*rows, restart]) == {0: (0.5, 0.25, "nan"), 1: (0.9, 0.9, "0.9")}
    assert written([(1, "svm", 0, 5000, 0.7, 0.7, 0.7, 0.7, NOON)]) == {0: (0.7, 0.7, "0.7"), 1: first[1]}
    assert {r.value for r in spark.read.text(root).collect()} >= {"Batch,Accuracy,F1,Recall,Precision"}


def test_rows_of_one_file_are_dealt_to_many_tasks(spark):
    folder = folder_of(spark, [(4, "good"), (0, "bad")] * 50)
    spark.read.parquet(f"{folder}/tweets.parquet").coalesce(1).write.parquet(f"{folder}/one/tweets.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small parts would be put together again
    try:
        rows = model_queries._split_rows(spark, f"{folder}/one")
        assert rows.rdd.getNumPartitions() > 1 and rows.count() == 100
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
