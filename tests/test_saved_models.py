"""Jobs that use or renew saved models, on made-up posts."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sentiflow.plans import insight_queries as iq
from sentiflow.plans import retraining as RT
from sentiflow.session import work_dir
from sentiflow.sources.model_store import ModelStore


def bucket(word):
    return int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 65536


@pytest.fixture()
def models(spark):
    """One logistic version: "good" is positive, "bad" is negative."""
    saved = spark.createDataFrame([(1, "logistic", 1, 1, None, 65536, True, dt.datetime(2026, 3, 1))],
                                  "model_id bigint, family string, version bigint, batches_seen bigint, intercept double, "
                                  "feature_width bigint, committed boolean, saved_at timestamp")
    terms = spark.createDataFrame([(1, 0, bucket("good"), 1.0), (1, 0, bucket("bad"), -1.0)],
                                  "model_id bigint, slot bigint, feature bigint, value double")
    return saved, terms


def test_retraining_publishes_only_what_got_better(spark, models):
    words = {4: "bad", 0: "good"}  # against the saved model
    rows = [(i, i // 8, "test" if i % 4 == 3 else "train", label, words[label]) for i, label in enumerate([0, 4, 4, 0, 4, 0, 0, 4] * 5)]
    posts = spark.createDataFrame(rows, "row_no bigint, batch_id bigint, split string, sentiment bigint, tweet string")
    store = ModelStore(spark, work_dir(spark, "models"), *models)
    first = {r.family: r for r in RT.retrain(posts, store).collect()}
    assert {f: (r.n_train, r.n_test, r.old_accuracy, r.new_accuracy, r.published) for f, r in first.items()} == {
        "logistic": (30, 10, 0.0, 1.0, True), "naive_bayes": (30, 10, None, 1.0, True), "sgd": (30, 10, None, 1.0, True)}
    again = RT.retrain(posts, store).collect()
    assert not any(r.published for r in again) and all(r.old_accuracy == 1.0 for r in again)
    assert store.saved_models().where(F.col("token").isNotNull()).count() == 3
    assert store.latest("logistic")["version"] == 2


def test_texts_meet_predictions_before_they_are_cut_into_words(spark):
    log = [(1, 0, "naive_bayes", 1, 4, 0), (1, 0, "naive_bayes", 1, 4, 0), (2, 0, "naive_bayes", 1, 4, 4), (1, 0, "linear_svm", 2, 0, 0), (1, 0, "kmeans", 2, 0, 4), (1, 0, "linear_svm", 9, 0, 4)]
    predictions = spark.createDataFrame(log, "run_id bigint, batch_no bigint, model string, tweet_id bigint, label bigint, prediction bigint")
    posts = spark.createDataFrame([(1, "Good day day"), (1, "good"), (2, "day"), (2, None), (3, "never")], "tweet_id bigint, tweet string")
    found = iq.word_errors(predictions, posts)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate explode" in plan and "Join Inner, (tweet_id" in plan.split("Generate explode")[1]
    assert {tuple(r) for r in found.collect()} == {
        ("naive_bayes", "good", 2, 1, 0.5, 0.5), ("naive_bayes", "day", 2, 1, 0.5, 0.5), ("linear_svm", "day", 1, 0, 0.0, 0.5)}
