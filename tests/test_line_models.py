"""Models of several lines at once against each line alone, and odd lines, on made-up posts."""

import numpy as np
import pytest

from sentiflow.operators import line_models as LM

TERMS = "line_id bigint, row_no bigint, label bigint, holdout boolean, feature int, value double"


@pytest.fixture(scope="module")
def terms(spark):
    """Two lines whose words lean to a class without separating it, on very different scales."""
    rng, rows = np.random.default_rng(8), []
    for i in range(160):
        line, label = i % 2, int(4 * (rng.random() < 0.5))
        for feature in range(3):
            if rng.random() < (0.7 if (feature == 0) == (label == 4) else 0.4):
                rows.append((line, i, label, i % 5 == 0, feature, float(rng.integers(1, 4)) * (100 if line else 1)))
    return spark.createDataFrame(rows, TERMS).persist()


def test_lines_fitted_together_equal_a_line_fitted_alone(terms):
    def scores(part):
        posts = part.select(*LM._POST).distinct()
        return {(r.model, r.row_no): r.score for r in LM.linear_scores(posts, part, svm_steps=60).where("line_id = 0").collect()}

    together, alone = scores(terms), scores(terms.where("line_id = 0"))
    assert len({m for m, _ in alone}) == 2 and len(set(alone.values())) > 10
    for model, slack in (("logistic_regression", 0.02), ("linear_svm", 0.1)):  # the hinge loss is flat around its best intercept
        assert [together[k] for k in alone if k[0] == model] == pytest.approx([alone[k] for k in alone if k[0] == model], abs=slack)


def test_held_out_posts_join_the_cluster_of_their_kind(spark):
    rows = [(line, 100 * line + i, 4, i % 4 == 3, 7 * (i % 3 > 0) + line, 1.0 + i / 50) for line in range(3) for i in range(24)]
    terms = spark.createDataFrame(rows, TERMS)
    found = {r.row_no: r.cluster for r in LM.two_clusters(terms.select(*LM._POST), terms).collect()}
    assert found == {r[1]: int(r[1] % 100 % 3 > 0) for r in rows if r[3]}


def test_line_without_known_words(spark):
    rows = [(1, i, 4 * (i % 2), i > 3, f"word{i}") for i in range(8)] + [(2, 8, 4, False, ""), (3, 9, 2, True, "x"), (3, 10, 2, False, "x")]
    posts = spark.createDataFrame(rows, "line_id bigint, row_no bigint, label bigint, holdout boolean, text string")
    got = {(r.line_id, r.model): (r.n_train, r.n_valid, r.metric, r.status) for r in LM.evaluate_lines(posts).collect()}
    assert len(got) == 12
    assert {got[1, m] for m in LM.CLASSIFIERS} == {(4, 4, 0.5, "ok")} and got[1, "kmeans"] == (4, 4, None, "one_cluster")
    assert {got[2, m] for m in (*LM.CLASSIFIERS, "kmeans")} == {(1, 0, None, "no_rows")}
    assert got[3, "naive_bayes"] == (1, 1, None, "no_rows") and got[3, "kmeans"] == (1, 1, None, "one_cluster")


def test_steps_of_the_learners_start_no_jobs(spark, terms):
    context = spark.sparkContext
    context.setJobGroup("steps of the learners", "")
    posts = terms.select(*LM._POST).distinct()
    assert LM.linear_scores(posts, terms).count() == 2 * LM.two_clusters(posts, terms).count() > 0
    jobs = context.statusTracker().getJobIdsForGroup("steps of the learners")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20
