"""All saved classifiers in one pass against each by itself, on made-up posts."""

from pyspark.sql import functions as F

from sentiflow.operators import features as FE
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB
from sentiflow.operators import saved_classifiers as SC


def test_one_pass_predicts_what_each_model_does(spark):
    words = ["good", "bad", "sun", "rain", "tea", "new"]
    posts = [(i, 4 * (i % 2), " ".join(w for k, w in enumerate(words) if (i * 7 + 3) >> k & 1)) for i in range(40)] + [(40, 0, ""), (41, 4, "unseen words")]
    rows = spark.createDataFrame(posts, "row_no bigint, label bigint, text string")
    counts = FE.md5_term_counts(rows, ["row_no", "label"], "text")
    seen = counts.where("row_no < 30")
    state = NB.bernoulli_counts(seen, rows.where("row_no < 30"))
    weights = seen.select(F.explode(F.array(F.lit("logistic"), F.lit("sgd"))).alias("family"), "feature").distinct().select(
        "family", "feature", (F.pmod(F.xxhash64("family", "feature"), F.lit(21)) - 10.0).alias("weight"))
    intercepts = spark.createDataFrame([("logistic", 0.5), ("sgd", -1.5)], "family string, intercept double")

    found = SC.predict(rows, ["row_no"], "text", SC.load_classifiers(weights, intercepts, state))
    plan = found._jdf.queryExecution().executedPlan().toString()  # before it runs, so that each step is in it once
    got = {(r.row_no, f): r[f] for r in found.collect() for f in ("logistic", "sgd", "naive_bayes")}
    wanted = {(r.row_no, r.family): r.prediction for r in LN.linear_scores(counts, rows, weights, intercepts).collect()}
    wanted |= {(r.row_no, "naive_bayes"): r.prediction for r in NB.predict_two_class(NB.bernoulli_joint(counts, rows, state)).collect()}
    assert got == wanted and len(got) == 3 * 42 and set(got.values()) == {0, 4}
    assert plan.count("Exchange hashpartitioning(row_no") == 1  # posts are moved once


def test_naive_bayes_of_one_class_and_no_models(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, "")], "row_no bigint, text string")
    nothing = spark.createDataFrame([], "family string, feature bigint, weight double"), spark.createDataFrame([], "family string, intercept double")
    state = spark.createDataFrame([(4, -1, 3.0), (4, 7, 1.0)], "slot bigint, feature bigint, value double")
    found = SC.predict(rows, ["row_no"], "text", SC.load_classifiers(*nothing, state)).collect()
    assert sorted((r.row_no, r.naive_bayes) for r in found) == [(1, 0), (2, 0)]
    assert SC.load_classifiers(*nothing, state.limit(0)).families == []
