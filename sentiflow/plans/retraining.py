"""Retraining of the saved classifiers, as a query and as a program to submit.

    spark-submit --py-files sentiflow.zip sentiflow/plans/retraining.py --tables s3a://tables --store s3a://models
"""

from __future__ import annotations

import argparse

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH, md5_buckets
from sentiflow.operators import batches as B
from sentiflow.operators import features as FE
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB
from sentiflow.session import build_session, work_dir
from sentiflow.sources import tables
from sentiflow.sources.model_store import ModelStore

FAMILIES = ("logistic", "naive_bayes", "sgd")
REPORT_SCHEMA = ("family string, n_train bigint, n_test bigint, old_accuracy double, new_accuracy double, "
                 "published boolean")

#: Terms ``(slot, feature, value)`` and intercept, as the model store keeps them.
Model = tuple[DataFrame, float | None]


def retrain_saved_classifiers(spark: SparkSession, sf_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retrain every classifier family and publish those that beat their version in use."""
    store = ModelStore(spark, store_dir or work_dir(spark, "retrained"), tables.saved_models(spark, sf_dir),
                       tables.model_terms(spark, sf_dir))
    return retrain(B.assign_batches(tables.tweets(spark, sf_dir)), store)


def retrain(posts: DataFrame, store: ModelStore) -> DataFrame:
    """Fit on the posts of split ``train``, compare on those of ``test``, commit what got better to ``store``.

    Returns one row per family.  An accuracy is null if there is nothing to
    judge or no such model; a family without a version in use is published as
    soon as it can be fitted.
    """
    usable = posts.where(F.col("sentiment").isin(*NB.CLASSES) & F.col("tweet").isNotNull())
    rows = usable.select("row_no", "batch_id", "split", F.col("sentiment").alias("label"), "tweet").persist()
    counts = FE.md5_term_counts(rows, ["row_no", "batch_id", "split", "label"], "tweet").persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    batches = [r[0] for r in train.select("batch_id").distinct().orderBy("batch_id").collect()]
    used = {f: store.latest(f) for f in FAMILIES}
    old = {f: (store.terms_of(int(v["model_id"])), v["intercept"]) for f, v in used.items() if v is not None}
    new = fit_classifiers(train, counts.where("split = 'train'"), batches) if batches else {}
    judged = counts.where("split = 'test'")
    before, after = accuracies(old, judged, test), accuracies(new, judged, test)
    report, sizes = [], (train.count(), test.count())
    for family in FAMILIES:
        better = family in after and family in before and after[family] > before[family]
        publish = family in new and (family not in old or better)
        if publish:
            terms, intercept = new[family]
            replaced = used[family]["model_id"] if family in old else "none"
            store.commit(family, terms, f"retrained:{family}:{replaced}", len(batches), intercept)
        report.append((family, *sizes, before.get(family), after.get(family), publish))
    counts.unpersist()
    rows.unpersist()
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def fit_classifiers(rows: DataFrame, counts: DataFrame, batches: list[int]) -> dict[str, Model]:
    """Fit all families on the same labelled rows."""
    spark = rows.sparkSession
    buckets = F.transform(md5_buckets(FE.model_tokens("tweet"), FEATURE_WIDTH), lambda b: b.cast("string"))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(FEATURE_WIDTH)], "buckets", "features")
    data = vectors.transform(rows.select("batch_id", (F.col("label") == 4).cast("double").alias("label"), buckets.alias("buckets")))
    data = data.select("batch_id", "label", "features").persist()  # both learners read the same counts
    fitted = LogisticRegression(maxIter=100, regParam=0.0).fit(data.select("label", "features"))
    vector = F.unwrap_udt("features")
    blocks = LN.batch_blocks(data.select("batch_id", "label", vector["indices"].alias("indices"), vector["values"].alias("values")))
    data.unpersist()
    weights, bias = LN.sgd_steps(blocks, batches)
    return {"logistic": (_terms(spark, fitted.coefficients.toArray()), float(fitted.intercept)),
            "naive_bayes": (NB.bernoulli_counts(counts, rows), None),
            "sgd": (_terms(spark, weights), float(bias))}


def _terms(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    at = np.flatnonzero(weights)
    return spark.createDataFrame(pd.DataFrame({"slot": 0, "feature": at, "value": weights[at]}),
                                 "slot bigint, feature bigint, value double")


def accuracies(models: dict[str, Model], counts: DataFrame, rows: DataFrame) -> dict[str, float]:
    """The share of rows that each model predicts right; empty without rows."""
    guesses = []
    linear = {f: m for f, m in models.items() if f != "naive_bayes"}
    if linear:
        weights = [terms.select(F.lit(f).alias("family"), "feature", F.col("value").alias("weight")) for f, (terms, _) in linear.items()]
        intercepts = rows.sparkSession.createDataFrame([(f, float(b or 0.0)) for f, (_, b) in linear.items()], "family string, intercept double")
        every = weights[0]
        for own in weights[1:]:
            every = every.union(own)
        guesses.append(LN.linear_scores(counts, rows, every, intercepts).select("row_no", "family", "prediction"))
    if "naive_bayes" in models:
        joint = NB.bernoulli_joint(counts, rows, models["naive_bayes"][0])
        guesses.append(NB.predict_two_class(joint).select("row_no", F.lit("naive_bayes").alias("family"), "prediction"))
    result = {}
    for guess in guesses:
        right = guess.join(rows.select("row_no", "label"), "row_no").groupBy("family").agg(
            F.avg((F.col("prediction") == F.col("label")).cast("double")))
        result |= {r[0]: r[1] for r in right.collect()}
    return result


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Retrain the saved classifiers and publish those that got better.")
    parser.add_argument("--tables", required=True, help="folder with the tables tweets, saved_models and model_terms")
    parser.add_argument("--store", required=True, help="folder that new model versions are written to")
    args = parser.parse_args(arguments)
    retrain_saved_classifiers(build_session("sentiflow-retrain"), args.tables, args.store).show()


if __name__ == "__main__":
    main()
