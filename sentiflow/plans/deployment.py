"""Classifiers fitted once and put to work on the live stream, as a query and as a program to submit.

    spark-submit --py-files sentiflow.zip sentiflow/plans/deployment.py --posts s3a://tables --pipelines s3a://pipelines \\
        --source s3a://feed/lines --output s3a://feed/quality --checkpoint s3a://feed/quality-progress

It goes on until it is stopped.  Started again, it uses the saved models and resumes the stream where it ended.
"""

from __future__ import annotations

import argparse

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.plans.feature_queries import save_features
from sentiflow.plans.model_queries import POSITIVE, classifiers, is_binary_training
from sentiflow.session import build_session, work_dir
from sentiflow.sources import tables
from sentiflow.sources.pipeline_store import PipelineStore
from sentiflow.streaming import jobs as J

DEPLOYED = ["logistic_regression", "linear_svm", "naive_bayes"]
EVERY_SECOND = {"processingTime": "1 second"}


def fit_and_save(posts: DataFrame, store: PipelineStore) -> None:
    """Fit text features once, every classifier on them, and save all of it.

    Nothing is saved unless ``posts`` holds both classes.
    """
    train = is_binary_training(posts).select("tweet", "sentiment", (F.col("sentiment") == POSITIVE).cast("double").alias("label"))
    if train.select("label").distinct().count() < 2:
        return
    data = save_features(store, train).transform(train).select("label", "features").persist()
    for name, classifier in classifiers().items():
        store.save(name, PipelineModel(stages=[classifier.fit(data)]))
    data.unpersist()


def deploy_tfidf_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model and stream batch, how well classifiers fitted on the train file predict the batch's posts."""
    root = work_dir(spark, "deployment")
    store = PipelineStore(spark, f"{root}/pipelines")
    fit_and_save(tables.tweets(spark, sf_dir), store)
    J.run_until_idle(J.score_pipelines(spark, tables.table_path(sf_dir, "feed_lines"), f"{root}/out", f"{root}/checkpoint", store,
                                       DEPLOYED, EVERY_SECOND))
    return J.numbered_results(spark, f"{root}/out", "metrics", J.PIPELINE_METRICS_SCHEMA).select(
        "model", "batch_id", "n", "accuracy", "f1", "recall", "precision")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Fit and save classifiers, then measure them on the line stream until stopped.")
    parser.add_argument("--posts", required=True, help="folder with the table tweets")
    parser.add_argument("--pipelines", required=True, help="folder that fitted pipelines are kept in")
    parser.add_argument("--source", required=True, help="folder that new Parquet files arrive in")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True, help="folder for the progress of the stream")
    parser.add_argument("--within", help='how long lines are remembered to tell copies, such as "2 days"; forever by default')
    args = parser.parse_args(arguments)
    spark = build_session("sentiflow-deploy")
    store = PipelineStore(spark, args.pipelines)
    if any(store.load(name) is None for name in ("features", *DEPLOYED)):
        fit_and_save(tables.tweets(spark, args.posts), store)
    J.run_until_done(J.score_pipelines(spark, args.source, args.output, args.checkpoint, store, DEPLOYED, EVERY_SECOND,
                                       within=args.within))


if __name__ == "__main__":
    main()
