"""Queries that score the labelled posts with the latest committed saved models.

Saved state is model-sized (at most classes x 65,536 rows per version), so
each query broadcasts it and scores posts in long form: one join per token
bucket and one partial aggregation per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import batches as B
from sentiflow.operators import features as FE
from sentiflow.operators import kmeans as KM
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB
from sentiflow.sources import model_store as MS
from sentiflow.sources import tables

LINEAR_FAMILIES = ["logistic", "sgd"]


def _rows_with_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    return B.assign_batches(tables.tweets(spark, sf_dir)).where(F.col("tweet").isNotNull())


def _models(spark: SparkSession, sf_dir: str):
    return tables.saved_models(spark, sf_dir), tables.model_terms(spark, sf_dir)


def score_saved_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every post under the latest committed logistic and gradient-descent models."""
    saved, terms = _models(spark, sf_dir)
    latest = MS.latest_committed(saved).where(F.col("family").isin(LINEAR_FAMILIES))
    weights = (terms.join(F.broadcast(latest.select("model_id", "family")), "model_id")
               .dropDuplicates(["model_id", "slot", "feature"])
               .select("family", "feature", F.col("value").alias("weight")))
    intercepts = latest.select("family", F.coalesce("intercept", F.lit(0.0)).alias("intercept"))
    rows = _rows_with_text(spark, sf_dir).persist()
    counts = FE.md5_term_counts(rows, ["row_no"], "tweet")
    return LN.linear_scores(counts, rows, weights, intercepts).select("row_no", "family", "score", "prediction")


def score_saved_naive_bayes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-odds and prediction of every post under the latest committed Bernoulli state."""
    saved, terms = _models(spark, sf_dir)
    state = MS.latest_terms(saved, terms, "naive_bayes")
    rows = _rows_with_text(spark, sf_dir).persist()
    present = FE.md5_term_counts(rows, ["row_no"], "tweet")
    joint = NB.bernoulli_joint(present, rows, state)
    return NB.predict_two_class(joint).select("row_no", "log_odds", "prediction")


def _saved_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    saved, terms = _models(spark, sf_dir)
    return KM.centres_from_terms(MS.latest_terms(saved, terms, "kmeans"))


def _assigned(spark: SparkSession, sf_dir: str, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    counts = FE.md5_term_counts(rows, ["row_no"], "tweet")
    return KM.assign(KM.distances(counts, rows, _saved_centres(spark, sf_dir), keep=keep), keep=keep)


def assign_saved_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Nearest latest-committed k-means centre of every post, and the squared distance to it."""
    rows = _rows_with_text(spark, sf_dir).persist()
    assigned = _assigned(spark, sf_dir, rows)
    return assigned.select("row_no", "cluster", "distance")


def _batched_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    return batched.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull()).persist()


def saved_kmeans_inertia(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: sum of squared distances to the nearest saved centre, and its negation."""
    rows = _batched_rows(spark, sf_dir)
    assigned = _assigned(spark, sf_dir, rows)
    per_batch = assigned.join(rows.select("row_no", "batch_id"), "row_no").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("distance").alias("inertia"))
    return per_batch.select("batch_id", "n", "inertia", (-F.col("inertia")).alias("score"))


def silhouette_saved_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: mean squared-Euclidean silhouette of the posts' saved-centre clusters."""
    bags = FE.md5_term_vectors(_batched_rows(spark, sf_dir), ["row_no", "batch_id"], "tweet").persist()
    centres = _saved_centres(spark, sf_dir)
    counts = bags.select("row_no", F.explode(F.arrays_zip(F.col("indices").alias("feature"), F.col("values").alias("count"))).alias("_e")).select("row_no", "_e.*")
    placed = KM.assign(KM.distances(counts, bags, centres)).select("row_no", "cluster")
    # Whole posts move to their batch; their words are listed only there.
    moved = bags.join(placed, "row_no").repartition("batch_id")
    terms = moved.select("row_no", "batch_id", "cluster", F.explode_outer(F.arrays_zip(F.col("indices").alias("feature"), F.col("values").alias("value"))).alias("_e"))
    return KM.silhouette_of_terms(terms.select("row_no", "batch_id", "cluster", "_e.*"), ["batch_id"], clusters=KM.cluster_ids(centres) or [0, 1])


def cluster_label_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: raw cluster-id agreement with the label, and agreement after majority mapping."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    rows = batched.where(F.col("sentiment").isin(0, 4) & F.col("tweet").isNotNull())
    rows = rows.select("row_no", "batch_id", "sentiment", "tweet").persist()
    votes = (_assigned(spark, sf_dir, rows, keep=("batch_id", "sentiment"))
             .groupBy("batch_id", "cluster", "sentiment").agg(F.count(F.lit(1)).alias("_v")))
    # A cluster is mapped to its most frequent label, so the posts with that label are the ones that agree.
    clusters = votes.groupBy("batch_id", "cluster").agg(
        F.sum("_v").alias("_n"), F.sum(F.when(F.col("cluster") == F.col("sentiment"), F.col("_v")).otherwise(0)).alias("_raw"),
        F.max("_v").alias("_mapped"))
    return clusters.groupBy("batch_id").agg(
        F.sum("_n").alias("n"), (F.sum("_raw") / F.sum("_n")).alias("raw_agreement"),
        (F.sum("_mapped") / F.sum("_n")).alias("mapped_agreement"))
