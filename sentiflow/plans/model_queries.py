"""Model fitting queries: hold-out evaluation, tuning, and batch-by-batch learners.

Hold-out models fit the shared feature pipeline once on the training part
and reuse the vectors for every model.  MLlib fits logistic regression,
the linear SVM and k-means; naive Bayes runs relationally so its log-odds
are exact.  Learners that update once per batch keep only model-sized state
on the driver between distributed steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH
from sentiflow.functions.text import clean_text
from sentiflow.operators import batches as B
from sentiflow.operators import evaluation as EV
from sentiflow.operators import features as FE
from sentiflow.operators import joint_logistic as JL
from sentiflow.operators import kmeans as KM
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB
from sentiflow.plans.feature_queries import save_features
from sentiflow.session import checkpoint_root, work_dir
from sentiflow.sources import model_store as MS
from sentiflow.sources import tables
from sentiflow.sources.pipeline_store import PipelineStore

POSITIVE, NEGATIVE = 4, 0
HOLDOUT_SCHEMA = "n_train bigint, n_valid bigint, roc_auc double, accuracy double"


def is_binary_training(df: DataFrame) -> DataFrame:
    """Training-file posts with label 0 or 4 and a text."""
    return df.where((F.col("split") == "train") & F.col("sentiment").isin(NEGATIVE, POSITIVE) & F.col("tweet").isNotNull())


def _split_rows(spark: SparkSession, sf_dir: str, fraction: float = 0.1) -> DataFrame:
    """The posts models are compared on, each held out by its own draw.

    The draws are written once, so every later step sees the same split.  Rows
    are written in parts of bounded size, however few files the table has: the
    models read them part by part.
    """
    checkpoint_root(spark)
    rows = is_binary_training(tables.tweets(spark, sf_dir))
    return rows.select("tweet", "sentiment", (F.col("sentiment") == POSITIVE).cast("double").alias("label"),
                       (F.rand(B.HOLDOUT_SEED) < fraction).alias("holdout"),
                       F.monotonically_increasing_id().alias("row_no")).hint("rebalance").checkpoint()


def classifiers() -> dict[str, LogisticRegression | LinearSVC | NaiveBayes]:
    """The classifiers that share the text features, yet to be fitted; label 4 is class 1."""
    return {"logistic_regression": LogisticRegression(maxIter=100, regParam=0.0),
            "linear_svm": LinearSVC(maxIter=10, regParam=0.1),
            "naive_bayes": NaiveBayes(smoothing=1.0)}


def _vectors(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Save text features of the training part and apply them to both; returns (train, valid) with ``features``."""
    train, valid = rows.where(~F.col("holdout")), rows.where(F.col("holdout"))
    model = save_features(PipelineStore(rows.sparkSession, work_dir(rows.sparkSession, "holdout-features")), train)
    keep = ["sentiment", "label", "features"]
    return model.transform(train).select(*keep).persist(), model.transform(valid).select(*keep)


def _holdout_report(spark: SparkSession, n_train: int, scored: DataFrame) -> DataFrame:
    """One row: sizes, exact ROC area of ``score`` and accuracy of ``prediction`` on held-out rows."""
    scored = scored.select(F.lit(1).alias("g"), F.col("sentiment").alias("label"), "score", "prediction").persist()
    area = EV.large_roc_auc(scored, ["g"]).select("roc_auc").first()
    n_valid, accuracy = scored.agg(
        F.count(F.lit(1)), F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()
    scored.unpersist()
    return spark.createDataFrame([(n_train, n_valid, area and area[0], accuracy)], HOLDOUT_SCHEMA)


def _classifier_holdout(spark: SparkSession, sf_dir: str, name: str, output: str, threshold: float) -> DataFrame:
    train, valid = _vectors(_split_rows(spark, sf_dir))
    scored = classifiers()[name].fit(train).transform(valid).select("sentiment", vector_to_array(output)[1].alias("score"))
    scored = scored.withColumn("prediction", F.when(F.col("score") > threshold, POSITIVE).otherwise(NEGATIVE))
    report = _holdout_report(spark, train.count(), scored)
    train.unpersist()
    return report


def logistic_regression_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unregularised logistic regression on ~90% of the training posts; hold-out ROC area and accuracy."""
    return _classifier_holdout(spark, sf_dir, "logistic_regression", "probability", 0.5)


def linear_svm_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Linear SVM (L2 0.1, at most 10 iterations) on ~90% of the training posts; hold-out metrics."""
    return _classifier_holdout(spark, sf_dir, "linear_svm", "rawPrediction", 0.0)


def multinomial_nb_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Multinomial naive Bayes on ~90% of the training posts; hold-out ROC area of the log-odds."""
    rows = _split_rows(spark, sf_dir)
    counts = FE.murmur_term_counts(rows, ["row_no", "sentiment", "holdout"], "tweet").persist()
    train = rows.where(~F.col("holdout"))
    model = NB.fit_multinomial(counts.where(~F.col("holdout")), train, "sentiment")
    scored = NB.multinomial_scores(counts.where("holdout"), model, ["row_no", "sentiment"])
    report = _holdout_report(spark, train.count(), scored.withColumnRenamed("log_odds", "score"))
    counts.unpersist()
    return report


def kmeans_tfidf_clusters(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Two-cluster k-means on the training part's TF-IDF vectors; hold-out silhouette and cluster sizes."""
    train, valid = _vectors(_split_rows(spark, sf_dir))
    model = KMeans(k=k, seed=1, maxIter=20, featuresCol="features").fit(train)
    assigned = model.transform(valid).persist()
    sizes = {r[0]: r[1] for r in assigned.groupBy("prediction").count().collect()}
    status, sil = "ok", None
    if not sizes:
        status = "no_rows"
    elif len(sizes) < 2:
        status = "one_cluster"
    else:
        sil = ClusteringEvaluator(featuresCol="features", predictionCol="prediction",
                                  distanceMeasure="squaredEuclidean").evaluate(assigned)
    rows = [(c, int(sizes.get(c, 0)), sil, abs(sil) if sil is not None else None, status) for c in range(k)]
    return spark.createDataFrame(rows, "cluster int, n_valid_in_cluster bigint, silhouette double, "
                                       "abs_silhouette double, status string")


def grid_search_logistic(spark: SparkSession, sf_dir: str, n_values: int = 15, folds: int = 5) -> DataFrame:
    """Tune C over log-spaced values with stratified folds; best mean accuracy wins, refitted on all rows.

    All models are fitted together, those on all rows included, so each pass
    over the posts serves every penalty and fold.
    """
    rows = is_binary_training(B.assign_batches(tables.tweets(spark, sf_dir)))
    folded = B.stratified_folds(rows.select("row_no", "sentiment", "tweet"), "sentiment", "row_no", folds)
    model = save_features(PipelineStore(spark, work_dir(spark, "grid-features")), folded)
    vector = F.unwrap_udt("features")
    data = model.transform(folded).select((F.col("sentiment") == POSITIVE).cast("double").alias("label"), "fold",
                                          vector["indices"].alias("indices"), vector["values"].alias("values"))
    grid = JL.fit_grid(data, np.flatnonzero(model.stages[3].idf.toArray()), np.logspace(-5, 8, n_values).tolist(), folds)
    means = grid.accuracy[:, :folds].mean(1)
    best = int(np.argmax(means))  # the first of equals has the smallest C
    out = [(c, float(m), i == best, float(grid.accuracy[i, -1]) if i == best else None)
           for i, (c, m) in enumerate(zip(grid.inverse_penalties, means))]
    return spark.createDataFrame(out, "c double, mean_accuracy double, chosen boolean, train_accuracy double")


def _batched_training(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, list[int]]:
    """Training posts with label 0/4 and text as blocks of MD5 bucket counts, and the non-empty batch ids."""
    rows = is_binary_training(B.assign_batches(tables.tweets(spark, sf_dir)))
    rows = rows.withColumn("label", (F.col("sentiment") == POSITIVE).cast("double"))
    blocks = LN.batch_blocks(FE.md5_term_vectors(rows, ["batch_id", "label"], "tweet"))
    return blocks, [r[0] for r in blocks.select("group").distinct().orderBy("group").collect()]


def _weights_frame(spark: SparkSession, w: np.ndarray, b: float) -> DataFrame:
    nz = np.nonzero(w)[0]
    pdf = pd.DataFrame({"feature": np.concatenate([nz, [-1]]).astype("int64"),
                        "weight": np.concatenate([w[nz], [b]]).astype("float64")})
    return spark.createDataFrame(pdf, "feature bigint, weight double")


def sgd_logistic_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One log-loss gradient step per training batch from zero weights; final non-zero weights."""
    blocks, batch_ids = _batched_training(spark, sf_dir)
    w, b = LN.sgd_steps(blocks, batch_ids, loss="log")
    return _weights_frame(spark, w, b)


def sgd_hinge_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One hinge-loss gradient step per training batch from zero weights; final non-zero weights."""
    blocks, batch_ids = _batched_training(spark, sf_dir)
    w, b = LN.sgd_steps(blocks, batch_ids, loss="hinge")
    return _weights_frame(spark, w, b)


def minibatch_kmeans_centres(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """Refine the saved centres with one assign-and-average step per training batch."""
    blocks, batch_ids = _batched_training(spark, sf_dir)
    start = KM.centres_from_terms(MS.latest_terms(tables.saved_models(spark, sf_dir),
                                                  tables.model_terms(spark, sf_dir), "kmeans"))
    centres, n = KM.minibatch_steps(blocks, batch_ids, KM.dense_centres(start, k))
    out = []
    for c in range(k):
        nz = np.nonzero(centres[c])[0]
        out.append(pd.DataFrame({"cluster": c, "feature": nz.astype("int64"), "value": centres[c][nz]}))
        out.append(pd.DataFrame({"cluster": [c], "feature": [-1], "value": [float(n[c])]}))
    return spark.createDataFrame(pd.concat(out, ignore_index=True), "cluster bigint, feature bigint, value double")


def _batched_binary(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Posts with label 0/4 and text (any split), batched; and their distinct MD5 buckets."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    rows = batched.where(F.col("sentiment").isin(NEGATIVE, POSITIVE) & F.col("tweet").isNotNull())
    rows = rows.select("row_no", "batch_id", F.col("sentiment").alias("label"), "tweet").persist()
    present = FE.md5_term_counts(rows, ["row_no", "batch_id", "label"], "tweet").drop("count").persist()
    return rows.drop("tweet"), present


def _accuracy_per_batch(scored: DataFrame) -> DataFrame:
    """Share of rows on the right side of 0, per batch; null where the log-odds are."""
    right = (F.col("log_odds") > 0) == (F.col("label") == POSITIVE)
    return (scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.sum(right.cast("bigint")).alias("correct"))
            .select("batch_id", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")))


def nb_train_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bernoulli naive Bayes fitted on each batch alone and scored on that same batch."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    rows = batched.where(F.col("sentiment").isin(NEGATIVE, POSITIVE) & F.col("tweet").isNotNull())
    rows = rows.select("row_no", "batch_id", F.col("sentiment").alias("label"), "tweet").repartition("batch_id")
    scored = NB.log_odds_after_learning(FE.md5_term_vectors(rows, ["row_no", "batch_id", "label"], "tweet"))
    return _accuracy_per_batch(scored).withColumnRenamed("accuracy", "train_accuracy")


def prequential_nb_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each batch scored with the Bernoulli state of all earlier batches, before learning from it."""
    rows, present = _batched_binary(spark, sf_dir)
    return _accuracy_per_batch(NB.log_odds_before_learning(present, rows))


def rank_feature_logistic(spark: SparkSession, sf_dir: str, tolerance: float = 1e-6) -> DataFrame:
    """Per batch, logistic regression whose only feature is the post's alphabetical rank in its batch.

    The rank is scaled to [0, 1] within the batch.  All batches are fitted
    together by Newton's method, one grouped aggregation per iteration, until
    no weight moves by more than ``tolerance`` of its size.  If the rank
    separates the classes of a batch, no finite weights are best; those are
    kept at which its error is negligible, and ``converged`` is false.  Each
    model is scored on its own batch, as the incremental trainers did.
    """
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    kept = batched.where(F.col("sentiment").isin(NEGATIVE, POSITIVE) & F.col("tweet").isNotNull())
    ranked = kept.select("batch_id", "row_no", (F.col("sentiment") == POSITIVE).cast("double").alias("y"),
                         (F.dense_rank().over(Window.partitionBy("batch_id").orderBy(clean_text("tweet")))
                          - 1).alias("rank"))
    top = F.max("rank").over(Window.partitionBy("batch_id"))
    data = ranked.withColumn("x", F.when(top > 0, F.col("rank") / top).otherwise(F.lit(0.0))).persist()
    params = data.select("batch_id").distinct().select("batch_id", F.lit(0.0).alias("w"), F.lit(0.0).alias("b"))
    moving = True
    while moving:
        z = F.col("w") * F.col("x") + F.col("b")
        p = 1 / (1 + F.exp(-z))
        g = data.join(params, "batch_id").groupBy("batch_id", "w", "b").agg(
            F.sum((p - F.col("y")) * F.col("x")).alias("gw"), F.sum(p - F.col("y")).alias("gb"),
            F.sum(p * (1 - p) * F.col("x") * F.col("x")).alias("hww"),
            F.sum(p * (1 - p) * F.col("x")).alias("hwb"), F.sum(p * (1 - p)).alias("hbb"))
        det = F.col("hww") * F.col("hbb") - F.col("hwb") * F.col("hwb") + F.lit(1e-9)
        step_w = (F.col("hbb") * F.col("gw") - F.col("hwb") * F.col("gb")) / det
        step_b = (F.col("hww") * F.col("gb") - F.col("hwb") * F.col("gw")) / det
        # A reliable checkpoint per iteration keeps the plan from growing with the iterations.
        separated = F.col("hbb") < 1e-4
        moves = (F.abs(step_w) > tolerance * (1 + F.abs("w"))) | (F.abs(step_b) > tolerance * (1 + F.abs("b")))
        new = g.select("batch_id", F.when(separated, F.col("w")).otherwise(F.col("w") - step_w).alias("w"),
                       F.when(separated, F.col("b")).otherwise(F.col("b") - step_b).alias("b"),
                       (~separated).alias("converged"), (moves & ~separated).alias("moves")).checkpoint(eager=True)
        moving = bool(new.agg(F.max("moves")).first()[0])
        params = new.select("batch_id", "w", "b")
    scored = data.join(new.drop("moves"), "batch_id").withColumn(
        "pred", (F.col("w") * F.col("x") + F.col("b") > 0).cast("double"))
    return scored.groupBy("batch_id", "w", "b", "converged").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("pred") == F.col("y")).cast("double")).alias("train_accuracy")).select(
        "batch_id", F.lit("logistic_rank").alias("model"), "n", "train_accuracy",
        F.col("w").alias("weight"), F.col("b").alias("intercept"), "converged")

