"""Operators over the metric files that scoring runs append to.

A run that restarts logs its later batches again, so a (run, model, batch)
key can hold several rows; the current one is the latest by ``logged_at``.
Picking it is a ``max`` over a struct, which Spark aggregates partially per
partition, with no window sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRIC_KEY = ["run_id", "model", "batch"]
VALUES = ["accuracy", "f1", "recall", "precision"]
CLASSIFIERS = ["logRegression", "nb", "svm"]


def current_rows(metric_log: DataFrame) -> DataFrame:
    """The current row of each (run_id, model, batch).

    Greatest ``logged_at`` wins; ties go to the greatest
    ``(accuracy, f1, recall, precision)``, with nulls lowest and NaN above
    every number (Spark's ordering for both).
    """
    latest = F.max(F.struct("logged_at", *VALUES, "batch_size")).alias("_cur")
    return (metric_log.groupBy(*METRIC_KEY).agg(latest)
            .select(*METRIC_KEY, "_cur.batch_size", *[f"_cur.{v}" for v in VALUES], "_cur.logged_at"))


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _mean_usable(c: str):
    return F.avg(F.when(_usable(c), F.col(c)))


def mean_score(metric_log: DataFrame) -> DataFrame:
    """Per run and model: batches with a usable accuracy, and 100 x their mean accuracy."""
    cur = current_rows(metric_log)
    return cur.groupBy("run_id", "model").agg(
        F.count_if(_usable("accuracy")).alias("n_batches"),
        (_mean_usable("accuracy") * 100).alias("mean_accuracy"))


def running_score(metric_log: DataFrame) -> DataFrame:
    """Running sum and mean of current accuracy within each run and model, by batch."""
    cur = current_rows(metric_log)
    upto = Window.partitionBy("run_id", "model").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, 0)
    acc = F.when(_usable("accuracy"), F.col("accuracy"))
    total = F.sum(acc).over(upto)
    used = F.count(acc).over(upto)
    return cur.select("run_id", "model", "batch", "accuracy",
                      total.alias("running_total"),
                      F.when(used > 0, total / used).alias("running_mean"))


def batch_size_sweep(metric_log: DataFrame) -> DataFrame:
    """Models compared across configured batch sizes by mean current metrics."""
    cur = current_rows(metric_log)
    return cur.groupBy("batch_size", "model").agg(
        F.countDistinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_batches"),
        *[_mean_usable(v).alias(f"mean_{v}") for v in VALUES])


def best_model_per_batch(metric_log: DataFrame) -> DataFrame:
    """The classifier with the highest current accuracy per run and batch, and its lead."""
    cur = current_rows(metric_log).where(F.col("model").isin(CLASSIFIERS) & _usable("accuracy"))
    order = Window.partitionBy("run_id", "batch").orderBy(F.col("accuracy").desc(), F.col("model"))
    ranked = cur.withColumn("_rank", F.row_number().over(order)).withColumn(
        "_next", F.lead("accuracy").over(order))
    best = ranked.where(F.col("_rank") == 1)
    return best.select("run_id", "batch", F.col("model").alias("best_model"),
                       F.col("accuracy").alias("best_accuracy"),
                       (F.col("accuracy") - F.col("_next")).alias("gap"))


def relogged_batches(metric_log: DataFrame) -> DataFrame:
    """Runs whose metric files hold a batch logged more than once."""
    per_batch = metric_log.groupBy("run_id", "model", "batch").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("logged_at").alias("_last"))
    runs = per_batch.groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count_if(F.col("_rows") >= 2).alias("n_relogged"),
        F.min(F.when(F.col("_rows") >= 2, F.col("batch"))).alias("first_relogged"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("extra_rows"),
        F.max("_last").alias("last_logged_at"))
    return runs.where(F.col("n_relogged") > 0)
