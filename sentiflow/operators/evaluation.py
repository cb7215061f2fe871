"""Classification and ranking metrics over prediction rows, per group.

Every operator takes a DataFrame with ``label``, ``prediction`` and, for
ranking metrics, ``score``, plus the grouping columns (by default one
scoring run, model and batch).  Metrics come from counts aggregated in one
pass with partial aggregation before the shuffle, so no group's rows are ever
collected.  The ROC area of a batch uses one row per distinct score; that of
a whole table cuts the scores into slices that are ranked side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOG_GROUP = ["run_id", "model", "batch_no"]
POSITIVE = 4
NEGATIVE = 0
CLUSTER_MODEL = "kmeans"


def _safe_ratio(num, den):
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def logged_predictions(prediction_log: DataFrame, keep_null_label: bool = False) -> DataFrame:
    """Rows equal in every column count once (a replayed batch is logged twice)."""
    rows = prediction_log.distinct()
    return rows if keep_null_label else rows.where(F.col("label").isNotNull())


def confusion_counts(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """TP/FP/FN for the positive label, and rows correct, per group."""
    label, pred = F.col("label"), F.col("prediction")
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred == label).alias("correct"),
        F.count_if((label == POSITIVE) & (pred == POSITIVE)).alias("tp"),
        F.count_if((pred == POSITIVE) & (label != POSITIVE)).alias("fp"),
        F.count_if((label == POSITIVE) & (pred != POSITIVE)).alias("fn"),
    )


def confusion_matrix(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Counts per (label, prediction) over every pair of the group's classes, zeros included.

    A group's classes are the union of its labels and predictions, a handful
    of values, so the class grid per group stays tiny.
    """
    counts = rows.groupBy(*group, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    classes = (counts.groupBy(*group)
               .agg(F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias("classes")))
    grid = (classes.select(*group, F.explode("classes").alias("label"), "classes")
            .select(*group, "label", F.explode("classes").alias("prediction")))
    return (grid.join(counts, [*group, "label", "prediction"], "left")
            .select(*group, F.col("label").cast("bigint"), F.col("prediction").cast("bigint"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def accuracy(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    c = confusion_counts(rows, group)
    return c.select(*group, "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy"))


def _is_cluster(model_col: str = "model"):
    return F.col(model_col) == CLUSTER_MODEL


def precision(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Precision of label 4; micro-averaged (share correct) for the clustering model."""
    c = confusion_counts(rows, group)
    micro = _is_cluster() if "model" in group else F.lit(False)
    tp = F.when(micro, F.col("correct")).otherwise(F.col("tp"))
    fp = F.when(micro, F.col("n") - F.col("correct")).otherwise(F.col("fp"))
    return c.select(*group, tp.alias("tp"), fp.alias("fp"), _safe_ratio(tp, tp + fp).alias("precision"))


def recall(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Recall of label 4; micro-averaged (share correct) for the clustering model."""
    c = confusion_counts(rows, group)
    micro = _is_cluster() if "model" in group else F.lit(False)
    tp = F.when(micro, F.col("correct")).otherwise(F.col("tp"))
    fn = F.when(micro, F.col("n") - F.col("correct")).otherwise(F.col("fn"))
    return c.select(*group, tp.alias("tp"), fn.alias("fn"), _safe_ratio(tp, tp + fn).alias("recall"))


def f1_scores(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Micro F1 (pooled over classes, equal to accuracy) and binary F1 of label 4."""
    c = confusion_counts(rows, group)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return c.select(*group,
                    (F.col("correct") / F.col("n")).alias("f1_micro"),
                    _safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1_binary"))


def micro_precision_recall(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Precision and recall pooled over all classes: both are correct / n for single-label rows."""
    c = confusion_counts(rows, group)
    wrong = F.col("n") - F.col("correct")
    return c.select(*group,
                    _safe_ratio(F.col("correct"), F.col("correct") + wrong).alias("micro_precision"),
                    _safe_ratio(F.col("correct"), F.col("correct") + wrong).alias("micro_recall"))


def _per_score(scored: DataFrame, group: list[str], score: str, label: str, positive, negative) -> DataFrame:
    """Positives and negatives at each distinct score; other labels and null scores take no part."""
    rows = scored.where(F.col(label).isin(positive, negative) & F.col(score).isNotNull())
    return rows.groupBy(*group, score).agg(
        F.count_if(F.col(label) == positive).alias("_pos"),
        F.count_if(F.col(label) == negative).alias("_neg"))


def _sum_before(column: str, group: list[str], order: str) -> Column:
    below = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(below), F.lit(0))


def _area(n_pos: Column, n_neg: Column, wins: Column) -> Column:
    """The share of (positive, negative) pairs won; null if a class is missing."""
    return F.when((n_pos > 0) & (n_neg > 0), wins / (n_pos.cast("double") * n_neg))


def _wins() -> Column:
    """Negatives ranked below the positives of a row, ties one half."""
    return F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * 0.5)).alias("_wins")


def _auc(ranked: DataFrame, group: list[str]) -> DataFrame:
    sums = ranked.groupBy(*group).agg(F.sum("_pos").cast("bigint").alias("n_pos"),
                                      F.sum("_neg").cast("bigint").alias("n_neg"), _wins())
    return sums.select(*group, "n_pos", "n_neg", _area(F.col("n_pos"), F.col("n_neg"), F.col("_wins")).alias("roc_auc"))


def roc_auc(scored: DataFrame, group: list[str] = LOG_GROUP, score: str = "score",
            label: str = "label", positive=POSITIVE, negative=NEGATIVE) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked correctly, ties one half.

    Rows with another label or a null score take no part.  One row per group
    with any taking-part row: ``n_pos``, ``n_neg`` and ``roc_auc`` (null when
    a class is missing).  One task ranks a group's distinct scores, which suits
    batches; for whole tables use ``large_roc_auc``.
    """
    per_score = _per_score(scored, group, score, label, positive, negative)
    return _auc(per_score.withColumn("_neg_below", _sum_before("_neg", group, score)), group)


def with_slice(rows: DataFrame, group: list[str], score: str, power: int) -> DataFrame:
    """Add ``_slice``: which of ``2 ** power`` parts of its group, about equal in rows, a score lies in.

    Equal scores share a slice, and slices are in the order of the scores.
    """
    fractions = [i / (1 << power) for i in range(1, 1 << power)]
    cuts = rows.groupBy(*group).agg(F.percentile_approx(score, fractions, 16 << power).alias("_cuts"))
    halves = F.array(*[F.lit(1 << k) for k in reversed(range(power))])

    def search(at: Column, step: Column) -> Column:  # how many cuts lie below the score
        return at + F.when(F.element_at("_cuts", at + step) < F.col(score), step).otherwise(F.lit(0))

    return rows.join(cuts, group).withColumn("_slice", F.aggregate(halves, F.lit(0), search)).drop("_cuts")


def large_roc_auc(scored: DataFrame, group: list[str], score: str = "score", label: str = "label",
                  power: int = 10, positive=POSITIVE, negative=NEGATIVE) -> DataFrame:
    """The result of ``roc_auc`` for groups too large for one task.

    The distinct scores of a group are cut into ``2 ** power`` slices.  Each is
    ranked by itself, and the negatives of the slices below are added.
    """
    sliced = with_slice(_per_score(scored, group, score, label, positive, negative), group, score, power)
    totals = sliced.groupBy(*group, "_slice").agg(F.sum("_neg").alias("_all"))
    lower = totals.select(*group, "_slice", _sum_before("_all", group, "_slice").alias("_lower"))
    ranked = sliced.withColumn("_within", _sum_before("_neg", [*group, "_slice"], score)).join(lower, [*group, "_slice"])
    return _auc(ranked.withColumn("_neg_below", F.col("_within") + F.col("_lower")), group)


def binned_roc_auc(scored: DataFrame, group: list[str], score: str = "score", label: str = "label",
                   power: int = 12, positive=POSITIVE, negative=NEGATIVE) -> DataFrame:
    """ROC area from ``2 ** power`` bins of about equal size per group instead of a sort of all scores.

    Pairs in the same bin count one half, so the error is at most half the
    share of pairs that share a bin, whatever the distribution of the scores.
    Counts are exact.
    """
    rows = scored.where(F.col(label).isin(positive, negative) & F.col(score).isNotNull()).select(*group, score, label)
    per_bin = _per_score(with_slice(rows, group, score, power), group, "_slice", label, positive, negative)
    return _auc(per_bin.withColumn("_neg_below", _sum_before("_neg", group, "_slice")), group)


def batch_metrics(rows: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """Accuracy, micro and binary F1, recall, precision and exact ROC area per group.

    All of them come from one table of counts per group and score.
    """
    ranks = F.col("score").isNotNull()
    label, pred = F.col("label"), F.col("prediction")
    per_score = rows.groupBy(*group, "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(pred == label).alias("correct"),
        F.count_if((label == POSITIVE) & (pred == POSITIVE)).alias("tp"),
        F.count_if((label != POSITIVE) & (pred == POSITIVE)).alias("fp"),
        F.count_if((label == POSITIVE) & (pred != POSITIVE)).alias("fn"),
        F.count_if(ranks & (label == POSITIVE)).alias("_pos"), F.count_if(ranks & (label == NEGATIVE)).alias("_neg"))
    ranked = per_score.withColumn("_neg_below", _sum_before("_neg", group, "score"))
    c = ranked.groupBy(*group).agg(*[F.sum(k).alias(k) for k in ("n", "correct", "tp", "fp", "fn", "_pos", "_neg")],
                                   _wins())
    micro = _is_cluster() if "model" in group else F.lit(False)
    tp = F.when(micro, F.col("correct")).otherwise(F.col("tp"))
    fp = F.when(micro, F.col("n") - F.col("correct")).otherwise(F.col("fp"))
    fn = F.when(micro, F.col("n") - F.col("correct")).otherwise(F.col("fn"))
    return c.select(
        *group, "n",
        (F.col("correct") / F.col("n")).alias("accuracy"),
        (F.col("correct") / F.col("n")).alias("f1_micro"),
        _safe_ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1_binary"),
        _safe_ratio(tp, tp + fn).alias("recall"),
        _safe_ratio(tp, tp + fp).alias("precision"),
        _area(F.col("_pos"), F.col("_neg"), F.col("_wins")).alias("roc_auc"))


METRIC_NAMES = ["accuracy", "f1_micro", "f1_binary", "recall", "precision", "roc_auc"]


def metrics_long_form(metrics: DataFrame, group: list[str] = LOG_GROUP) -> DataFrame:
    """One row per group and metric name with a non-null value."""
    long = metrics.unpivot(group, METRIC_NAMES, "metric", "value")
    return long.where(F.col("value").isNotNull())
