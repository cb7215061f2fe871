"""Naive Bayes as aggregations and joins over long-form features.

Both variants keep additive state, so a model over many batches is the sum
of per-batch states and merges exactly.  State is one row per (class,
bucket) plus one count row per class (feature ``-1``), at most
``classes x width`` rows, which bounds what scoring broadcasts.

Bernoulli scoring over all ``width`` buckets splits into a per-class
constant (every bucket absent) plus, for each bucket present in a row, the
change from "absent" to "present"; buckets missing from the state use the
class's default probability.  A row's score is then a sum over its own
buckets only.

Every function accepts ``group`` columns (for example ``["batch_id"]``):
state is then keyed by the group too and each row is scored with its own
group's state, which is how per-batch and prequential models run as one job.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH
from sentiflow.operators.features import weigh
from sentiflow.session import checkpoint_root

CLASSES = (0, 4)
COUNT_FEATURE = -1
BATCHES_PER_TASK = 8  # of 5,000 posts each, whose words take about 40 MB to sort


def _small(df: DataFrame, group: list[str], few: bool = False) -> DataFrame:
    """Model tables of one or a few groups are bounded by groups x classes x width, so they are broadcast."""
    return df if group and not few else F.broadcast(df)


def bernoulli_counts(present: DataFrame, rows: DataFrame, label: str = "label",
                     group: list[str] | None = None) -> DataFrame:
    """Per class: rows counted (feature -1) and rows holding each bucket.

    ``present`` has one row per (row, bucket) present, with the row's label;
    ``rows`` has every row with its label, including rows without tokens.
    """
    group = group or []
    per_class = rows.groupBy(*group, F.col(label).alias("slot")).agg(F.count(F.lit(1)).alias("value"))
    per_class = per_class.select(*group, "slot", F.lit(COUNT_FEATURE).cast("bigint").alias("feature"),
                                 F.col("value").cast("double"))
    per_bucket = present.groupBy(*group, F.col(label).alias("slot"), F.col("feature").cast("bigint")).agg(
        F.count(F.lit(1)).cast("double").alias("value"))
    return per_class.unionByName(per_bucket)


def merge_state(*states: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Add states key by key; a key missing from one state counts 0."""
    group = group or []
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy(*group, "slot", "feature").agg(F.sum("value").alias("value"))


def bernoulli_tables(state: DataFrame, classes=CLASSES, width: int = FEATURE_WIDTH,
                     group: list[str] | None = None, few: bool = False) -> tuple[DataFrame, DataFrame]:
    """Per-class constants and per-bucket deltas of the Bernoulli log joint.

    With ``p = (N + 1) / (n_c + 2)``: constants ``(slot, const,
    default_delta)`` where ``const = ln(n_c / n) + sum over all buckets of
    ln(1 - p)`` and ``default_delta = ln(p / (1 - p))`` for a bucket absent
    from the state; deltas ``(slot, feature, delta)`` for buckets in it.  With
    ``few`` groups, such as folds, tables with a row per group are broadcast.
    """
    group = group or []
    totals = state.where((F.col("feature") == COUNT_FEATURE) & F.col("slot").isin(*classes)).select(
        *group, "slot", F.col("value").alias("n_c"))
    # At most one row per class (and group), so this window is tiny.
    n_all = F.sum("n_c").over(Window.partitionBy(*group))
    buckets = (state.where(F.col("feature") != COUNT_FEATURE)
               .join(_small(totals, group, few), [*group, "slot"])
               .withColumn("p", (F.col("value") + 1) / (F.col("n_c") + 2)))
    seen = buckets.groupBy(*group, "slot").agg(F.sum(F.log1p(-F.col("p"))).alias("_sum_absent"),
                                               F.count(F.lit(1)).alias("_n_seen"))
    p0 = 1 / (F.col("n_c") + 2)
    constants = (totals.withColumn("_n", n_all).join(seen, [*group, "slot"], "left")
                 .select(*group, "slot",
                         (F.log(F.col("n_c") / F.col("_n"))
                          + F.coalesce(F.col("_sum_absent"), F.lit(0.0))
                          + (width - F.coalesce(F.col("_n_seen"), F.lit(0))) * F.log1p(-p0)).alias("const"),
                         (F.log(p0) - F.log1p(-p0)).alias("default_delta")))
    deltas = buckets.select(*group, "slot", "feature",
                            (F.log(F.col("p")) - F.log1p(-F.col("p"))).alias("delta"))
    return constants, deltas


def bernoulli_joint(present: DataFrame, rows: DataFrame, state: DataFrame, id_col: str = "row_no",
                    classes=CLASSES, width: int = FEATURE_WIDTH, group: list[str] | None = None, few: bool = False) -> DataFrame:
    """Log joint of each row under each class: ``(id, *group, slot, joint)``.

    A bucket of a row meets the numbers of all classes at once.  With ``few``
    groups, such as folds, all their models are broadcast, so that no task gets
    every row with a frequent bucket.
    """
    group = group or []
    constants, deltas = bernoulli_tables(state, classes, width, group, few)

    def by_class(column: str) -> list[Column]:
        return [F.max(F.when(F.col("slot") == c, F.col(column))).alias(f"_{column}_{c}") for c in classes]

    models = constants.groupBy(*group).agg(*by_class("const"), *by_class("default_delta"))  # one row per group
    steps = deltas.groupBy(*group, "feature").agg(*by_class("delta"))
    sums = (present.select(id_col, *group, "feature").join(_small(steps, group, few), [*group, "feature"], "left")
            .join(F.broadcast(models), group or None)
            .groupBy(id_col, *group).agg(*(F.sum(F.coalesce(f"_delta_{c}", f"_default_delta_{c}")).alias(f"_sum_{c}") for c in classes)))
    joints = F.array(*(F.struct(F.lit(c).alias("slot"), (F.col(f"_const_{c}") + F.coalesce(f"_sum_{c}", F.lit(0.0))).alias("joint")) for c in classes))
    return (rows.select(id_col, *group).join(F.broadcast(models), group or None).join(sums, [id_col, *group], "left")
            .select(id_col, *group, F.inline(joints)).where(F.col("joint").isNotNull()))  # a class without rows has no joint


def predict_two_class(joint: DataFrame, id_col: str = "row_no", group: list[str] | None = None,
                      negative: int = 0, positive: int = 4) -> DataFrame:
    """Log-odds of the positive class and the prediction (positive only when strictly larger)."""
    group = group or []
    wide = joint.groupBy(id_col, *group).agg(
        F.max(F.when(F.col("slot") == positive, F.col("joint"))).alias("_pos"),
        F.max(F.when(F.col("slot") == negative, F.col("joint"))).alias("_neg"))
    log_odds = F.col("_pos") - F.col("_neg")
    return wide.select(id_col, *group, log_odds.alias("log_odds"),
                       F.when(log_odds > 0, F.lit(positive)).otherwise(F.lit(negative)).cast("bigint")
                       .alias("prediction"))


@dataclass
class Multinomial:
    """A multinomial naive Bayes model over weighted term counts.

    Per class: the log prior and ``floor``, the log probability of a bucket
    without mass.  ``probs`` is ``(label, feature, weight, log_prob)`` for
    buckets with mass, at most classes x width rows.
    """

    priors: dict[int, float]
    floors: dict[int, float]
    probs: DataFrame


def fit_multinomial(counts: DataFrame, rows: DataFrame, label: str = "label", classes=CLASSES,
                    width: int = FEATURE_WIDTH, smoothing: float = 1.0) -> Multinomial:
    """Fit term weights and class probabilities from one pass over the term counts.

    ``counts`` is ``(label, feature, count)`` with one row per (row, bucket);
    ``rows`` has a row per training row.  Rows of other labels count for the
    weights only.  Prior ``ln((n_c + 1) / (n + K))``; bucket
    ``ln((S_cj + 1) / (S_c + width))``, where ``S`` sums count times inverse
    document frequency.  Only numbers per class reach the driver.
    """
    checkpoint_root(counts.sparkSession)
    n_rows = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    terms = counts.groupBy(F.col(label).alias("label"), "feature").agg(
        F.count(F.lit(1)).alias("df"), F.sum("count").alias("tf")).checkpoint()
    weights = weigh(terms.groupBy("feature").agg(F.sum("df").alias("df")), F.lit(sum(n_rows.values())))
    mass = (terms.where(F.col("label").isin(*classes))
            .join(F.broadcast(weights.select("feature", "weight")), "feature")
            .withColumn("s_cj", F.col("tf") * F.col("weight")).where(F.col("s_cj") > 0))
    total = {r[0]: r[1] for r in mass.groupBy("label").agg(F.sum("s_cj")).collect()}
    n = sum(n_rows.get(c, 0) for c in classes)
    priors = {c: math.log((n_rows.get(c, 0) + smoothing) / (n + len(classes) * smoothing)) for c in classes}
    below = {c: math.log(total.get(c, 0.0) + width * smoothing) for c in classes}
    scale = F.coalesce(*[F.when(F.col("label") == c, F.lit(v)) for c, v in below.items()])
    probs = mass.select("label", "feature", "weight", (F.log(F.col("s_cj") + smoothing) - scale).alias("log_prob"))
    return Multinomial(priors, {c: math.log(smoothing) - v for c, v in below.items()}, probs)


def multinomial_scores(counts: DataFrame, model: Multinomial, id_cols: list[str], negative: int = 0,
                       positive: int = 4) -> DataFrame:
    """``(*id_cols, log_odds, prediction)``: positive minus negative log joint per row of ``counts``.

    A bucket adds its count times one number, so the model is a single table
    of at most ``width`` rows, which is broadcast.
    """
    def log_prob(c: int):
        return F.coalesce(F.max(F.when(F.col("label") == c, F.col("log_prob"))), F.lit(model.floors[c]))

    steps = model.probs.groupBy("feature").agg(
        (F.first("weight") * (log_prob(positive) - log_prob(negative))).alias("_step"))
    sums = counts.join(F.broadcast(steps), "feature", "left").groupBy(*id_cols).agg(
        F.coalesce(F.sum(F.col("count") * F.col("_step")), F.lit(0.0)).alias("_sum"))
    log_odds = F.col("_sum") + F.lit(model.priors[positive] - model.priors[negative])
    return sums.select(*id_cols, log_odds.alias("log_odds"),
                       F.when(log_odds > 0, F.lit(positive)).otherwise(F.lit(negative)).cast("bigint").alias("prediction"))


def log_odds_before_learning(present: DataFrame, rows: DataFrame, width: int = FEATURE_WIDTH, negative: int = 0,
                             positive: int = 4) -> DataFrame:
    """Score every row with the Bernoulli state of all earlier batches: ``(row_no, batch_id, label, log_odds)``.

    ``present`` is ``(row_no, batch_id, label, feature)`` with one row per bucket
    of a row, ``rows`` is ``(row_no, batch_id, label)``.  The log-odds are null
    while the earlier batches lack a class.

    A row needs the counts of its own buckets as they last stood before its
    batch, which a running sum over the batches that hold the bucket gives.
    What all absent buckets add depends on the counts alone: for that, buckets
    are grouped by their count, and only those few levels are carried along to
    every later batch.

    Rows meet these numbers batch by batch.  The number of tasks follows the
    number of batches, so a task sorts the buckets of a few batches only,
    however long the table is.
    """
    classes = (negative, positive)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("batch_id").agg(*(F.count_if(F.col("label") == c).alias(f"own_{c}") for c in classes))  # one row per batch
    totals = totals.select("batch_id", *(F.coalesce(F.sum(f"own_{c}").over(so_far), F.lit(0)).alias(f"n_{c}") for c in classes)).persist()
    tasks = math.ceil(totals.count() / BATCHES_PER_TASK) or 1

    earlier = Window.partitionBy("feature").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = present.groupBy("feature", "batch_id").agg(*(F.count_if(F.col("label") == c).alias(f"own_{c}") for c in classes))
    counts = counts.select("*", *(F.coalesce(F.sum(f"own_{c}").over(earlier), F.lit(0)).alias(f"had_{c}") for c in classes)).persist()

    def evidence(c: int) -> Column:
        return F.log(F.col(f"had_{c}") + 1) - F.log(F.col(f"n_{c}") + 1 - F.col(f"had_{c}"))

    steps = counts.join(totals, "batch_id").select("batch_id", "feature", (evidence(positive) - evidence(negative)).alias("step"))
    changes = F.array(*(F.struct(F.lit(c).alias("slot"), level.alias("level"), F.when(F.col(f"own_{c}") > 0, change).otherwise(0).alias("change"))
                        for c in classes for level, change in ((F.col(f"had_{c}") + F.col(f"own_{c}"), 1), (F.col(f"had_{c}"), -1))))
    moved = (counts.select("batch_id", F.inline(changes)).where("level > 0").groupBy("slot", "level", "batch_id")
             .agg(F.sum("change").alias("change")).where("change != 0"))
    per_level = Window.partitionBy("slot", "level").orderBy("batch_id")
    first, stop = F.col("batch_id") + 1, F.coalesce(F.lead("batch_id").over(per_level), totals.select(F.max("batch_id")).scalar())
    held = F.when(first <= stop, F.sequence(first, stop)).otherwise(F.array().cast("array<bigint>"))
    levels = (moved.select("slot", "level", F.sum("change").over(per_level).alias("buckets"), held.alias("held"))
              .where("buckets > 0").select("slot", "level", "buckets", F.explode("held").alias("batch_id")))
    n = F.when(F.col("slot") == negative, F.col(f"n_{negative}")).otherwise(F.col(f"n_{positive}"))
    absent = F.col("buckets") * (F.log(n + 1 - F.col("level")) - F.log(n + 1))
    seen = levels.join(totals, "batch_id").groupBy("batch_id").agg(
        F.sum(F.when(F.col("slot") == positive, absent).otherwise(-absent)).alias("seen"))

    def empty(c: int) -> Column:
        return F.log(f"n_{c}") + width * (F.log(F.col(f"n_{c}") + 1) - F.log(F.col(f"n_{c}") + 2))

    defined = (F.col(f"n_{negative}") > 0) & (F.col(f"n_{positive}") > 0)
    base = totals.join(seen, "batch_id", "left").select(
        "batch_id", F.when(defined, empty(positive) - empty(negative) + F.coalesce("seen", F.lit(0.0))).alias("base"))
    # Everything that a batch needs meets in one task: its rows, their buckets, and one row per bucket with the step.
    row, met = ["row_no", "batch_id", "label"], Window.partitionBy("feature", "batch_id")
    parts = (present.select(*row, "feature").unionByName(rows.select(*row), allowMissingColumns=True)
             .unionByName(steps, allowMissingColumns=True).repartition(tasks, "batch_id"))
    sums = (parts.select(*row, F.max("step").over(met).alias("step")).where(F.col("row_no").isNotNull())
            .groupBy(*row).agg(F.coalesce(F.sum("step"), F.lit(0.0)).alias("sum")))
    return sums.join(base, "batch_id").select(*row, (F.col("base") + F.col("sum")).alias("log_odds"))


def log_odds_after_learning(posts: DataFrame, width: int = FEATURE_WIDTH, negative: int = 0, positive: int = 4) -> DataFrame:
    """Score every row with the Bernoulli state of its own batch: ``(row_no, batch_id, label, log_odds)``.

    ``posts`` is ``(row_no, batch_id, label, indices)``, with each bucket of a row
    once.  The log-odds are null if the batch lacks a class.  Every step works
    within batches, so rows that already lie by batch are not moved again.
    """
    classes, batch, bucket = (negative, positive), Window.partitionBy("batch_id"), Window.partitionBy("batch_id", "feature")

    def holding(window) -> list[Column]:
        return [F.count_if(F.col("label") == c).over(window) for c in classes]

    row = ["row_no", "batch_id", "label", *(f"n_{c}" for c in classes)]
    terms = posts.select("*", *(n.alias(f"n_{c}") for c, n in zip(classes, holding(batch)))).select(*row, F.explode_outer("indices").alias("feature"))
    terms = terms.select("*", *(n.alias(f"had_{c}") for c, n in zip(classes, holding(bucket))))

    def without(c: int) -> Column:
        return F.log(F.col(f"n_{c}") + 1 - F.col(f"had_{c}"))

    def both(number) -> Column:
        return number(positive) - number(negative)

    present = both(lambda c: F.log(F.col(f"had_{c}") + 1) - without(c))
    # What a bucket adds to rows without it, dealt out over the rows that hold it.
    absent = both(lambda c: without(c) - F.log(F.col(f"n_{c}") + 1)) / F.greatest(F.col(f"had_{negative}") + F.col(f"had_{positive}"), F.lit(1))
    known = F.col("feature").isNotNull()
    sums = terms.groupBy(*row).agg(F.sum(F.when(known, present).otherwise(0.0)).alias("own"), F.sum(F.when(known, absent).otherwise(0.0)).alias("share"))
    empty = both(lambda c: F.log(f"n_{c}") + width * (F.log(F.col(f"n_{c}") + 1) - F.log(F.col(f"n_{c}") + 2)))
    log_odds = F.when((F.col(f"n_{negative}") > 0) & (F.col(f"n_{positive}") > 0), empty + F.sum("share").over(batch) + F.col("own"))
    return sums.select("row_no", "batch_id", "label", log_odds.alias("log_odds"))
