"""Predictions of several saved classifiers at once, for texts that each meet all models in one pass.

A text's buckets are counted where the text lies and look up the numbers of all
models in one broadcast table of at most ``width`` rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH, md5_buckets
from sentiflow.operators import naive_bayes as NB
from sentiflow.operators.features import bucket_counts, model_tokens

NEGATIVE, POSITIVE = NB.CLASSES


@dataclass
class Classifiers:
    """``steps`` is ``(feature, *models)``, with a column per linear model and per class of naive Bayes."""

    steps: DataFrame
    intercepts: dict[str, float]
    classes: dict[int, tuple[float, float]]  # constant, and what a bucket adds that the class never held

    @property
    def families(self) -> list[str]:
        return [*self.intercepts, *(["naive_bayes"] if self.classes else [])]


def load_classifiers(weights: DataFrame, intercepts: DataFrame, state: DataFrame) -> Classifiers:
    """From linear ``(family, feature, weight)`` and ``(family, intercept)``, and the Bernoulli state of naive Bayes.

    One or two numbers per model reach the driver.
    """
    constants, deltas = NB.bernoulli_tables(state)
    known = {r.family: r.intercept for r in intercepts.collect()}
    classes = {r.slot: (r.const, r.default_delta) for r in constants.collect() if r.const is not None}
    long = weights.select("feature", F.col("family").alias("model"), F.col("weight").alias("step")).union(
        deltas.select("feature", F.concat(F.lit("class_"), "slot"), "delta"))
    names = [*known, *(f"class_{c}" for c in classes)]
    steps = long.groupBy("feature").agg(F.count(F.lit(1)).alias("models"), *(F.max(F.when(F.col("model") == n, F.col("step"))).alias(n) for n in names))
    return Classifiers(steps.drop("models").persist(), known, classes)


def predict(rows: DataFrame, keys: list[str], text: str, models: Classifiers) -> DataFrame:
    """``(*keys, *families)``: the class that each model predicts for each row; ``keys`` name a row.

    A model predicts the positive class only when it scores higher.  Naive Bayes
    that has seen one class only never does.
    """
    bag = bucket_counts(md5_buckets(model_tokens(text), FEATURE_WIDTH))
    terms = rows.select(*keys, F.explode_outer(bag).alias("_term")).select(*keys, F.col("_term.feature").alias("feature"), F.col("_term.count").alias("_count"))

    def total(step: Column) -> Column:
        return F.coalesce(F.sum(step), F.lit(0.0))

    def joint(c: int) -> Column:
        constant, unseen = models.classes[c]
        return F.lit(constant) + total(F.when(F.col("feature").isNotNull(), F.coalesce(f"class_{c}", F.lit(unseen))))

    scores = {f: F.lit(b) + total(F.col(f) * F.col("_count")) for f, b in models.intercepts.items()}
    if models.classes:
        scores["naive_bayes"] = joint(POSITIVE) - joint(NEGATIVE) if len(models.classes) == 2 else F.lit(0.0)
    guesses = (F.when(score > 0, F.lit(POSITIVE)).otherwise(F.lit(NEGATIVE)).cast("bigint").alias(f) for f, score in scores.items())
    return terms.join(F.broadcast(models.steps), "feature", "left").groupBy(*keys).agg(*guesses)
