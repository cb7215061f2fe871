"""Models of the posts of each stream line, fitted for all lines at once.

A line holds few posts and there are many lines, so no line gets Spark jobs of
its own.  Term weights, naive Bayes and all metrics are aggregations grouped by
line.  The linear models and k-means take many steps, in which lines have
nothing to tell each other: a task takes all steps of some whole lines side by
side.  A line came in one row, so its posts fit in a task; they stay sparse.

Posts are ``(line_id, row_no, label, holdout, text)``; ``row_no`` names a post
among those of all lines.
Terms are ``(line_id, row_no, label, holdout, feature, value)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.hashing import FEATURE_WIDTH
from sentiflow.operators import evaluation as EV
from sentiflow.operators import features as FE
from sentiflow.operators import kmeans as KM
from sentiflow.operators.joint_logistic import Search
from sentiflow.session import checkpoint_root

POSITIVE, NEGATIVE = 4, 0
CLASSIFIERS = ("logistic_regression", "naive_bayes", "linear_svm")
RESULT_SCHEMA = ("line_id bigint, model string, n_train bigint, n_valid bigint, metric_name string, "
                 "metric double, status string")
_POST = ["line_id", "row_no", "label", "holdout"]
#: Posts whose lines are fitted side by side, about.
POSTS_PER_GROUP = 20_000


def line_sizes(posts: DataFrame) -> DataFrame:
    """Per line, posts to learn from and held out: all, positive and negative ones."""
    held, label = F.col("holdout"), F.col("label")
    return posts.groupBy("line_id").agg(*(
        F.count_if(part & chosen).alias(f"n_{name}{kind}")
        for name, part in (("train", ~held), ("valid", held))
        for kind, chosen in (("", F.lit(True)), ("_pos", label == POSITIVE), ("_neg", label == NEGATIVE))))


def weighted_terms(posts: DataFrame) -> DataFrame:
    """Term counts times inverse document frequency, which each line learns from its posts not held out."""
    def learned(*group: str) -> Column:
        return F.count_if(~F.col("holdout")).over(Window.partitionBy(*group))

    counts = FE.murmur_term_counts(posts.withColumn("n", learned("line_id")), [*_POST, "n"], "text")
    common = counts.withColumn("df", learned("line_id", "feature")).where(F.col("df") >= FE.MIN_DOC_FREQ)
    weight = F.log((F.col("n") + 1) / (F.col("df") + 1))
    return common.select(*_POST, "feature", (F.col("count") * weight).alias("value")).where("value > 0")


def _learned(value: Column, label: int | None = None) -> Column:
    """The sum over posts not held out, of one label if given."""
    chosen = ~F.col("holdout") if label is None else ~F.col("holdout") & (F.col("label") == label)
    return F.sum(F.when(chosen, value).otherwise(0.0))


def naive_bayes_scores(posts: DataFrame, terms: DataFrame, sizes: DataFrame, width: int = FEATURE_WIDTH) -> DataFrame:
    """Log-odds of each held-out post: multinomial naive Bayes with smoothing 1 over ``width`` buckets."""
    mass = terms.groupBy("line_id", "feature").agg(_learned(F.col("value"), POSITIVE).alias("pos"), _learned(F.col("value"), NEGATIVE).alias("neg"))
    total = mass.groupBy("line_id").agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    step = F.log((F.col("pos") + 1) / (F.col("all_pos") + width)) - F.log((F.col("neg") + 1) / (F.col("all_neg") + width))
    steps = mass.join(total, "line_id").select("line_id", "feature", step.alias("step"))
    sums = (terms.where("holdout").join(steps, ["line_id", "feature"])
            .groupBy("line_id", "row_no").agg(F.sum(F.col("value") * F.col("step")).alias("sum")))
    prior = F.log((F.col("n_train_pos") + 1) / (F.col("n_train_neg") + 1))
    return (posts.where("holdout").join(sizes, "line_id").join(sums, ["line_id", "row_no"], "left")
            .select("line_id", "row_no", "label", F.lit("naive_bayes").alias("model"), (prior + F.coalesce("sum", F.lit(0.0))).alias("score")))


@dataclass
class _Lines:
    """Posts of some whole lines and their terms; each feature of each line has a slot of its own."""

    count: int
    line: np.ndarray     # of each post, rising
    learned: np.ndarray  # 1 for posts to learn from, 0 for those held out
    post: np.ndarray     # of each term
    slot: np.ndarray     # of each term
    value: np.ndarray    # of each term
    owner: np.ndarray    # the line of each slot, rising

    def per_line(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.line, values, self.count)

    def per_slot(self, factors: np.ndarray) -> np.ndarray:
        """Sums of the terms' values times the factors of their posts."""
        return np.bincount(self.slot, self.value * factors[self.post], len(self.owner))

    def per_post(self, weights: np.ndarray) -> np.ndarray:
        """Sums of the terms' values times the weights of their slots."""
        return np.bincount(self.post, self.value * weights[self.slot], len(self.line))


def _read_lines(posts: pa.Table, terms: pa.Table) -> _Lines:
    """``posts`` are sorted by line; terms of other posts are passed over."""
    terms = terms.filter(pc.is_in(terms["row_no"], posts["row_no"]))
    lines, line = np.unique(posts["line_id"].to_numpy(), return_inverse=True)
    rows = posts["row_no"].to_numpy()
    order = np.argsort(rows)
    post = order[np.searchsorted(rows, terms["row_no"].to_numpy(), sorter=order)]
    slots, slot = np.unique((line[post] << 32) + terms["feature"].to_numpy(), return_inverse=True)
    return _Lines(len(lines), line, 1.0 - posts["holdout"].to_numpy(), post, slot, terms["value"].to_numpy(), slots >> 32)


def _apply_to_lines(posts: DataFrame, terms: DataFrame, fit: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], kind: str) -> DataFrame:
    """Add the columns that ``fit`` finds for posts, sorted, and terms of some whole lines at a time; held-out posts only."""
    part = F.pmod(F.xxhash64("line_id"), F.lit(posts.count() // POSTS_PER_GROUP + 1)).alias("part")
    rows = posts.select(*_POST, F.lit(None).cast("int").alias("feature"), F.lit(None).cast("double").alias("value"))

    def run(group: pa.Table) -> pa.Table:
        term = group["feature"].is_valid()
        posts = group.filter(pc.invert(term)).select(_POST).sort_by([("line_id", "ascending"), ("row_no", "ascending")])
        for name, values in fit(posts, group.filter(term)).items():
            posts = posts.append_column(name, pa.array(values))
        return posts.filter(posts["holdout"]).drop_columns(["holdout"])

    return rows.union(terms.select(rows.columns)).select("*", part).groupBy("part").applyInArrow(run, f"line_id bigint, row_no bigint, label bigint, {kind}")


def _logistic_loss(margin: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, margin) - positive * margin, 1 / (1 + np.exp(-np.clip(margin, -700, 700))) - positive


def _hinge_loss(margin: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    side = 2 * positive - 1
    return np.maximum(1 - side * margin, 0), np.where(side * margin < 1, -side, 0.0)


def _linear_margins(lines: _Lines, positive: np.ndarray, loss: Callable, penalty: float, steps: int) -> np.ndarray:
    """Fit a linear model to each line, all of them side by side, and apply it to every post."""
    place = np.arange(len(lines.owner)) - np.searchsorted(lines.owner, lines.owner) + 1  # of a slot among the weights of its line
    search = Search(np.zeros((place.max(initial=0) + 1, lines.count)))  # a column for each line; the intercept comes first
    share = lines.learned / np.maximum(lines.per_line(lines.learned), 1)[lines.line]
    active = np.arange(lines.count)

    def margins(weights: np.ndarray) -> np.ndarray:
        return weights[0, lines.line] + lines.per_post(weights[place, lines.owner])

    while len(active):
        point = search.x.copy()
        point[:, active] = search.trial(active)
        cost, slope = loss(margins(point), positive)
        gradient = penalty * point
        gradient[0] = 0
        value = lines.per_line(cost * share) + (gradient * point).sum(0) / 2
        gradient[0] = lines.per_line(slope * share)
        gradient[place, lines.owner] += lines.per_slot(slope * share)
        done = search.report(active, value[active], gradient[:, active], 1e-6)
        active = active[~done & (search.accepted[active] <= steps)]
    return margins(search.x)


def linear_scores(posts: DataFrame, terms: DataFrame, penalty: float = 0.1, logistic_steps: int = 100, svm_steps: int = 10) -> DataFrame:
    """Scores of each held-out post by logistic regression without a penalty and by a linear SVM.

    Features are scaled to unit variance within their line.  Every line must
    have posts of both classes to learn from.
    """
    learners = {"logistic_regression": (_logistic_loss, 0.0, logistic_steps), "linear_svm": (_hinge_loss, penalty, svm_steps)}

    def fit(posts: pa.Table, terms: pa.Table) -> dict[str, np.ndarray]:
        every, scores = _read_lines(posts, terms), {name: np.zeros(posts.num_rows) for name in learners}
        width = np.frexp(np.bincount(every.owner, minlength=every.count))[1][every.line]
        for alike in np.unique(width):  # lines with about as many slots, so that their weights make a full table
            own = posts.filter(pa.array(width == alike))
            lines = _read_lines(own, terms)
            n = lines.per_line(lines.learned)[lines.owner]
            mean, taken = lines.per_slot(lines.learned) / np.maximum(n, 1), lines.learned[lines.post]
            holding = np.bincount(lines.slot, taken, len(n))
            squares = np.bincount(lines.slot, taken * (lines.value - mean[lines.slot])**2, len(n)) + (n - holding) * mean**2
            variance = squares / np.maximum(n - 1, 1)
            lines.value = lines.value * np.where(variance > 1e-12, 1 / np.sqrt(np.maximum(variance, 1e-12)), 0)[lines.slot]
            positive = (own["label"].to_numpy() == POSITIVE).astype(float)
            for name, learner in learners.items():
                scores[name][width == alike] = _linear_margins(lines, positive, *learner)
        return scores

    found = _apply_to_lines(posts, terms, fit, ", ".join(f"{name} double" for name in learners))
    return found.unpivot(["line_id", "row_no", "label"], list(learners), "model", "score")


def two_clusters(posts: DataFrame, terms: DataFrame, rounds: int = 20) -> DataFrame:
    """Each held-out post's cluster, ``(line_id, row_no, cluster)``, by k-means on the others of its line.

    The first centres are a line's first post and the one farthest from it.  A
    centre that loses all posts stays; ties go to the first.
    """
    def fit(posts: pa.Table, terms: pa.Table) -> dict[str, np.ndarray]:
        lines = _read_lines(posts, terms)
        squares = np.bincount(lines.post, lines.value**2, len(lines.line))

        def distances(centre: np.ndarray) -> np.ndarray:
            norms = np.bincount(lines.owner, centre**2, lines.count)
            return np.maximum(squares - 2 * lines.per_post(centre) + norms[lines.line], 0)

        def chosen(order: np.ndarray) -> np.ndarray:
            """Marks the first post of each line in the given order of those to learn from."""
            order = order[lines.learned[order] > 0]
            marks = np.zeros(len(lines.line))
            marks[order[np.unique(lines.line[order], return_index=True)[1]]] = 1
            return marks

        rows = np.arange(len(lines.line))
        first = lines.per_slot(chosen(rows))
        centres, before = [first, lines.per_slot(chosen(np.lexsort((rows, distances(first)))[::-1]))], None
        for left in range(rounds, -1, -1):
            nearest = (distances(centres[1]) < distances(centres[0])).astype(np.int32)
            if not left or before is not None and (nearest == before)[lines.learned > 0].all():
                break
            before = nearest
            for c in range(2):
                members = lines.learned * (nearest == c)
                size = lines.per_line(members)[lines.owner]
                centres[c] = np.where(size > 0, lines.per_slot(members) / np.maximum(size, 1), centres[c])
        return {"cluster": nearest}

    return _apply_to_lines(posts, terms, fit, "cluster int").drop("label")


def evaluate_lines(posts: DataFrame) -> DataFrame:
    """Fit four models on the posts of each line that are not held out, and measure them on the rest.

    Classifiers learn from and are measured on labels 0 and 4; k-means uses
    every post.  Returns one row per line and model.  A metric that is undefined
    is null, with a status.
    """
    checkpoint_root(posts.sparkSession)
    # Posts of a line lie together from here on, in the order of their names, which numbers replace.
    placed = posts.repartition("line_id").sortWithinPartitions("line_id", "row_no")
    posts = placed.withColumn("row_no", F.monotonically_increasing_id()).persist()
    sizes, terms = line_sizes(posts).persist(), weighted_terms(posts).persist()
    both = F.least(*(f"n_{part}_{kind}" for part in ("train", "valid") for kind in ("pos", "neg"))) > 0
    defined = sizes.where(both)
    binary = posts.where(F.col("label").isin(NEGATIVE, POSITIVE)).select(*_POST).join(defined.select("line_id"), "line_id", "left_semi").persist()
    of_binary = terms.join(defined.select("line_id"), "line_id", "left_semi").where(F.col("label").isin(NEGATIVE, POSITIVE))
    scores = naive_bayes_scores(binary, of_binary, defined).unionByName(linear_scores(binary, of_binary))
    areas = EV.roc_auc(scores, ["line_id", "model"]).select("line_id", "model", F.col("roc_auc").alias("metric"))
    grouped = posts.join(sizes.where("n_train > 0 and n_valid > 0").select("line_id"), "line_id", "left_semi")
    shapes = KM.silhouette(terms.where("holdout").select("row_no", "feature", "value"), two_clusters(grouped, terms), ["line_id"], value="value")

    counted = sizes.select("line_id", "n_train", "n_valid", both.alias("both"),
                           ((F.col("n_train_pos") + F.col("n_train_neg") > 0) & (F.col("n_valid_pos") + F.col("n_valid_neg") > 0)).alias("some"))
    status = F.when(F.col("both"), "ok").when(F.col("some"), "one_class").otherwise("no_rows")
    classified = (counted.withColumn("model", F.explode(F.array(*map(F.lit, CLASSIFIERS)))).join(areas, ["line_id", "model"], "left")
                  .select("line_id", "model", "n_train", "n_valid", F.lit("roc_auc").alias("metric_name"), "metric", status.alias("status")))
    clustered = counted.join(shapes, "line_id", "left").select(
        "line_id", F.lit("kmeans").alias("model"), "n_train", "n_valid", F.lit("silhouette").alias("metric_name"),
        F.col("silhouette").alias("metric"), F.coalesce("status", F.lit("no_rows")).alias("status"))
    results = classified.union(clustered).checkpoint()
    for cached in (binary, terms, sizes, posts):
        cached.unpersist()
    return results
