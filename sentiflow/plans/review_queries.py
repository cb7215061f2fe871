"""Queries to review classifiers, their labels and their input: which model is better, what its scores are worth,
which labels to look at again, which words matter, and how far the stream has drifted."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import batches as B
from sentiflow.operators import calibration as CA
from sentiflow.operators import features as FE
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB
from sentiflow.plans.insight_queries import CLASSIFIERS
from sentiflow.plans.model_queries import is_binary_training
from sentiflow.sources import envelope as E
from sentiflow.sources import model_store as MS
from sentiflow.sources import tables

COMPARISON_SCHEMA = ("model_a string, model_b string, n bigint, both_right bigint, only_a bigint, only_b bigint, "
                     "statistic double, p_value double")


def compare_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether one logged classifier beats another on the same posts by more than chance."""
    return paired_errors(tables.prediction_log(spark, sf_dir))


def paired_errors(predictions: DataFrame) -> DataFrame:
    """McNemar's test for every two classifiers, over the cases that both predicted.

    A case is a post in a batch of a run.  Replayed rows change nothing; a case
    with contradicting rows of a model does not count for that model.
    """
    logged = predictions.where(F.col("model").isin(CLASSIFIERS) & F.col("label").isin(0, 4))
    right = F.col("prediction") == F.col("label")

    def verdict(model: str):
        own = F.when(F.col("model") == model, right)
        return F.when(F.min(own) == F.max(own), F.max(own)).alias(model)

    cases = logged.groupBy("run_id", "batch_no", "tweet_id").agg(*map(verdict, CLASSIFIERS))
    pairs = [F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(a).alias("a"), F.col(b).alias("b"))
             for a, b in combinations(sorted(CLASSIFIERS), 2)]
    counts = (cases.select(F.inline(F.array(*pairs))).where("a is not null and b is not null").groupBy("model_a", "model_b")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("a") & F.col("b")).alias("both_right"),
                   F.count_if(F.col("a") & ~F.col("b")).alias("only_a"), F.count_if(F.col("b") & ~F.col("a")).alias("only_b")))
    rows = []
    for r in counts.collect():  # one row for each two classifiers
        differ = r.only_a + r.only_b
        statistic = (r.only_a - r.only_b)**2 / differ if differ else None
        rows.append((*r, statistic, None if statistic is None else math.erfc(math.sqrt(statistic / 2))))
    return predictions.sparkSession.createDataFrame(rows, COMPARISON_SCHEMA)


def calibrate_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often posts with a classifier's score are really positive, for every logged score."""
    log = tables.prediction_log(spark, sf_dir).where(F.col("model").isin(CLASSIFIERS)).distinct()
    return CA.isotonic(log, "model", "score", "label")


def sentiment_lexicon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and two-word phrases of the train file, and how much more often positive posts hold them."""
    return term_leanings(is_binary_training(tables.tweets(spark, sf_dir)).distinct())


def term_leanings(posts: DataFrame) -> DataFrame:
    """Per term, the posts of either label that hold it, and ``lean``, the ratio of their smoothed shares."""
    positive = F.col("sentiment") == 4
    totals = posts.agg(F.count_if(positive), F.count_if(~positive)).first()
    words = posts.select(positive.alias("liked"), FE.model_tokens("tweet").alias("words"))
    phrases = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    terms = words.select("liked", F.explode(F.array_distinct(F.concat("words", F.filter(phrases, lambda p: p.isNotNull())))).alias("term"))
    counts = terms.groupBy("term").agg(F.count_if("liked").alias("positive"), F.count_if(~F.col("liked")).alias("negative"))
    share = [(F.col(c) + 1) / F.lit(n + 2) for c, n in zip(("positive", "negative"), totals)]
    return counts.withColumn("lean", share[0] / share[1])


def suspect_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training posts whose label a model that has not seen them contradicts."""
    rows = is_binary_training(B.assign_batches(tables.tweets(spark, sf_dir))).select("row_no", "tweet_id", "tweet", "sentiment")
    return contradicted_labels(B.stratified_folds(rows, "sentiment", "row_no"))


def contradicted_labels(folded: DataFrame) -> DataFrame:
    """Score each fold with naive Bayes counts of the other folds, and list rows whose other label is clearly likelier.

    The counts of the other folds are those of all rows less the fold's own, so
    all folds are scored together from one pass over the words.  Clearly means
    at least as likely as that label usually is for rows that have it.
    """
    rows = folded.select("row_no", "tweet_id", F.col("sentiment").alias("label"), "fold", "tweet").persist()
    present = FE.md5_term_counts(rows, ["row_no", "label", "fold"], "tweet").drop("count").persist()
    own = NB.bernoulli_counts(present, rows, group=["fold"])
    every = own.groupBy("slot", "feature").agg(F.sum("value").alias("all"))
    folds = [F.lit(r.fold) for r in rows.select("fold").distinct().collect()]
    others = (every.select("slot", "feature", "all", F.explode(F.array(*folds)).alias("fold"))  # one copy of the model for each fold
              .join(own, ["fold", "slot", "feature"], "left")
              .select("fold", "slot", "feature", (F.col("all") - F.coalesce("value", F.lit(0.0))).alias("value")))
    known = others.where((F.col("feature") == NB.COUNT_FEATURE) & (F.col("value") > 0)).groupBy("fold").count().where("count = 2").select("fold")
    judged = rows.join(F.broadcast(known), "fold")
    joint = NB.bernoulli_joint(present, judged, others.join(F.broadcast(known), "fold"), group=["fold"], few=True)
    odds = NB.predict_two_class(joint, group=["fold"])
    scored = judged.join(odds.select("row_no", "log_odds"), "row_no").withColumn("liked", 1 / (1 + F.exp(-F.col("log_odds")))).checkpoint()
    usual = {r.label: r.p for r in scored.groupBy("label").agg(F.avg(F.when(F.col("label") == 4, F.col("liked")).otherwise(1 - F.col("liked"))).alias("p")).collect()}
    present.unpersist()
    rows.unpersist()
    suggested = F.when(F.col("label") == 4, F.lit(0)).otherwise(F.lit(4)).cast("bigint")
    chance = F.when(F.col("label") == 4, 1 - F.col("liked")).otherwise(F.col("liked"))
    bar = F.when(F.col("label") == 4, F.lit(usual.get(0))).otherwise(F.lit(usual.get(4)))
    return (scored.where((chance > 0.5) & (chance >= bar))
            .select("row_no", "tweet_id", F.col("label").alias("sentiment"), suggested.alias("suggested"), chance.alias("probability")))


def feed_drift_by_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per week of the stream, how far its wording is from the train file and how well the saved model does."""
    train = tables.tweets(spark, sf_dir).where("split = 'train' and tweet is not null")
    model = MS.latest_linear(tables.saved_models(spark, sf_dir), tables.model_terms(spark, sf_dir), "logistic")
    return weekly_drift(tables.feed_lines(spark, sf_dir), train, *model)


def weekly_drift(lines: DataFrame, train: DataFrame, weights: DataFrame, intercept: float | None) -> DataFrame:
    """Compare the words of each week's posts with those of ``train`` by the Jensen-Shannon divergence.

    A word that a week lacks adds half its share in ``train``.  These shares are
    what the week's own words leave of 1, so only words of the week are joined.
    """
    week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("received_at", F.current_timezone())))
    posts = E.decode_lines(E.distinct_lines(lines).withColumn("week", week), ["week"]).where("text is not null").persist()
    scored = LN.text_scores(posts, ["line_id", "piece_no", "record_key", "week", "label"], "text", weights, intercept)
    right = F.when(F.col("label").isin(0, 4), (F.col("score") > 0) == (F.col("label") == 4))
    quality = scored.groupBy("week").agg(F.count(F.lit(1)).alias("posts"), F.avg(right.cast("double")).alias("accuracy"))

    def occurrences(rows: DataFrame, text: str, *by: str) -> DataFrame:
        return rows.select(*by, F.explode(FE.model_tokens(text)).alias("word")).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))

    known = occurrences(train, "tweet").withColumnRenamed("n", "known").persist()
    total = known.agg(F.sum("known")).first()[0]
    seen = occurrences(posts, "text", "week").persist()
    sizes = seen.groupBy("week").agg(F.sum("n").alias("all"))
    p, q = F.col("n") / F.col("all"), F.coalesce("known", F.lit(0)) / F.lit(total)
    middle = (p + q) / 2
    apart = p * F.log2(p / middle) + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0) - q
    words = seen.join(known, "word", "left").join(F.broadcast(sizes), "week").groupBy("week").agg(  # one row for each week
        (F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.sum("n")).alias("unknown_share"),
        ((1 + F.sum(apart)) / 2).alias("divergence"))
    return quality.join(words, "week", "left").select("week", "posts", "unknown_share", "divergence", "accuracy")


# Reference SQL (DuckDB) for the lexicon.
SENTIMENT_LEXICON_SQL = """
WITH posts AS (SELECT row_number() OVER () AS post, sentiment, tweet
               FROM (SELECT DISTINCT * FROM tweets WHERE split = 'train' AND sentiment IN (0, 4) AND tweet IS NOT NULL)),
words AS (SELECT post, sentiment, list_filter(string_split(lower(
            regexp_replace(regexp_replace(trim(regexp_replace(tweet, '@[A-Za-z0-9]+', '', 'g'), ' '),
                                          'https?://[A-Za-z0-9./]+', '', 'g'), '[^a-zA-Z0-9 ]', ' ', 'g')), ' '), lambda w: w <> '') AS w
          FROM posts),
terms AS (SELECT DISTINCT post, sentiment, unnest(w || list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS term FROM words),
sizes AS (SELECT count(*) FILTER (sentiment = 4) AS p, count(*) FILTER (sentiment = 0) AS n FROM posts)
SELECT term, count(*) FILTER (sentiment = 4) AS positive, count(*) FILTER (sentiment = 0) AS negative,
       ((count(*) FILTER (sentiment = 4) + 1) / (any_value(p) + 2)) / ((count(*) FILTER (sentiment = 0) + 1) / (any_value(n) + 2)) AS lean
FROM terms, sizes GROUP BY term
"""
