"""Queries that explain what posts are about and where classifiers go wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators import features as FE
from sentiflow.operators import linear as LN
from sentiflow.sources import model_store as MS
from sentiflow.sources import tables

# A hashtag stands at the start of a text or after white space, so "a#b", "&#39;" and links hold none.
HASHTAG_PATTERN = r"(?:^|[ \t\r\n])#([A-Za-z0-9_]+)"
CLASSIFIERS = ["logistic_regression", "naive_bayes", "linear_svm"]


def topic_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per hashtag, the posts that the saved logistic model finds positive and negative."""
    model = MS.latest_linear(tables.saved_models(spark, sf_dir), tables.model_terms(spark, sf_dir), "logistic")
    return topic_shares(tables.tweets(spark, sf_dir), *model)


def topic_shares(posts: DataFrame, weights: DataFrame, intercept: float | None) -> DataFrame:
    """Count posts per hashtag by the sign of their score.

    Only texts with a hashtag are scored, each once however often it is
    repeated.  A post whose versions differ in sign counts on both sides.
    Without a model the result is empty.
    """
    topics = F.array_distinct(F.transform(F.regexp_extract_all("tweet", F.lit(HASHTAG_PATTERN), 1), F.lower))
    tagged = (posts.select("tweet_id", "tweet", F.sha2("tweet", 256).alias("digest"), topics.alias("topics"))
              .where(F.size("topics") > 0).dropDuplicates(["tweet_id", "digest"]))
    scored = LN.text_scores(tagged, ["tweet_id", "digest", "topics"], "tweet", weights, intercept)
    signs = (scored.where(F.col("score").isNotNull())
             .select(F.explode("topics").alias("topic"), "tweet_id", (F.col("score") > 0).alias("above")).distinct())
    counts = signs.groupBy("topic").agg(F.count_if("above").alias("positive"), F.count_if(~F.col("above")).alias("negative"))
    return counts.withColumn("positive_share", F.col("positive") / (F.col("positive") + F.col("negative")))


def misclassified_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per classifier and word, how many logged predictions for posts with that word were wrong."""
    return word_errors(tables.prediction_log(spark, sf_dir), tables.tweets(spark, sf_dir))


def word_errors(predictions: DataFrame, posts: DataFrame) -> DataFrame:
    """Trace distinct logged predictions back to the words of their posts.

    Predictions are counted per post before they meet the texts, so a post that
    was scored many times is joined once.  Texts are cut into words only after
    that, where they lie by post.  Words of all versions of a post count; posts
    that are missing or have no text add to the model's own error rate only.
    """
    logged = predictions.where(F.col("model").isin(*CLASSIFIERS) & F.col("label").isin(0, 4)).distinct()
    wrong = F.col("prediction") != F.col("label")
    numbers = {f"{kind}_{m}": F.count_if((F.col("model") == m) & chosen) for m in CLASSIFIERS for kind, chosen in (("n", F.lit(True)), ("errors", wrong))}
    per_post = logged.groupBy("tweet_id").agg(*(count.alias(name) for name, count in numbers.items()))
    totals = per_post.agg(*(F.sum(name).alias(f"all_{name}") for name in numbers))
    words = (posts.where(F.col("tweet").isNotNull()).select("tweet_id", "tweet").join(per_post, "tweet_id")
             .select("tweet_id", *numbers, F.explode(F.array_distinct(FE.model_tokens("tweet"))).alias("word"))
             .groupBy("tweet_id", "word").agg(*(F.max(name).alias(name) for name in numbers)))
    counts = words.groupBy("word").agg(*(F.sum(name).alias(name) for name in numbers)).join(F.broadcast(totals))  # one row of totals
    models = F.array(*(F.struct(F.lit(m).alias("model"), F.col(f"n_{m}").alias("n"), F.col(f"errors_{m}").alias("errors"),
                                F.try_divide(f"all_errors_{m}", f"all_n_{m}").alias("model_error_rate")) for m in CLASSIFIERS))
    return counts.select("word", F.inline(models)).where("n > 0").select(
        "model", "word", "n", "errors", (F.col("errors") / F.col("n")).alias("error_rate"), "model_error_rate")


# Reference SQL (DuckDB) for the queries above.
TOPIC_SENTIMENT_SQL = r"""
WITH model AS (SELECT model_id, coalesce(intercept, 0) AS intercept FROM saved_models
               WHERE committed AND family = 'logistic' ORDER BY version DESC LIMIT 1),
weights AS (SELECT DISTINCT feature, value FROM model_terms JOIN model USING (model_id)),
posts AS (SELECT DISTINCT tweet_id, tweet FROM tweets WHERE tweet IS NOT NULL),
tags AS (SELECT DISTINCT tweet_id, tweet, lower(unnest(regexp_extract_all(tweet, '(^|[ \t\r\n])#([A-Za-z0-9_]+)', 2))) AS topic
         FROM posts),
tokens AS (SELECT tweet_id, tweet, unnest(string_split(lower(
             regexp_replace(regexp_replace(trim(regexp_replace(tweet, '@[A-Za-z0-9]+', '', 'g'), ' '),
                                           'https?://[A-Za-z0-9./]+', '', 'g'), '[^a-zA-Z0-9 ]', ' ', 'g')), ' ')) AS token
           FROM posts),
scores AS (SELECT tweet_id, tweet, (SELECT intercept FROM model) + sum(coalesce(value, 0)) AS score
           FROM tokens LEFT JOIN weights ON token <> '' AND feature = ('0x' || left(md5(token), 8))::BIGINT % 65536
           GROUP BY ALL)
SELECT topic, count(DISTINCT tweet_id) FILTER (score > 0) AS positive, count(DISTINCT tweet_id) FILTER (score <= 0) AS negative,
       positive / (positive + negative) AS positive_share
FROM tags JOIN scores USING (tweet_id, tweet) GROUP BY topic
"""

MISCLASSIFIED_WORDS_SQL = """
WITH logged AS (SELECT DISTINCT * FROM prediction_log
                WHERE model IN ('logistic_regression', 'naive_bayes', 'linear_svm') AND label IN (0, 4)),
words AS (SELECT DISTINCT tweet_id, unnest(string_split(lower(
            regexp_replace(regexp_replace(trim(regexp_replace(tweet, '@[A-Za-z0-9]+', '', 'g'), ' '),
                                          'https?://[A-Za-z0-9./]+', '', 'g'), '[^a-zA-Z0-9 ]', ' ', 'g')), ' ')) AS word
          FROM tweets),
models AS (SELECT model, avg((prediction <> label)::INT) AS model_error_rate FROM logged GROUP BY model)
SELECT model, word, count(*) AS n, count(*) FILTER (prediction <> label) AS errors,
       count(*) FILTER (prediction <> label) / count(*) AS error_rate, any_value(model_error_rate) AS model_error_rate
FROM logged JOIN words USING (tweet_id) JOIN models USING (model) WHERE word <> '' GROUP BY model, word
"""
