"""Queries over labelled posts: cleaning steps, tokens, batches, splits and folds.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.  Cleaning is one narrow projection over the scan; batching
numbers rows with the distributed ``number_rows``; per-batch windows run over
batches of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentiflow.functions import text as T
from sentiflow.operators import batches as B
from sentiflow.sources import tables

# One output column per cleaning step, applied to the raw post text.
_STEPS = {
    "strip_mentions": T.strip_mentions,
    "trim_spaces": T.trim_spaces,
    "strip_urls": T.strip_urls,
    "blank_non_alnum": T.blank_non_alnum,
    "strip_non_word": T.strip_non_word,
}


def _step(spark: SparkSession, sf_dir: str, step: str) -> DataFrame:
    tw = tables.read_table(spark, sf_dir, "tweets", ["tweet_id", "tweet"])
    return tw.select("tweet_id", "tweet", _STEPS[step]("tweet").alias("cleaned"))


def strip_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete ``@`` mentions (ASCII letters and digits) from every post."""
    return _step(spark, sf_dir, "strip_mentions")


def trim_spaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove leading and trailing U+0020 from every post."""
    return _step(spark, sf_dir, "trim_spaces")


def strip_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete lower-case http(s) links from every post."""
    return _step(spark, sf_dir, "strip_urls")


def blank_non_alnum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each code point outside ``[a-zA-Z0-9 ]`` with a space."""
    return _step(spark, sf_dir, "blank_non_alnum")


def strip_non_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete code points that are neither ASCII word characters nor ASCII white space."""
    return _step(spark, sf_dir, "strip_non_word")


def clean_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full cleaning chain on every post, keeping case and row count."""
    tw = tables.read_table(spark, sf_dir, "tweets", ["tweet_id", "sentiment", "tweet"])
    return tw.select("tweet_id", "sentiment", "tweet", T.clean_text("tweet").alias("cleaned"))


def drop_null_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with both a label and a text; empty texts and repeated rows stay."""
    tw = tables.tweets(spark, sf_dir)
    return tw.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull())


def tokenize_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned, lower-cased posts split at every space, empty tokens kept as the ML tokenizer does."""
    tw = tables.read_table(spark, sf_dir, "tweets", ["tweet_id", "sentiment", "tweet"])
    tw = tw.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull())
    return tw.select("tweet_id", "sentiment",
                     T.tokenize(T.clean_text("tweet"), keep_empty=True).alias("tokens"))


def assign_batches(spark: SparkSession, sf_dir: str, batch_size: int = B.DEFAULT_BATCH_SIZE) -> DataFrame:
    """All rows numbered in the producer's stable order and cut into batches of N."""
    return B.assign_batches(tables.tweets(spark, sf_dir), batch_size)


def label_counts_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per label value (null included) in each batch, with the label's share."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    counts = batched.groupBy("batch_id", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("batch_id"))
    return counts.select("batch_id", "sentiment", "n", (F.col("n") / total).alias("share"))


def label_index_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch, labels indexed by descending frequency, ties by decimal text, as the label indexer does."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    kept = batched.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull())
    counts = kept.groupBy("batch_id", F.col("sentiment").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("batch_id").orderBy(F.col("n").desc(), F.col("label").cast("string"))
    return counts.select("batch_id", "label", "n",
                         (F.row_number().over(order) - 1).cast("double").alias("label_index"))


def text_rank_by_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Zero-based dense alphabetical rank of each cleaned post within its batch."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    kept = batched.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull())
    cleaned = kept.select("batch_id", "row_no", T.clean_text("tweet").alias("cleaned"))
    order = Window.partitionBy("batch_id").orderBy("cleaned")
    return cleaned.withColumn("rank", (F.dense_rank().over(order) - 1).cast("bigint"))


def holdout_split(spark: SparkSession, sf_dir: str, fraction: float = 0.1,
                  seed: int = B.HOLDOUT_SEED) -> DataFrame:
    """Each row held out with probability ``fraction``, from a seeded hash of its row number."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    return batched.select("row_no", B.holdout_flag("row_no", fraction, seed).alias("holdout"))


def exact_holdout(spark: SparkSession, sf_dir: str, fraction: float = 0.1,
                  seed: int = B.HOLDOUT_SEED) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` rows held out per batch, chosen by a seeded hash."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    kept = batched.where(F.col("sentiment").isNotNull() & F.col("tweet").isNotNull())
    return B.exact_holdout(kept.select("row_no", "batch_id"), "batch_id", "row_no",
                           fraction, seed).select("row_no", "batch_id", "holdout")


def training_rows(batched: DataFrame) -> DataFrame:
    """Training-file rows with a 0/4 label and a text."""
    return batched.where((F.col("split") == "train") & F.col("sentiment").isin(0, 4)
                         & F.col("tweet").isNotNull())


def stratified_folds(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Training rows dealt to ``k`` unshuffled folds that keep each class's share."""
    batched = B.assign_batches(tables.tweets(spark, sf_dir))
    rows = training_rows(batched).select("row_no", F.col("sentiment").alias("label"))
    return B.stratified_folds(rows, "label", "row_no", k).select("row_no", "label", "fold")


# Reference SQL (DuckDB) for the cleaning queries; DuckDB needs the 'g' flag and trim(x, ' ')
# to match Spark's replace-all and U+0020-only trim.
STRIP_MENTIONS_SQL = """
SELECT tweet_id, tweet, regexp_replace(tweet, '@[A-Za-z0-9]+', '', 'g') AS cleaned FROM tweets
"""

TRIM_SPACES_SQL = """
SELECT tweet_id, tweet, trim(tweet, ' ') AS cleaned FROM tweets
"""

STRIP_URLS_SQL = """
SELECT tweet_id, tweet, regexp_replace(tweet, 'https?://[A-Za-z0-9./]+', '', 'g') AS cleaned FROM tweets
"""

BLANK_NON_ALNUM_SQL = """
SELECT tweet_id, tweet, regexp_replace(tweet, '[^a-zA-Z0-9 ]', ' ', 'g') AS cleaned FROM tweets
"""

CLEAN_TWEETS_SQL = """
SELECT tweet_id, sentiment, tweet,
       regexp_replace(regexp_replace(trim(regexp_replace(tweet, '@[A-Za-z0-9]+', '', 'g'), ' '),
                                     'https?://[A-Za-z0-9./]+', '', 'g'),
                      '[^a-zA-Z0-9 ]', ' ', 'g') AS cleaned
FROM tweets
"""

DROP_NULL_TWEETS_SQL = """
SELECT tweet_id, sentiment, tweet, user_name, posted_at, split
FROM tweets WHERE sentiment IS NOT NULL AND tweet IS NOT NULL
"""
