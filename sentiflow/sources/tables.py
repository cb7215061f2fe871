"""Reading the project's tables.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``.  Reads
select only the columns a job uses, so the scan's ReadSchema stays narrow,
and filters written against the returned DataFrame reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEETS_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("sentiment", T.LongType()),
    T.StructField("tweet", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("split", T.StringType()),
])

FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PREDICTION_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("tweet_id", T.LongType()),
    T.StructField("label", T.LongType()),
    T.StructField("prediction", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets", [f.name for f in TWEETS_SCHEMA.fields])


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines", [f.name for f in FEED_SCHEMA.fields])


def prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prediction_log")


def metric_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_log")


def saved_models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_models")


def model_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_terms")
