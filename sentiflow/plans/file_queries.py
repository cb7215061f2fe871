"""File jobs: labelled post files in and out, ingest with quarantine, and the metric files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.operators import metric_log as ML
from sentiflow.session import work_dir
from sentiflow.sources import csv_files as C
from sentiflow.sources import tables
from sentiflow.sources.tables import TWEETS_SCHEMA

METRIC_FILE_SCHEMA = T.StructType([
    T.StructField("Batch", T.LongType()),
    T.StructField("Accuracy", T.DoubleType()),
    T.StructField("F1", T.DoubleType()),
    T.StructField("Recall", T.DoubleType()),
    T.StructField("Precision", T.DoubleType()),
])


def labelled_csv_round_trip(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the posts as header-bearing train and test files and read them back with the schema."""
    root = out_dir or work_dir(spark, "labelled-files")
    paths = C.write_labelled_files(tables.tweets(spark, sf_dir), root)
    return C.read_labelled_files(spark, [paths["train"], paths["test"]])


def ingest_labelled_files(spark: SparkSession, paths: list[str], out_dir: str) -> DataFrame:
    """Load labelled files, quarantine invalid rows with a reason, and write a deduplicated table.

    Valid rows have label 0 or 4 and a text (empty text is valid).  Rows
    equal in every column count once; ``conflict`` marks a row whose
    ``tweet_id`` appears in another distinct valid row.  Writes
    ``{out_dir}/posts`` and ``{out_dir}/quarantine`` and returns the posts.
    """
    raw = C.read_labelled_files(spark, paths, keep_corrupt=True)
    reason = (F.when(F.col(C.CORRUPT_COLUMN).isNotNull(), F.lit("malformed_row"))
              .when(F.col("sentiment").isNull(), F.lit("missing_label"))
              .when(~F.col("sentiment").isin(0, 4), F.lit("unknown_label"))
              .when(F.col("tweet").isNull(), F.lit("missing_text")))
    tagged = raw.withColumn("reason", reason)
    quarantine = tagged.where(F.col("reason").isNotNull())
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    cols = [f.name for f in TWEETS_SCHEMA.fields]
    valid = tagged.where(F.col("reason").isNull()).select(*cols).distinct()
    # Distinct rows per tweet_id via an aggregate and a join, so a hot id is split by AQE's skew handling.
    per_id = valid.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_rows"))
    posts = (valid.join(per_id, "tweet_id", "left")
             .select(*cols, (F.coalesce(F.col("_rows"), F.lit(1)) > 1).alias("conflict")))
    posts.write.mode("overwrite").parquet(f"{out_dir}/posts")
    return spark.read.parquet(f"{out_dir}/posts")


def write_metric_files(metric_log: DataFrame, root: str) -> None:
    """Write the current metric rows as delimited files, one folder per run, model and batch.

    Only the partitions present in the input are replaced (dynamic partition
    overwrite), so rewriting the same input gives the same files and a newer
    row replaces only its own key's file.  Each file has the header
    ``Batch, Accuracy, F1, Recall, Precision``.
    """
    cur = ML.current_rows(metric_log)
    files = cur.select(F.col("batch").alias("Batch"), F.col("accuracy").alias("Accuracy"),
                       F.col("f1").alias("F1"), F.col("recall").alias("Recall"),
                       F.col("precision").alias("Precision"), "run_id", "model",
                       F.col("batch").alias("batch_id"))
    C.write_delimited(files.repartition("run_id", "model", "batch_id"), root, partition_by=["run_id", "model", "batch_id"])


def read_metric_files(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*METRIC_FILE_SCHEMA.fields, T.StructField("run_id", T.LongType()),
                           T.StructField("model", T.StringType()), T.StructField("batch_id", T.LongType())])
    df = spark.read.options(**C.READ_OPTIONS).schema(schema).csv(root)
    return df.select("run_id", "model", F.col("Batch").alias("batch"), F.col("Accuracy").alias("accuracy"),
                     F.col("F1").alias("f1"), F.col("Recall").alias("recall"),
                     F.col("Precision").alias("precision"))


def metric_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the metric log as per-run, per-model, per-batch files and read them back."""
    root = out_dir or work_dir(spark, "metric-files")
    write_metric_files(tables.metric_log(spark, sf_dir), root)
    return read_metric_files(spark, root)
