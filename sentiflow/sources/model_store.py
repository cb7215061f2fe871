"""Versioned model state: a ``saved_models`` table of versions and a ``model_terms`` table of state.

A version is visible only once its ``saved_models`` row says
``committed = true``; that row is written after the terms, so a save that
dies half-way leaves a partial version that readers skip.  Every version
records a ``token`` naming the input it was built from, and committing the
same token twice returns the existing version instead of writing a second
one, which makes replayed batches and re-runs idempotent.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.functions.hashing import FEATURE_WIDTH

SAVED_MODELS_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("batches_seen", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("feature_width", T.LongType()),
    T.StructField("committed", T.BooleanType()),
    T.StructField("saved_at", T.TimestampType()),
    T.StructField("token", T.StringType()),
])

TERMS_COLUMNS = ["model_id", "slot", "feature", "value"]


def latest_committed(saved_models: DataFrame) -> DataFrame:
    """Per family, the committed version with the highest version number."""
    order = Window.partitionBy("family").orderBy(F.col("version").desc())
    committed = saved_models.where(F.col("committed"))
    return committed.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1).drop("_r")


def latest_terms(saved_models: DataFrame, model_terms: DataFrame, family: str) -> DataFrame:
    """``(slot, feature, value)`` of the latest committed version of one family.

    Rows repeated in the terms table are copies and count once.
    """
    ids = latest_committed(saved_models).where(F.col("family") == family).select("model_id")
    terms = model_terms.join(F.broadcast(ids), "model_id").dropDuplicates(["model_id", "slot", "feature"])
    return terms.select("slot", "feature", "value")


def latest_linear(saved_models: DataFrame, model_terms: DataFrame, family: str) -> tuple[DataFrame, float | None]:
    """Weights ``(feature, weight)`` and intercept of a linear family's latest committed version.

    A null intercept counts as 0; without a committed version it is None.
    """
    latest = latest_committed(saved_models).where(F.col("family") == family).first()
    weights = latest_terms(saved_models, model_terms, family).select("feature", F.col("value").alias("weight"))
    return weights, None if latest is None else float(latest["intercept"] or 0.0)


class ModelStore:
    """Model versions kept as Parquet under ``root``, on top of optional existing tables."""

    def __init__(self, spark: SparkSession, root: str, base_models: DataFrame | None = None,
                 base_terms: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_models = base_models
        self.base_terms = base_terms

    def _own(self, name: str) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return None
        return self.spark.read.parquet(f"{self.root}/{name}")

    def saved_models(self) -> DataFrame:
        frames = []
        if self.base_models is not None:
            frames.append(self.base_models.withColumn("token", F.lit(None).cast("string"))
                          .select(*SAVED_MODELS_SCHEMA.fieldNames()))
        own = self._own("saved_models")
        if own is not None:
            frames.append(own.select(*SAVED_MODELS_SCHEMA.fieldNames()))
        if not frames:
            return self.spark.createDataFrame([], SAVED_MODELS_SCHEMA)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def model_terms(self) -> DataFrame:
        frames = []
        if self.base_terms is not None:
            frames.append(self.base_terms.select(*TERMS_COLUMNS))
        own = self._own("model_terms")
        if own is not None:
            frames.append(own.select(*TERMS_COLUMNS))
        if not frames:
            return self.spark.createDataFrame([], "model_id bigint, slot bigint, feature bigint, value double")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def latest_terms(self, family: str) -> DataFrame:
        return latest_terms(self.saved_models(), self.model_terms(), family)

    def latest(self, family: str):
        rows = latest_committed(self.saved_models()).where(F.col("family") == family).collect()
        return rows[0] if rows else None

    def find_token(self, token: str):
        rows = self.saved_models().where(F.col("committed") & (F.col("token") == token)).collect()
        return rows[0] if rows else None

    def commit(self, family: str, terms: DataFrame, token: str, batches_seen: int,
               intercept: float | None = None, width: int = FEATURE_WIDTH) -> int:
        """Write a new committed version of ``family`` from ``terms`` (slot, feature, value).

        Returns the model id; a version already committed under ``token`` is
        returned as it is.
        """
        done = self.find_token(token)
        if done is not None:
            return int(done["model_id"])
        models = self.saved_models()
        stats = models.agg(F.max("model_id").alias("m"),
                           F.max(F.when(F.col("family") == family, F.col("version"))).alias("v")).first()
        model_id = int(stats["m"] or 0) + 1
        version = int(stats["v"] or 0) + 1
        (terms.select(F.lit(model_id).cast("bigint").alias("model_id"), F.col("slot").cast("bigint"),
                      F.col("feature").cast("bigint"), F.col("value").cast("double"))
         .write.mode("overwrite").parquet(f"{self.root}/model_terms/part_model_id={model_id}"))
        row = [(model_id, family, version, batches_seen, intercept, width, True,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), token)]
        (self.spark.createDataFrame(row, SAVED_MODELS_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/saved_models/part_model_id={model_id}"))
        return model_id

    def terms_of(self, model_id: int) -> DataFrame:
        """State of one version; of the versions in the store, only its own files are read."""
        columns = ["slot", "feature", "value"]
        own = self._own("model_terms")
        frames = [self.base_terms.where(F.col("model_id") == model_id).select(*columns)] if self.base_terms is not None else []
        frames += [own.where(F.col("part_model_id") == model_id).select(*columns)] if own is not None else []
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], "slot bigint, feature bigint, value double")
