"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: drop documents of low quality,
drop toxic ones, keep one of each group of near duplicates, cut passages that
the corpus repeats, and pack the rest.  A stage is a function of the session,
the documents and the folder with the tables; its result is written and read
again before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm import packing, quality, simhash, substrings, tables
from sentiflow.session import work_dir
from sentiflow.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Null texts are judged as empty ones, repeated rows each.  All columns stay
    as they are.  An empty table gives an empty result.
    """
    score = _unused(docs, "score")
    return quality.score_texts(docs, tables.quality_model(spark, docs, folder), score).where(F.col(score) >= 0.3).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects; odd rows are handled as in ``keep_good``."""
    score = _unused(docs, "score")
    return quality.score_texts(docs, tables.toxicity_model(spark, docs, folder), score).where(F.col(score) < 0.5).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and blank texts are one group.  Documents that share an id are told
    apart by their texts.  An empty table gives an empty result.
    """
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut repeated passages of 35 words or more; texts without any stay as they are, null ones too.

    All columns but ``text`` and its length ``n_chars`` keep their values.  An
    empty table gives an empty result.
    """
    cut = substrings.remove_repeats(docs.select(F.struct("*").alias("row"), "text"), window=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all texts into sequences of 1024 tokens with a steady mixture of sources.

    A null text is an empty document, a repeated row a document of its own.  An
    empty table gives an empty result.
    """
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("keep_good", keep_good),
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeats", cut_repeats),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = work_dir(spark, name)
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
