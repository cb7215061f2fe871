"""Queries over the raw line stream held as a table.

Re-deliveries repeat a line under its line_id and are dropped first; the
rest is one narrow plan per line (split, parse, expand), so decoding scales
with the number of lines and never groups them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.sources import envelope as E
from sentiflow.sources import tables


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return E.distinct_lines(tables.feed_lines(spark, sf_dir))


def split_feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each value cut at every line feed into pieces numbered from 0."""
    return E.split_pieces(_lines(spark, sf_dir)).select(
        "line_id", F.col("piece_no").cast("int"), "piece")


def decode_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record of every envelope, with nulls kept."""
    recs = E.decode_lines(_lines(spark, sf_dir))
    return recs.select("line_id", F.col("piece_no").cast("int"), "record_key", "label", "text")


def envelope_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces that are not blank and not a single JSON object, for quarantine."""
    parsed = E.parse_pieces(E.split_pieces(_lines(spark, sf_dir)))
    return E.rejects(parsed).select("line_id", F.col("piece_no").cast("int"), "piece", "received_at")


def resent_envelopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Values the producer sent again under a new line id, compared byte for byte."""
    lines = tables.feed_lines(spark, sf_dir)
    lines = lines.where((F.col("value") != "") & (F.col("value") != "{}"))
    grouped = lines.groupBy("value").agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.countDistinct("line_id").alias("n_line_ids"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return grouped.where(F.col("n_line_ids") >= 2).select(
        "first_line_id", "last_line_id", "n_line_ids", "n_rows", "first_received_at",
        "last_received_at", F.length("value").cast("bigint").alias("value_chars"))


# Reference SQL (DuckDB) for values sent again under a new line id.
RESENT_ENVELOPES_SQL = """
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT line_id) AS n_line_ids, count(*) AS n_rows,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       length(value) AS value_chars
FROM feed_lines WHERE value <> '' AND value <> '{}'
GROUP BY value HAVING count(DISTINCT line_id) >= 2
"""
