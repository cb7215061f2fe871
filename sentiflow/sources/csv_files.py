"""Delimited text files for labelled posts and metric logs.

Options are chosen so a write followed by a read returns the same rows:
quotes are doubled rather than backslash-escaped, white space at the ends
of a field is kept, a null field is written empty and an empty string as
``""``, timestamps keep microseconds, and quoted fields may span lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.sources.tables import TWEETS_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CORRUPT_COLUMN = "_corrupt_record"


def write_delimited(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    mode: str = "overwrite") -> None:
    """Write delimited files; with ``partition_by``, only the partitions present in ``df`` are replaced."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS, partitionOverwriteMode="dynamic" if partition_by else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, keep_corrupt: bool = False) -> DataFrame:
    # A quoted empty field is read as a marker that no file can hold yet and turned back into "",
    # so an empty string and a null (an empty, unquoted field) stay apart.
    marker = uuid.uuid4().hex
    reader = spark.read.options(**READ_OPTIONS, emptyValue=marker)
    if keep_corrupt:
        schema = T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())])
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    df = reader.schema(schema).csv(path)
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType) and f.name != CORRUPT_COLUMN}
    return df.select(*[F.when(F.col(c) == marker, F.lit("")).otherwise(F.col(c)).alias(c)
                       if c in strings else F.col(c) for c in df.columns])


def write_labelled_files(tweets: DataFrame, root: str) -> dict[str, str]:
    """Write train and test files (one folder per split, each file with a header line)."""
    paths = {}
    for split in ("train", "test"):
        path = f"{root.rstrip('/')}/{split}"
        write_delimited(tweets.where(F.col("split") == split), path)
        paths[split] = path
    return paths


def read_labelled_files(spark: SparkSession, paths: list[str], keep_corrupt: bool = False) -> DataFrame:
    """Read labelled post files with the declared six-column schema."""
    frames = [read_delimited(spark, p, TWEETS_SCHEMA, keep_corrupt) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
