"""Exact copies of texts, found by progressive refinement.

Texts are first grouped by length, then by the hash of their beginning.  Only
groups that still have several members are read in full and told apart by a
digest of the whole text.  White space does not count: texts that differ in
nothing else are copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.session import checkpoint_root

#: Characters that make no difference between texts, and the length of the beginning that is compared first.
WHITE_SPACE, BEGINNING = " \t\n\x0b\f\r", 256
#: Groups that go on to the next comparison are told by one of so many slots, which bounds the table sent to all tasks.
SLOTS = 1 << 20


def without_space(text: Column | str) -> Column:
    """The text without any ASCII white space; empty if it is null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), WHITE_SPACE, text)


def _slot(by: list[str]) -> Column:
    return F.pmod(F.xxhash64(*by), F.lit(SLOTS))


def _go_on(rows: DataFrame, by: list[str], passed: DataFrame) -> DataFrame:
    """Add ``shared``: true if other rows may have the same values of ``by``, null if surely none has."""
    several = passed.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1").select(_slot(by).alias("slot")).distinct()
    return rows.withColumn("slot", _slot(by)).join(F.broadcast(several.withColumn("shared", F.lit(True))), "slot", "left").drop("slot")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for white space.

    Returns one row per input row: ``key``; ``keep_id``, the key of the document
    that stays, which is the longest of its group in characters and among those
    the one with the smallest key; ``group_size``; and ``kept``, true for one
    row of each group.

    A null text is empty, and all empty texts are copies of each other.  A null
    key stays only if no other row of the group is as long.  Of rows that repeat
    a key and its text one is kept.  Extra columns are ignored; an empty table
    gives an empty result.

    Only lengths, hashes and digests are shuffled, never texts.  If more groups
    are shared than there are slots, some texts are digested in vain.
    """
    checkpoint_root(docs.sparkSession)
    bare, refined = without_space(text), ["size", "beginning"]
    sized = docs.select(F.col(key).alias("key"), F.octet_length(bare).alias("size"), F.xxhash64(F.substring(bare, 1, BEGINNING)).alias("beginning"), F.col(text).alias("text"))
    small = sized.select(*refined).checkpoint()
    same_length = _go_on(small, ["size"], small).where("shared").drop("shared")
    read = (_go_on(sized, refined, same_length)
            .select("key", F.when(F.col("shared"), F.sha2(without_space("text"), 256)).alias("digest"),
                    F.coalesce(F.length("text"), F.lit(0)).alias("characters"), F.monotonically_increasing_id().alias("row")).checkpoint())
    digested = read.where("digest is not null")
    first = F.struct((-F.col("characters")).alias("shorter"), F.col("key").isNull().alias("nameless"), "key", "row")
    groups = digested.groupBy("digest").agg(F.min(first).alias("first"), F.count("*").alias("group_size"))
    found = digested.join(groups, "digest").select("key", F.col("first.key").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"))
    single = read.where("digest is null").select("key", F.col("key").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
    return found.union(single).withColumnRenamed("key", key)
