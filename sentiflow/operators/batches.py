"""Row numbering, batching, hold-out splits and cross-validation folds.

Numbering a whole table in a total order is the one step here that would
put every row in one task if written as a plain window.  ``number_rows``
instead range-partitions the sorted table, counts each partition, and adds
the cumulative count of the partitions before it; only one row per partition
crosses the network twice.  A random salt as the last sort key lets even a
row repeated a billion times spread over many partitions (equal rows are
interchangeable, so the salt cannot change the result).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiflow.functions.hashing import portable_hash
from sentiflow.session import checkpoint_root

TWEET_ORDER = ["tweet_id", "sentiment", "tweet", "user_name", "posted_at", "split"]
DEFAULT_BATCH_SIZE = 5000
HOLDOUT_SEED = 42
_HASH_RANGE = 10000


def number_rows(df: DataFrame, order: list[Column | str], row_col: str = "row_no",
                salt_seed: int = 7) -> DataFrame:
    """Add ``row_col`` = 0-based position of each row in ``order`` (ascending keys).

    The sorted, tagged table is checkpointed to the shared checkpoint folder so
    that the partition counts and the final numbers come from the same data,
    even if an executor is lost in between.
    """
    checkpoint_root(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    tagged = (df.withColumn("_salt", F.rand(salt_seed))
              .orderBy(*keys, F.col("_salt"))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .drop("_salt")
              .checkpoint(eager=True))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small by construction, so it is broadcast.
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(row_col, (F.col("_offset") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_part", "_pos", "_first", "_offset"))


def assign_batches(tweets: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Number all rows in the producer's stable order and cut them into batches of N."""
    numbered = number_rows(tweets.select(*TWEET_ORDER), TWEET_ORDER)
    return numbered.withColumn("batch_id", F.floor(F.col("row_no") / F.lit(batch_size)).cast("bigint"))


def holdout_flag(key: Column | str, fraction: float = 0.1, seed: int = HOLDOUT_SEED) -> Column:
    """True for about ``fraction`` of keys, independently per key and reproducibly.

    The draw depends only on the seed and the key, never on partitioning or
    row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    draw = F.pmod(portable_hash(F.concat(F.lit(f"{seed}:"), k.cast("string"))), F.lit(_HASH_RANGE))
    return draw >= F.lit(int(round(_HASH_RANGE * (1 - fraction))))


def exact_holdout(df: DataFrame, group: str = "batch_id", key: str = "row_no",
                  fraction: float = 0.1, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Hold out exactly ``ceil(fraction * n)`` rows of each group, chosen by a seeded hash.

    Groups are batches of a bounded size, so the per-group window stays small.
    """
    draw = portable_hash(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    w = Window.partitionBy(group).orderBy(draw, F.col(key))
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    return df.withColumn("holdout", F.row_number().over(w) <= F.ceil(n * F.lit(fraction)))


def rank_within(df: DataFrame, group: str, order: list[str], rank_col: str = "rank_in_group") -> DataFrame:
    """0-based position of each row within its group, without one task per group.

    Numbers the whole table by ``(group, order)`` and subtracts each group's
    first number, so a group holding half the table is still spread out.  There
    must be few groups, such as classes: their first numbers are broadcast.
    """
    numbered = number_rows(df, [group, *order], "_global")
    starts = numbered.groupBy(group).agg(F.min("_global").alias("_start"))
    return (numbered.join(F.broadcast(starts), group)
            .withColumn(rank_col, F.col("_global") - F.col("_start"))
            .drop("_global", "_start"))


def fold_sizes(class_counts: dict[int, int], k: int = 5) -> dict[int, list[int]]:
    """Rows of each class per fold when the sorted labels are dealt to folds in turn."""
    sizes: dict[int, list[int]] = {}
    pos = 0
    for label in sorted(class_counts):
        n = class_counts[label]
        sizes[label] = [len(range(pos + ((f - pos) % k), pos + n, k)) for f in range(k)]
        pos += n
    return sizes


def stratified_folds(rows: DataFrame, label: str = "label", order: str = "row_no",
                     k: int = 5) -> DataFrame:
    """Assign rows to ``k`` unshuffled folds that keep each class's share.

    Within each class, rows in ``order`` fill fold 0 first, then fold 1, and
    so on, with fold sizes from dealing the sorted labels to folds in turn.
    Only the per-class counts reach the driver.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    sizes = fold_sizes(counts, k)
    ranked = rank_within(rows, label, [order], "_r")
    fold = F.lit(None).cast("int")
    for cls, per_fold in sizes.items():
        bounds = [sum(per_fold[: f + 1]) for f in range(k)]
        expr = F.lit(k - 1)
        for f in reversed(range(k - 1)):
            expr = F.when(F.col("_r") < bounds[f], F.lit(f)).otherwise(expr)
        fold = F.when(F.col(label) == cls, expr).otherwise(fold)
    return ranked.withColumn("fold", fold.cast("int")).drop("_r")


def ceil_fraction(n: int, fraction: float) -> int:
    return int(math.ceil(n * fraction))
