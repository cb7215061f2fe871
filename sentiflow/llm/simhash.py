"""Near-duplicate documents by SimHash.

Each text gets a 64-bit fingerprint, the bitwise majority of the hashes of its
word shingles, so texts that share most shingles differ in few bits.
Fingerprints within a few bits of each other are found by multi-index hashing:
every fingerprint is entered in one table per segment of its bits, a small
Hamming ball around each segment is looked up in that segment's table, and the
full distance of every match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.components import connected_components
from sentiflow.llm.words import text_chunks

_SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255 * 256):
        part = hashes[at:at + 255 * 256]
        lanes = (part[None, :] >> _SHIFTS) & _LANES  # bits k, k + 8, ... each in a byte of its own
        sums = np.add.reduceat(lanes, np.arange(0, len(part), 255), axis=1)  # 255 ones fit in a byte
        counts += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return counts.T.ravel()


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of one text, as an unsigned 64-bit number; zero if it has no word."""
    words = (text or b"").lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(g), _SEED) for g in grams])
    hashes = np.frombuffer(digests, ">u8").astype(np.uint64)
    ones = 2 * _bit_counts(hashes) > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<u8")[0])


def simhash(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row ``(key, fingerprint)`` per document; the bits of ``fingerprint`` are read as unsigned."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            prints = np.array([fingerprint(t, shingle) for t in batch["text"].cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.record_batch({"key": batch["key"], "fingerprint": pa.array(prints.view(np.int64))})

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key))


def _ball(value: Column, bits: int, radius: int) -> Column:
    """All values of ``bits`` bits within ``radius`` bits of ``value``."""
    masks = [sum(1 << b for b in flipped) for r in range(radius + 1) for flipped in combinations(range(bits), r)]
    return F.transform(F.array(*map(F.lit, masks)), lambda m: value.bitwiseXOR(m.cast("bigint")))


def near_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in at most ``max_distance`` bits.

    ``prints`` has one row per fingerprint.  The bits are cut into two halves.
    Of ``d`` differing bits either at most ``d // 2`` lie in the upper half, or
    fewer than ``d - d // 2`` in the lower one, so balls of those radii find
    every pair.
    """
    upper = F.shiftrightunsigned("fingerprint", 32)
    lower = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    halves = [(upper, max_distance // 2), (lower, max_distance - max_distance // 2 - 1)]

    def entries(name: str, values: list[Column]) -> DataFrame:
        keyed = [F.transform(own, lambda v: F.struct(F.lit(half).alias("half"), v.alias("value"))) for half, own in enumerate(values)]
        return prints.select(F.col("fingerprint").alias(name), F.explode(F.concat(*keyed)).alias("at")).select(name, "at.*")

    tables = entries("b", [F.array(part) for part, _ in halves])
    probes = entries("a", [_ball(part, 32, radius) for part, radius in halves if radius >= 0])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (probes.join(tables, (probes.half == tables.half) & (probes.value == tables.value) & near & (F.col("a") != F.col("b")))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _groups(docs: DataFrame, key: str, text: str, shingle: int, max_distance: int) -> DataFrame:
    """``key, fingerprint, component_id`` of every row, and ``root``, one fingerprint that names its group."""
    prints = simhash(docs, key, text, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    roots = connected_components(near_fingerprints(classes, max_distance))
    grouped = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .withColumn("root", F.coalesce("component", "fingerprint")).select("fingerprint", "root", "first_key"))
    smallest = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    members = grouped.join(smallest, "root").select("fingerprint", "root", "component_id")
    return prints.join(members, "fingerprint").select(key, "fingerprint", "component_id", "root")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                   max_distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``key``, ``fingerprint`` and
    ``component_id``, the smallest key of the group.  Null and blank texts have
    fingerprint zero and are linked like any other.  A null key never becomes a
    ``component_id`` unless no document of the group has a key.  Extra columns
    are ignored; an empty table gives an empty result.

    Copies share a fingerprint, so links are sought between distinct
    fingerprints only, however many documents hold each.
    """
    return _groups(docs, key, text, shingle, max_distance).drop("root")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                       max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of each group: the one with the smallest key.

    Null keys come last.  Columns and their order are kept.  Where several rows
    share a key, their fingerprints tell which of them stays.
    """
    groups = _groups(docs, key, text, shingle, max_distance).withColumnRenamed(key, "key").checkpoint()
    first = F.min(F.struct(F.col("key").isNull().alias("nameless"), "key", "fingerprint")).alias("first")
    kept = groups.groupBy("root").agg(first).select("first.key", "first.fingerprint", F.lit(True).alias("kept"))
    unclear = groups.groupBy("key").agg(F.count("*").alias("n")).where("n > 1 or key is null").select("key", F.lit(True).alias("unclear"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    if unclear.isEmpty():  # the usual case: no text is needed to tell rows apart
        return rows.drop("text").join(kept, "key", "left_semi").select("row.*")
    known = kept.join(unclear, kept.key.eqNullSafe(unclear.key), "left_anti")
    prints = F.pandas_udf(lambda texts: texts.map(lambda t: np.uint64(fingerprint(t and t.encode(), shingle)).view(np.int64)), "bigint")
    told = rows.join(unclear, rows.key.eqNullSafe(unclear.key), "left_semi").withColumn("fingerprint", prints("text"))
    told = told.join(kept, told.key.eqNullSafe(kept.key) & (told.fingerprint == kept.fingerprint), "left_semi").dropDuplicates(["key", "fingerprint"])
    return rows.drop("text").join(known, "key", "left_semi").select("row.*").union(told.select("row.*"))
