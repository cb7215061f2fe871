"""Draws documents that resemble a target collection, by importance resampling.

A text is a bag of features, its runs of consecutive words, dealt to buckets by
their CRC-32.  A bucket's gain tells how much more often the target uses it than
the documents do; the mean gain of a document, with Gumbel noise added, ranks
it, and the highest ranks are a sample drawn in proportion to the weights.

The CRCs of a batch are computed together: distinct features of equal length
form the rows of a matrix of bytes, which is read column by column.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiflow.llm.words import Words, text_bytes, text_chunks
from sentiflow.operators.batches import number_rows
from sentiflow.session import checkpoint_root

#: Features longer than this are so few that each is hashed on its own.
_LONG = 256
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _crc_table() -> np.ndarray:
    """What each value of the last byte does to the register of a CRC-32."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_CRC = _crc_table()


def crc32_of(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every binary value, by matrices of values of equal length."""
    data, at = text_bytes(values)
    sizes, result = np.diff(at), np.zeros(len(values), np.uint32)
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        size = sizes[rows[0]] if len(rows) else 0
        if size > _LONG:
            result[rows] = [zlib.crc32(data[at[i]:at[i + 1]]) for i in rows]
            continue
        matrix = data[at[rows, None] + np.arange(size)]
        register = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            register = _CRC[(register ^ column) & np.uint32(0xFF)] ^ (register >> np.uint32(8))
        result[rows] = ~register
    return result


def _lower_words(texts: pa.Array) -> Words:
    """Runs of letters, digits and all characters beyond ASCII, in lower case and each followed by one space."""
    data, at = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[(at > 0) & (at < len(data))]  # a word stops where its text does
    begins[edges], stops[edges - 1] = inside[edges + 1], inside[edges]
    old = np.flatnonzero(begins)
    sizes = np.flatnonzero(stops) + 1 - old
    ends = np.cumsum(sizes + 1) - 1
    clean, letters = np.full(ends[-1] + 1 if len(ends) else 0, ord(" "), np.uint8), np.ones(ends[-1] + 1 if len(ends) else 0, bool)
    letters[ends] = False
    clean[letters] = data[inside[1:-1]]
    return Words(clean, ends - sizes, ends, np.searchsorted(old, at))


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and how many words each text has; null texts have none."""
    words = _lower_words(texts)
    owner, n = words.text_of_word(), len(words.starts)
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for run in range(1, min(longest, n) + 1):
        first = np.flatnonzero(owner[:n - run + 1] == owner[run - 1:])
        sizes = words.ends[first + run - 1] - words.starts[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = words.data[np.repeat(words.starts[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]
        features = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        distinct = features.dictionary_encode()
        owners.append(owner[first])
        found.append((crc32_of(distinct.dictionary) % np.uint32(buckets)).astype(np.int64)[distinct.indices.to_numpy()])
    return np.concatenate(owners), np.concatenate(found), np.diff(words.first)


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in text_chunks(batches):
            counts += np.bincount(feature_buckets(batch["text"], longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64())})

    counts = np.zeros(buckets, np.int64)
    sums = texts.select(F.col(text).alias("text")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in sums.collect():  # at most as many rows as there are buckets
        counts[bucket] = n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, with one added to every count."""
    own, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * wanted))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", longest: int = 1,
             buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those like the target likelier.

    Features are all runs of 1 to ``longest`` words.  Returns one row per input
    row: ``key``, ``n_features``, ``weight`` (the mean gain of its features),
    ``score`` (with noise that depends on the key and the seed alone) and
    ``rank``, from 1 for the highest score, null for documents not drawn.  Equal
    scores go to the smaller key, a null key comes last.

    Null and wordless texts have no features and weight 0.  Repeated rows are
    drawn each, extra columns are ignored.  An empty target has no features;
    an empty table gives an empty result.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    checkpoint_root(spark)
    table = gains(bucket_counts(docs, text, longest, buckets), bucket_counts(target, target_text, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            owner, bucket, words = feature_buckets(batch["text"], longest, buckets)
            n = np.bincount(owner, minlength=len(words))
            sums = np.bincount(owner, table[bucket], minlength=len(words)).astype(np.int64)  # exact below 2**53
            yield pa.record_batch({"key": batch["key"], "n_features": pa.array(n, pa.int64()), "weight": pa.array(sums // np.maximum(n, 1), pa.int64()),
                                   "enough": pa.array(words >= least_words)})

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32)))
    scored = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .mapInArrow(run, f"key {kind}, n_features bigint, weight bigint, enough boolean")
              .withColumn("score", F.col("weight") + noise).checkpoint())
    n = scored.where("enough").count() * percent // 100
    ranked = number_rows(scored, [F.desc("enough"), F.desc("score"), F.asc_nulls_last("key")], "before")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("before") < n, F.col("before") + 1).alias("rank"))
