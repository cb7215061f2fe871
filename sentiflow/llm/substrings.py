"""Removal of passages that occur more than once in a corpus.

A repeated passage of ``window`` words holds a whole block of about half that
length that starts at a multiple of the block length in its document.  So only
these fixed blocks are indexed, and every rolling range of a block's length,
from every document, is looked up in the index.  Hits are then extended: every
window around a hit is compared as a whole, and repeated windows that touch
join into maximal repeated passages.

Documents are handled in chunks of a few megabytes.  Chunks send hashes to
buckets, each distinct hash once however often it occurs in the chunk, and
buckets answer with bit masks.  No pair of documents is ever formed, so a
passage that a third of all documents share costs no more than any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentiflow.llm.words import RollingHash, Words, split_words

#: Bytes of text in a chunk, on average; also sets how many buckets share the hashes.
CHUNK_TEXT = 2 << 20
_RESULT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
    T.StructField("repeats", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
    T.StructField("kept_text", T.StringType())])
_QUESTION = "bucket bigint, chunk bigint, hashes binary, repeated binary, indexed binary, windows binary"
_ANSWER = "chunk bigint, bucket bigint, n bigint, found binary, windows binary"
_HASHES = RollingHash(0xD6E8FEB86659FD93), RollingHash(0xA0761D6478BD642F)


def _bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _flags(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)


def _distinct(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct row of keys occurs, in sorted order, and every row's place in that order."""
    order = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0], kind="stable")
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


class _Exchange:
    """Asks, for the hashes of a chunk, which of them occur more than once in all chunks."""

    def __init__(self, buckets: int, exact: bool):
        self.buckets, self.exact = buckets, exact
        # A search needs only a filter: 32 bits beside the number of the bucket.
        self.kind = np.dtype([("a", "<u8"), ("b", "<u4")]) if exact else np.dtype([("a", "<u4")])

    def keys(self, hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
        """Distinct records in order of bucket, the buckets in use and where they begin, and each range's record."""
        a = _HASHES[0].ranges(hashes, starts, starts + length)
        bucket = ((a >> np.uint64(32)) * np.uint64(self.buckets)) >> np.uint64(32)  # rises with a
        if self.exact:
            b = (_HASHES[1].ranges(hashes, starts, starts + length) >> np.uint64(32)).astype(np.uint32)
            at, place = _distinct(a, b)
        else:
            a &= np.uint64(0xFFFFFFFF)
            at, place = _distinct((bucket << np.uint64(32)) | a)
        records = np.empty(len(at), self.kind)
        records["a"] = a[at]
        if self.exact:
            records["b"] = b[at]
        own = bucket[at]
        begins = np.flatnonzero(np.append(np.ones(min(len(own), 1), bool), own[1:] != own[:-1]))
        return records, (own[begins], np.append(begins, len(own))), place

    def questions(self, chunk: int, keys: tuple, indexed: np.ndarray | None = None, windows: bytes | None = None) -> pa.Table:
        records, (buckets, begins), place = keys
        repeated = np.bincount(place, minlength=len(records)) > 1
        index = np.ones(len(records), bool)
        if indexed is not None:
            index[:] = False
            index[place[indexed]] = True
        rows = [(b, chunk, records[s:e].tobytes(), _bits(repeated[s:e]), _bits(index[s:e]))
                for b, s, e in zip(buckets.tolist(), begins[:-1], begins[1:])]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        masks = [windows] * bool(rows) + [None] * (len(rows) - 1)  # travels once, and comes back to its chunk
        return pa.table([*(pa.array(c, k) for c, k in zip(columns, kinds)), pa.array(masks, pa.binary())],
                        ["bucket", "chunk", "hashes", "repeated", "indexed", "windows"])

    def answer(self, questions: pa.Table) -> pa.Table:
        """Mark the records of one bucket that are indexed somewhere and occur more than once in all."""
        parts = [np.frombuffer(h, self.kind) for h in questions["hashes"].to_pylist()]
        sizes = [len(p) for p in parts]
        records = np.concatenate(parts)
        at, place = _distinct(*(records[f] for f in self.kind.names))
        flags = [np.concatenate([_flags(bits, n) for bits, n in zip(questions[c].to_pylist(), sizes)]) for c in ("repeated", "indexed")]
        count = np.bincount(place, 1 + flags[0], minlength=len(at))
        found = ((count > 1) & (np.bincount(place, flags[1], minlength=len(at)) > 0))[place]
        return pa.table([questions["chunk"], questions["bucket"], pa.array(sizes, pa.int64()),
                         pa.array([_bits(f) for f in np.split(found, np.cumsum(sizes)[:-1])], pa.binary()), questions["windows"]],
                        ["chunk", "bucket", "n", "found", "windows"])

    @staticmethod
    def found(answers: pa.Table) -> np.ndarray:
        """The marks of a chunk's records, in the order of ``keys``."""
        rows = answers.sort_by("bucket")
        return np.concatenate([_flags(f, n) for f, n in zip(rows["found"].to_pylist(), rows["n"].to_pylist())])

    def ask(self, questions: DataFrame) -> DataFrame:
        return questions.groupBy("bucket").applyInArrow(lambda rows: self.answer(rows), _ANSWER)


def _starts(words: Words, length: int) -> np.ndarray:
    """Where the ranges of ``length`` words that lie within one document start."""
    last = np.repeat(words.first[1:] - length, np.diff(words.first))
    at = np.arange(len(words.starts))
    return at[at <= last]


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a range that begins at one of ``starts``."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)[:n + 1]
    return np.cumsum(edges[:n]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", window: int = 35) -> DataFrame:
    """Find every word that lies in a window of ``window`` words that also starts elsewhere.

    Elsewhere is any other position, in the same document or another one.
    Windows are judged on the input, so all copies of a passage go.  Returns the
    rows of ``docs`` with the columns ``n_words``, ``n_removed``, ``repeats``
    (the maximal repeated passages as ranges of word numbers) and ``kept_text``
    (the other words, joined by single spaces).

    A null text has no words and stays null-free: its ``kept_text`` is empty.
    Repeated rows count as separate documents.  Input columns named like a
    result column are replaced; an empty table gives an empty result.
    """
    block = (window + 1) // 2
    docs = docs.drop(*_RESULT.names)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = size // CHUNK_TEXT + 1
    plain = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    placed = (docs.withColumn("_row", F.xxhash64(*plain)).withColumn("_chunk", F.pmod("_row", F.lit(chunks)))
              .repartition(F.col("_chunk")))
    search, compare = _Exchange(chunks, exact=False), _Exchange(chunks, exact=True)

    def read(rows: pa.Table) -> tuple[pa.Table, Words]:
        rows = rows.take(pa.array(np.argsort(rows["_row"].to_numpy(), kind="stable")))  # masks rely on the order
        return rows, split_words(rows[text])

    def probe(rows: pa.Table) -> pa.Table:
        rows, words = read(rows)
        starts = _starts(words, block)
        offset = starts - np.repeat(words.first[:-1], np.diff(words.first))[starts]
        return search.questions(rows["_chunk"][0].as_py(), search.keys(words.hashes(), starts, block), offset % block == 0)

    def extend(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(answers) or not len(rows):
            return compare.questions(0, (np.empty(0, compare.kind), (np.empty(0, int), np.zeros(1, int)), np.empty(0, int)))
        rows, words = read(rows)
        hashes, starts = words.hashes(), _starts(words, block)
        hits = starts[search.found(answers)[search.keys(hashes, starts, block)[2]]]
        before = np.concatenate([[0], np.cumsum(np.bincount(hits, minlength=len(hashes)))])
        windows = _starts(words, window)
        near = before[windows + window - block + 1] > before[windows]
        return compare.questions(rows["_chunk"][0].as_py(), compare.keys(hashes, windows[near], window), windows=_bits(near))

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows, words = read(rows)
        n = len(words.starts)
        gone = np.zeros(n, bool)
        if len(answers):
            windows = _starts(words, window)
            mask = next(m for m in answers["windows"].to_pylist() if m is not None)
            windows = windows[_flags(mask, len(windows))]
            repeated = compare.found(answers)[compare.keys(words.hashes(), windows, window)[2]]
            gone = _covered(windows[repeated], window, n)
        removed, repeats, kept = [], [], []
        for value, s, e in zip(rows[text].cast(pa.large_binary()).to_pylist(), words.first[:-1], words.first[1:]):
            mine, own = gone[s:e], (value or b"").split()
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]).astype(np.int8))).reshape(-1, 2)
            removed.append(int(mine.sum()))
            repeats.append([{"start": a, "stop": b} for a, b in edges.tolist()])
            kept.append(b" ".join(own if not len(edges) else [own[i] for i in np.flatnonzero(~mine)]).decode())
        result = [pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                  pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.string())]
        rows = rows.drop_columns(["_row", "_chunk"])
        return pa.table([*rows.columns, *result], [*rows.column_names, *_RESULT.names])

    by_chunk = placed.groupBy("_chunk")
    hits = search.ask(by_chunk.applyInArrow(probe, _QUESTION))
    repeated = compare.ask(by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(extend, _QUESTION))
    return by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(remove, T.StructType([*docs.schema, *_RESULT]))
