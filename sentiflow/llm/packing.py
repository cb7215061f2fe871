"""Packing of documents into fixed-length training sequences with a steady mixture of sources.

Every source has a queue.  Queues are served by deficit round-robin: in each
round a queue earns tokens in proportion to its target share, hands over whole
grants, and carries what is left into the next round.  After ``w`` rounds a
queue has served ``floor(w * quantum / grant)`` grants, whatever the other
queues do, so the place of any token follows from the queues' totals.  The
deficits thus carry over from sequence to sequence and from partition to
partition, while all partitions work at the same time.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentiflow.llm.bpe import byte_alphabet
from sentiflow.llm.words import text_chunks
from sentiflow.session import work_dir

#: Sources with the most tokens that get a queue of their own; all others share one.
MAX_QUEUES = 4096
#: White space in a row from which on a text is split by the slower library that any length suits.
LONG_SPACE = 50_000
#: Tokens a queue hands over at a time.
GRANT = 128
_FINE = 1024  # shares of a token in which a quantum is counted
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> Callable[[str], list[int]]:
    """What turns texts to ids by the byte-level tokenizer of a ``tokenizers`` JSON text, whose ids rise in order of merging."""
    model = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    to_byte = {c: b for b, c in enumerate(byte_alphabet())}
    ranks = {bytes(to_byte[c] for c in word): i for word, i in model["model"]["vocab"].items() if word not in special}
    fast, whole, space = tiktoken.Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), None, re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        nonlocal whole
        if len(text) < LONG_SPACE or not space.search(text):
            return fast.encode(text, allowed_special="all")
        whole = whole or Tokenizer.from_str(tokenizer)
        return whole.encode(text, add_special_tokens=False).ids

    return encode


def tokenize(docs: DataFrame, tokenizer: str, key: str, text: str, source: str, end_id: int) -> DataFrame:
    """Token ids of each text and ``end_id``, with the place of the document in its task's part of the queue."""
    fields = {f.name: f.dataType.simpleString() for f in docs.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, served = _encoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in text_chunks(batches):
            ids = [np.array([*encode(t or ""), end_id], "<u4") for t in batch["text"].to_pylist()]
            before = []
            for name, own in zip(batch["source"].to_pylist(), ids):
                before.append(served.get(name, 0))
                served[name] = before[-1] + len(own)
            yield pa.record_batch({
                "key": batch["key"], "source": batch["source"], "part": pa.array([part] * len(ids), pa.int64()),
                "before": pa.array(before, pa.int64()), "n": pa.array([len(i) for i in ids], pa.int64()),
                "ids": pa.array([(i.astype("<u2") if i.max() < 1 << 16 else i).tobytes() for i in ids], pa.binary())})

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(source).cast("string").alias("source"))
            .mapInArrow(run, f"key {fields[key]}, source string, part bigint, before bigint, n bigint, ids binary"))


class Schedule:
    """Where each queue's tokens stand in the common stream."""

    def __init__(self, totals: list[int], shares: list[float | None], length: int, grant: int):
        self.grant, self.totals = grant, np.array(totals, np.int64)
        given = np.array([0.0 if s is None else s for s in shares])
        others = np.where([s is None for s in shares], self.totals, 0)  # what is left goes to them by size
        wanted = given + max(1 - given.sum(), 0) * others / max(others.sum(), 1)
        self.quanta = np.maximum(np.ceil(_FINE * length * wanted / wanted.sum()), 1).astype(np.int64)

    def served(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue has handed over after so many rounds."""
        return np.minimum(self.totals, rounds[:, None] * self.quanta // (_FINE * self.grant) * self.grant)

    def place(self, queue: int, grants: np.ndarray) -> np.ndarray:
        """Position in the stream at which these grants of a queue begin."""
        rounds = -(-(grants + 1) * self.grant * _FINE // self.quanta[queue])
        before, after = self.served(rounds - 1), self.served(rounds)
        return before.sum(1) + (after - before)[:, :queue].sum(1) + grants * self.grant - before[:, queue]


def _pieces(schedule: Schedule, queue: int, start: int, n: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut n tokens from ``start`` of a queue where the stream or a sequence breaks: offset, size, position."""
    grants = np.arange(start // schedule.grant, (start + n - 1) // schedule.grant + 1)
    begin = np.maximum(grants * schedule.grant, start)
    at = schedule.place(queue, grants) + begin - grants * schedule.grant
    size = np.minimum((grants + 1) * schedule.grant, start + n) - begin
    over = np.flatnonzero(at % length + size > length)  # a grant is shorter than a sequence: one cut is enough
    rest = length - at[over] % length
    begin, at = np.insert(begin, over + 1, begin[over] + rest), np.insert(at, over + 1, at[over] + rest)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != np.diff(begin)) | (at[1:] % length == 0)
    begin, at = begin[new] - start, at[new]
    return begin, np.diff(np.append(begin, n)), at


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", source: str = "source",
         length: int = 1024, end_id: int = 0, with_ids: bool = True, shares: dict[str | None, float] | None = None) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens, each with the same mixture of sources.

    The mixture is that of the corpus.  ``shares`` sets the part of a sequence
    that sources get; the others get the rest by their size.  Every token is
    packed: once a source is used up, the others fill its place.

    A document is its token ids followed by ``end_id``; a null text is empty.
    Returns one row per piece: ``key``, ``start`` and ``length`` in its
    document, ``ids_crc32``, ``doc_tokens``, the ``sequence_id`` and the
    ``offset`` there, and the token ``ids`` if asked for.  Sequences are full
    but for the last one.  Null sources share a queue, repeated rows are packed
    each on its own, extra columns are ignored, and an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    folder = work_dir(spark, "tokens")
    tokenize(docs, tokenizer, key, text, source, end_id).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)
    parts = tokens.groupBy("source", "part").agg(F.sum("n").alias("n"))
    named = F.coalesce(F.col("source").isin([s for s in shares or {} if s is not None]), F.lit(None in (shares or {})))
    largest = parts.groupBy("source").agg(F.sum("n").alias("n")).orderBy(named.desc(), F.desc("n"), "source").limit(MAX_QUEUES - 1).collect()
    rest = (parts.agg(F.sum("n")).first()[0] or 0) - sum(r.n for r in largest)
    schedule = Schedule([r.n for r in largest] + [rest] * (rest > 0), [(shares or {}).get(r.source) for r in largest] + [None] * (rest > 0), length, min(GRANT, length)) if largest else None
    queues = spark.createDataFrame([(r.source, i) for i, r in enumerate(largest)], "source string, queue int")
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = (parts.join(F.broadcast(queues), parts.source.eqNullSafe(queues.source), "left")
              .select(parts.source.alias("of"), F.col("part").alias("at"), F.coalesce("queue", F.lit(len(largest))).alias("queue"), "n", "part", parts.source)
              .select("of", "at", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    placed = tokens.join(starts, tokens.source.eqNullSafe(starts.of) & (tokens.part == starts["at"]))
    kind = docs.schema[key].dataType.simpleString()
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows, out, owner = batch.slice(at, 256), [], []
                for i, (queue, start, n, raw) in enumerate(zip(*(rows[c].to_pylist() for c in ("queue", "start", "n", "ids")))):
                    ids = memoryview(np.frombuffer(raw, "<u2" if len(raw) == 2 * n else "<u4").astype("<u4")).cast("B")
                    begin, size, place = _pieces(schedule, queue, start, n, length)
                    cuts = [ids[4 * b:4 * (b + s)] for b, s in zip(begin.tolist(), size.tolist())]
                    out.append((begin, size, np.array([zlib.crc32(c) for c in cuts]), np.full(len(begin), n), place // length, place % length,
                                *[np.array([bytes(c) for c in cuts], object)] * with_ids))
                    owner += [i] * len(begin)
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pa.record_batch([rows["key"].take(pa.array(owner)), *(pa.array(c, pa.binary() if c.dtype == object else pa.int64()) for c in columns)], names)

    schema = f"key {kind}, " + ", ".join(f"`{n}` bigint" for n in names[1:7]) + ", ids binary" * with_ids
    return (placed.select("key", "queue", (F.col("first") + F.col("before")).alias("start"), "n", "ids")
            .mapInArrow(run, schema).withColumnRenamed("key", key))
