"""Byte-pair encoding and decoding with a public word-level vocabulary.

The vocabulary comes from a ``tokenizers`` JSON file and is never trained here.
Each distinct word is encoded once per batch of texts.  A short word is a row
in two contiguous arrays, its parts and the ranks of adjacent parts: the lowest
rank is found by a scan, the boundary there is deleted, and the two ranks beside
it are looked up again.  All words of a batch take these steps together.
Only words with characters newer than this Python's Unicode tables, whose class
and lower case it cannot know, are left to the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sentiflow.llm.words import text_chunks

#: Longest word, in bytes, that is encoded as a row of the arrays.
SHORT = 32
_NEVER = np.int32(2**31 - 1)
_SPACES = regex.compile(r"\s+")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(free)) for b in range(256)]


@lru_cache(maxsize=1)
def _unassigned() -> regex.Pattern:
    """Matches a character that this Python's Unicode tables do not assign."""
    gap = [unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)]
    edges = np.flatnonzero(np.diff(gap, prepend=False, append=False)).tolist()
    return regex.compile("[" + "".join(f"\\U{low:08X}-\\U{high - 1:08X}" for low, high in zip(edges[::2], edges[1::2])) + "]")


class WordBpe:
    """A lower-casing tokenizer whose words end in a suffix, read from a ``tokenizers`` JSON text."""

    def __init__(self, tokenizer: str):
        data = json.loads(tokenizer)
        model, added = data["model"], {t["content"]: t["id"] for t in data["added_tokens"]}
        vocab, self.suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.added = added
        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_padding()
        self.library.no_truncation()
        names = {i: t for t, i in [*vocab.items(), *added.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        letters = byte_alphabet()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in letters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(pairs, kind="stable").astype(np.int32)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two adjacent parts merge; ``_NEVER`` if they don't."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NEVER)

    def encode_short(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the rows of ``parts``, of which the first ``sizes`` count, until no rank is left."""
        parts, sizes = parts.copy(), sizes.copy()
        column = np.arange(parts.shape[1])
        ranks = np.full(parts.shape, _NEVER, np.int32)
        ranks[:, :-1] = self.ranks(parts[:, :-1], parts[:, 1:])
        ranks[column >= sizes[:, None] - 1] = _NEVER
        live = np.arange(len(parts))
        while len(live):
            at = ranks[live].argmin(1)
            low = ranks[live, at]
            live, at, low = live[low < _NEVER], at[low < _NEVER], low[low < _NEVER]
            if not len(live):
                break
            source = np.minimum(column + (column > at[:, None]), len(column) - 1)  # without the boundary after ``at``
            own, rank = np.take_along_axis(parts[live], source, 1), np.take_along_axis(ranks[live], source, 1)
            row = np.arange(len(live))
            own[row, at] = self.merged[low]
            sizes[live] -= 1
            rank[:, -1] = _NEVER
            after = np.minimum(at + 1, len(column) - 1)
            rank[row, at] = np.where(at + 1 < sizes[live], self.ranks(own[row, at], own[row, after]), _NEVER)
            prior = row[at > 0]
            rank[prior, at[prior] - 1] = self.ranks(own[prior, at[prior] - 1], own[prior, at[prior]])
            parts[live], ranks[live] = own, rank
        return parts, sizes

    def encode_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word, all places of the lowest rank at a time."""
        while len(parts) > 1:
            ranks = self.ranks(parts[:-1], parts[1:])
            low = ranks.min()
            if low == _NEVER:
                break
            at = np.flatnonzero(ranks == low)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]  # of places that overlap, every other one from the left
            parts[at] = self.merged[low]
            parts = np.delete(parts, at + 1)
        return parts

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(size) - size
        parts = self.inner[data]
        parts[first + size - 1] = self.last[data[first + size - 1]]
        counts = np.zeros(len(words), np.int64)
        result: list[tuple[np.ndarray, np.ndarray]] = []  # words, and their ids as rows
        for low, high in ((1, 4), (5, 8), (9, 12), (13, 18), (19, SHORT)):
            for block in np.array_split(rows := np.flatnonzero((size >= low) & (size <= high)), len(rows) // 8192 + 1):
                column = np.minimum(first[block, None] + np.arange(high + 1), len(parts) - 1)
                own, counts[block] = self.encode_short(parts[column], size[block])
                result.append((block, own))
        for i in np.flatnonzero(size > SHORT):
            own = self.encode_long(parts[first[i]:first[i] + size[i]].copy())
            counts[i] = len(own)
            result.append((np.array([i]), own[None, :]))
        at, flat = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int64)
        for block, own in result:
            used = np.arange(own.shape[1]) < counts[block, None]
            flat[(at[block, None] + np.arange(own.shape[1]))[used]] = own[used]
        return flat, counts

    def units(self, text: str) -> list[str]:
        """A text's runs of visible characters, normalised; a special token stands alone, after a space."""
        if self.special is None or not self.special.search(text):
            return _normal(text).split(" ")
        parts = self.special.split(text)
        return [u for i, part in enumerate(parts) for u in ([" " + part] if i % 2 else _normal(part).split(" "))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin."""
        units = [self.units(t or "") for t in texts]
        ends = np.cumsum([len(u) for u in units])
        coded = pa.array([u for own in units for u in own], pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        apart = {i: [self.added[u[1:]]] if u[:1] == " " else self.library.encode(u, add_special_tokens=False).ids
                 for i, u in enumerate(distinct) if u[:1] == " " or not u.isascii() and _unassigned().search(u)}
        words = [[] if i in apart else self.pattern.findall(u) for i, u in enumerate(distinct)]
        flat, size = self.encode_words([w.encode() for own in words for w in own])
        edges = np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)])
        begins = np.concatenate([[0], np.cumsum(size)])[edges]
        counts, end = np.diff(begins), len(flat)
        for i, own in apart.items():
            begins[i], counts[i] = end, len(own)
            end += len(own)
        flat = np.append(flat, np.array([t for own in apart.values() for t in own], np.int64))
        index = coded.indices.to_numpy()
        n = counts[index]
        total = np.concatenate([[0], np.cumsum(n)])
        ids = flat[np.repeat(begins[:-1][index] - total[:-1], n) + np.arange(total[-1])] if len(index) else flat
        return ids, total[np.concatenate([[0], ends]).astype(int)]

    def decode(self, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
        """The token strings of each text, joined by spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(begins, pa.int32()), self.tokens.take(pa.array(ids))), " ")


def _normal(text: str) -> str:
    """Composed, lower-case letter by letter, with single spaces."""
    text = text if text.isascii() else unicodedata.normalize("NFC", text)
    return _SPACES.sub(" ", text).replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def _tokenizer(text: str) -> WordBpe:
    return WordBpe(text)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts to token ids and decode them again.

    Returns ``(key, n_tokens, ids, decoded)`` per input row, ``ids`` as
    little-endian unsigned 32-bit integers.  A null or blank text has no token and decodes to the empty
    text.  Special tokens that stand in a text are encoded as such.  Repeated
    rows are encoded each; extra columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(tokenizer)
        for batch in text_chunks(batches, size=2 << 20):
            ids, begins = bpe.encode(batch["text"].to_pylist())
            raw, at = ids.astype("<u4").tobytes(), (4 * begins).tolist()
            yield pa.record_batch({"key": batch["key"], "n_tokens": pa.array(np.diff(begins), pa.int64()),
                                   "ids": pa.array([raw[s:e] for s, e in zip(at, at[1:])], pa.binary()),
                                   "decoded": bpe.decode(ids, begins)})

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_tokens bigint, ids binary, decoded string").withColumnRenamed("key", key))
