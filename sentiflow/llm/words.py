"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(``[^\\x20\\x09-\\x0D]+``).  Word-level operators read whole texts through this
module: it finds every word of a batch and gives each a 64-bit hash without a
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone, still whole.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)]).astype(np.int64)
_KIND = np.array([0 if b >= 0x80 else ord("a") if chr(b).islower() else ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
                  for b in range(256)], np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class RollingHash:
    """Hashes of any ranges of a sequence of 64-bit values, from one running sum.

    The hash of ``values[s:e]`` is a polynomial in an odd base modulo 2**64, so
    equal ranges have equal hashes wherever they stand.
    """

    def __init__(self, base: int):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in (self.base, self.inverse))

    def ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._powers(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * self.down[starts])


_WORD_HASH = RollingHash(0x9DDFEA08EB382D69)


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray    # the bytes of all texts, end to end
    starts: np.ndarray  # of each word, in data
    ends: np.ndarray
    first: np.ndarray   # index of each text's first word, and the number of words

    def hashes(self, lower: bool = False, starts: np.ndarray | None = None, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of the given part of it; ``lower`` ignores the case of A-Z."""
        starts, ends = self.starts if starts is None else starts, self.ends if ends is None else ends
        table = _BYTE_VALUE[_LOWER] if lower else _BYTE_VALUE
        parts, at = [np.zeros(0, np.uint64)], 0
        while at < len(starts):  # a long text goes through the running sum in pieces
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + CHUNK_BYTES, side="right")))
            begin = starts[at]
            parts.append(_WORD_HASH.ranges(table[self.data[begin:ends[stop - 1]]], starts[at:stop] - begin, ends[at:stop] - begin))
            at = stop
        return np.concatenate(parts)

    def bare(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words without up to three ASCII marks on either side."""
        starts, ends = self.starts.copy(), self.ends.copy()
        for _ in range(3):
            ends -= _MARK[self.data[ends - 1]] & (ends - starts > 1)
            starts += _MARK[self.data[starts]] & (ends - starts > 1)
        return starts, ends

    def shapes(self) -> np.ndarray:
        """A hash of each word's form: capitals, small letters and digits by kind, marks as they are, runs as one."""
        kind = _KIND[self.data]
        plain = kind > 0  # bytes of letters beyond ASCII say nothing about case
        count = np.concatenate([[0], np.cumsum(plain)])
        kind, starts, ends = kind[plain], count[self.starts], count[self.ends]
        new = np.ones(len(kind), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[starts[starts < len(kind)]] = True
        count = np.concatenate([[0], np.cumsum(new)])
        form = Words(kind[new], count[starts], count[ends], self.first)
        return form.hashes()

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def split_words(texts: pa.Array) -> Words:
    """Find the words of every text."""
    data, at = text_bytes(texts)
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~_SPACE[data]
    begins, stops = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = at[(at > 0) & (at < len(data))]  # texts stand end to end: a word stops where its text does
    begins[edges] = solid[edges + 1]
    stops[edges - 1] = solid[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, at))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches of rows so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        lengths = np.diff(text_bytes(batch.column(column))[1])
        total, row = np.cumsum(lengths), 0
        while row < len(lengths):
            before = total[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
