"""Importance resampling against a plain calculation on small rows, odd ones included."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sentiflow.llm import resampling

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, weight string, enough int"


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def features_of(text, longest):
    words = words_of(text)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_crc32():
    rng = np.random.default_rng(1)
    values = [b"", b"a", b"123456789", b"x" * 256, b"y" * 257, b"z" * 70000, *(rng.bytes(n) for n in rng.integers(0, 40, 500))]
    assert resampling.crc32_of(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
    assert len(resampling.crc32_of(pa.array([], pa.binary()))) == 0


@pytest.mark.parametrize("longest", [1, 3])
def test_resample(spark, longest):
    rng = np.random.default_rng(2)
    vocabulary = ["Alpha", "beta", "gamma7", "straße", "ÉTÉ", "don't", "x-y", "delta", " ", "7", "日本"]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in rng.integers(15, 60, 150)]
    texts += [None, "", " .,! ", "one", "KK" * 30, "w" * 5000, "beta " * 30000, "alpha beta" * 10]
    rows = [(i, t, "clash", 3) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], None, None)]
    target = [("Alpha beta alpha.",), (None,), ("delta straße",)]
    own, wanted = (Counter(zlib.crc32(f.encode()) % 50 for t in some for f in features_of(t, longest)) for some in ([r[1] for r in rows], [t for t, in target]))
    s, t = sum(own.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((own[b] + 1) * (t + 50)))) for b in range(50)}
    expected = []
    for key, text, *_ in rows:
        found = [gain[zlib.crc32(f.encode()) % 50] for f in features_of(text, longest)]
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        expected.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words_of(text))])
    able = sorted((r for r in expected if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:len(able) * 30 // 100], 1):
        row[4] = rank
    found = resampling.resample(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame(target, "item string"), target_text="item",
                                longest=longest, buckets=50, percent=30)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(tuple(r[:5])) for r in expected)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a " * 30, "", 0)], SCHEMA)
    assert resampling.resample(none, some).collect() == []
    assert [r.n_features for r in resampling.resample(some, none, percent=100).collect()] == [30]
