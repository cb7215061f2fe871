"""Exact copies against brute force, odd rows included."""

import re
from collections import defaultdict

import pytest

from sentiflow.llm import exact_dedup

SCHEMA = "doc_id bigint, text string, size int, digest string"


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("slots", [1, 1 << 20])
def test_copy_groups(spark, monkeypatch, slots):
    monkeypatch.setattr(exact_dedup, "SLOTS", slots)
    long = "lorem ipsum " * 3000
    texts = ["a b", "ab", "a  b", "ab\n", "AB", None, "", " \t\r\n\x0b\f", "a b", "é", "é", "xy", "yx", long, long + " ", long[:-2] + "x ",
             "x" * 300 + "a", "x" * 300 + "b", "x " * 300 + "b", "alone", "\U0001f600 ", "\U0001f600"]
    rows = [(i, t, 7, "clash") for i, t in enumerate(texts)]
    rows += [rows[1], rows[19], (None, "a b ", 0, None), (None, "a   b", 0, None), (None, "no copy", 0, None), *((100 + i, "same text", 1, "") for i in range(500))]
    found = exact_dedup.copy_groups(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept"]
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[bare(text)].append((-len(text or ""), key is None, key))
    expected = [(key, best[2], len(members), best) for members in groups.values() for best in [min(members, key=lambda m: (m[0], m[1], m[2] or 0))]
                for _, _, key in members]
    got = found.collect()
    assert sorted(map(str, [r[:3] for r in expected])) == sorted(str(tuple(r[:3])) for r in got)
    kept = sorted((r.keep_id is None, r.keep_id or 0) for r in got if r.kept)
    assert kept == sorted((m[1], m[2] or 0) for m in (min(g, key=lambda m: (m[0], m[1], m[2] or 0)) for g in groups.values()))
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table(spark):
    assert exact_dedup.copy_groups(spark.createDataFrame([], SCHEMA)).collect() == []
