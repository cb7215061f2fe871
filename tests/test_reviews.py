"""Reviews of models, labels and drift against plain calculations on made-up rows."""

import datetime as dt
import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from sentiflow.operators import calibration as CA
from sentiflow.plans import review_queries as RQ


def test_paired_errors(spark):
    rows = []
    for case in range(60):
        label = 4 * (case % 2)
        for model, wrong in (("naive_bayes", case % 3 == 0), ("linear_svm", case % 5 == 0)):
            rows.append((1, case // 10, model, case, label, 4 - label if wrong else label))
    rows += [rows[0], rows[5], (1, 0, "linear_svm", 1, 4, 0), (1, 0, "naive_bayes", 99, 4, 4), (2, 0, "kmeans", 1, 4, 1), (1, 0, "linear_svm", 99, 2, 4)]
    found = RQ.paired_errors(spark.createDataFrame(rows, "run_id bigint, batch_no bigint, model string, tweet_id bigint, label bigint, prediction bigint")).collect()
    cases = [c for c in range(60) if c != 1]  # its rows contradict each other
    only_a, only_b = sum(c % 5 > 0 and c % 3 == 0 for c in cases), sum(c % 3 > 0 and c % 5 == 0 for c in cases)
    statistic = (only_a - only_b)**2 / (only_a + only_b)
    assert [tuple(r)[:6] for r in found] == [("linear_svm", "naive_bayes", 59, sum(c % 3 > 0 and c % 5 > 0 for c in cases), only_a, only_b)]
    assert found[0].statistic == pytest.approx(statistic) and found[0].p_value == pytest.approx(math.erfc(math.sqrt(statistic / 2)))


def test_isotonic_is_the_best_rising_function(spark):
    rnd = random.Random(3)
    rows = [("a", s, 4 if rnd.random() < s else 0) for s in (rnd.randint(0, 60) / 60 for _ in range(800))]
    rows += [("b", float(i), 4 * (i % 2)) for i in range(7)] + [("b", -0.0, 4), ("b", None, 4), ("b", float("nan"), 4), ("b", 3.0, 2), ("c", 1.0, None)]
    found = CA.isotonic(spark.createDataFrame(rows, "model string, score double, label bigint"), "model", power=3).collect()
    for model in "ab":
        own = sorted((r for r in found if r.model == model), key=lambda r: r.score)
        counts = Counter(s + 0.0 for m, s, label in rows if m == model and s is not None and s == s and label in (0, 4))
        assert {r.score: r.n for r in own} == counts
        n, positive = np.array([r.n for r in own]), np.array([r.positive for r in own])
        # The least-squares rising function: the largest of the smallest means over ranges that hold a score.
        sums = [np.concatenate([[0], np.cumsum(v)]) for v in (positive, n)]
        mean = [[(sums[0][e] - sums[0][s]) / (sums[1][e] - sums[1][s]) if e > s else np.inf for e in range(len(n) + 1)] for s in range(len(n))]
        best = [max(min(mean[s][e] for e in range(i + 1, len(n) + 1)) for s in range(i + 1)) for i in range(len(n))]
        assert [r.probability for r in own] == pytest.approx(best)
    assert not any(r.model == "c" for r in found)


def test_contradicted_labels(spark):
    words = {4: ["good", "sunny", "day"], 0: ["bad", "rainy", "day"]}
    rnd, rows = random.Random(1), []
    for i in range(200):
        label = 4 * (i % 2)
        rows.append((i, 1000 + i, " ".join(rnd.choices(words[4 - label if i in (20, 33) else label], k=6)), label, i // 2 % 5))
    found = RQ.contradicted_labels(spark.createDataFrame(rows, "row_no bigint, tweet_id bigint, tweet string, sentiment bigint, fold int")).collect()
    assert sorted((r.row_no, r.tweet_id, r.sentiment, r.suggested) for r in found) == [(20, 1020, 0, 4), (33, 1033, 4, 0)]
    bags = [set(r[2].split()) for r in rows]
    joint = {}
    for c in (0, 4):
        known = [b for b, r in zip(bags, rows) if r[3] == c and r[4] != rows[20][4]]
        joint[c] = math.log(len(known)) + sum(math.log(p if w in bags[20] else 1 - p) for w in {*words[0], *words[4]}
                                              for p in [(sum(w in b for b in known) + 1) / (len(known) + 2)])
        joint[c] += (65536 - 5) * math.log(1 - 1 / (len(known) + 2))
    assert {r.row_no: r.probability for r in found}[20] == pytest.approx(1 / (1 + math.exp(joint[0] - joint[4])))
    one = spark.createDataFrame([r for r in rows if r[3] == 4], "row_no bigint, tweet_id bigint, tweet string, sentiment bigint, fold int")
    assert RQ.contradicted_labels(one).count() == 0


def test_weekly_drift(spark):
    days = [dt.datetime(2026, 3, 8, 23), dt.datetime(2026, 3, 9, 1), dt.datetime(2026, 3, 20)]
    posts = [[(4, "good new words"), (None, "day")], [(0, "good"), (2, "day day"), (4, None)], [(0, "!")]]
    lines = [(i, day, json.dumps({str(k): list(p) for k, p in enumerate(own)})) for i, (day, own) in enumerate(zip(days, posts))]
    train = spark.createDataFrame([("good day",), ("bad day",), ("",)], "tweet string")
    bucket = spark.sql("select cast(conv(substr(md5('good'), 1, 8), 16, 10) as bigint) % 65536 as feature, 1.0D as weight")
    table = spark.createDataFrame([*lines, lines[0]], "line_id bigint, received_at timestamp, value string")
    found = {r.week: r for r in RQ.weekly_drift(table, train, bucket, 0.0).collect()}
    q = {"good": 0.25, "bad": 0.25, "day": 0.5}
    for week, counts, unknown, accuracy in ((dt.date(2026, 3, 2), {"good": 1, "new": 1, "words": 1, "day": 1}, 0.5, 1.0), (dt.date(2026, 3, 9), {"good": 1, "day": 2}, 0.0, 0.0)):
        p = {w: n / sum(counts.values()) for w, n in counts.items()}
        middle = {w: (p.get(w, 0) + q.get(w, 0)) / 2 for w in {*p, *q}}
        apart = sum(x * math.log2(x / middle[w]) for d in (p, q) for w, x in d.items()) / 2
        r = found[week]
        assert (r.posts, r.unknown_share, r.accuracy) == (2, unknown, accuracy) and r.divergence == pytest.approx(apart)
    assert tuple(found[dt.date(2026, 3, 16)])[1:] == (1, None, None, 1.0)
