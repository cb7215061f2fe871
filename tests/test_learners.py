import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sentiflow.operators import kmeans as KM
from sentiflow.operators import linear as LN
from sentiflow.operators import naive_bayes as NB


def test_bernoulli_counts_merge_over_batches(spark):
    # class 0 holds bucket sets {0} and {1}; class 4 holds {1} three times
    rows = spark.createDataFrame([(1, 0), (2, 0), (3, 4), (4, 4), (5, 4)], "row_no bigint, label bigint")
    present = spark.createDataFrame([(1, 0, 0), (2, 1, 0), (3, 1, 4), (4, 1, 4), (5, 1, 4)],
                                    "row_no bigint, feature bigint, label bigint")
    whole = {(r.slot, r.feature): r.value for r in NB.bernoulli_counts(present, rows).collect()}
    parts = [NB.bernoulli_counts(present.where(F.col("row_no") <= 2), rows.where(F.col("row_no") <= 2)),
             NB.bernoulli_counts(present.where(F.col("row_no") > 2), rows.where(F.col("row_no") > 2))]
    merged = {(r.slot, r.feature): r.value for r in NB.merge_state(*parts).collect()}
    assert whole == merged
    assert whole[(0, -1)] == 2 and whole[(4, -1)] == 3 and whole[(4, 1)] == 3


def test_bernoulli_joint_matches_brute_force(spark):
    width = 8
    state_rows = [(0, -1, 2.0), (4, -1, 3.0), (0, 0, 1.0), (0, 1, 1.0), (4, 1, 3.0)]
    state = spark.createDataFrame(state_rows, "slot bigint, feature bigint, value double")
    rows = spark.createDataFrame([(10,), (11,), (12,)], "row_no bigint")
    present = spark.createDataFrame([(10, 1), (11, 0), (11, 5)], "row_no bigint, feature bigint")
    got = {(r.row_no, r.slot): r.joint for r in NB.bernoulli_joint(present, rows, state, width=width).collect()}
    n = {0: 2.0, 4: 3.0}
    counts = {(s, f): v for s, f, v in state_rows if f >= 0}
    bags = {10: {1}, 11: {0, 5}, 12: set()}
    for row, bag in bags.items():
        for c in (0, 4):
            want = math.log(n[c] / 5)
            for j in range(width):
                p = (counts.get((c, j), 0) + 1) / (n[c] + 2)
                want += math.log(p) if j in bag else math.log(1 - p)
            assert got[(row, c)] == pytest.approx(want)


def test_fold_models_meet_rows_without_a_shuffle_by_bucket(spark):
    state = spark.createDataFrame([(f, c, b, float(v + f)) for f in (0, 1) for c, b, v in ((0, -1, 5), (4, -1, 6), (0, 1, 2), (4, 2, 3))],
                                  "fold int, slot bigint, feature bigint, value double")
    rows = spark.createDataFrame([(i, i % 2) for i in range(6)], "row_no bigint, fold int")
    present = spark.createDataFrame([(i, i % 2, f) for i in range(5) for f in (1, 2 + i % 2)], "row_no bigint, fold int, feature bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joint = NB.bernoulli_joint(present, rows, state, group=["fold"], few=True)
        assert re.search(r"BroadcastHashJoin \[fold\S*, feature\S*\], .*LeftOuter", joint._jdf.queryExecution().toString())
        got = {(r.row_no, r.slot): r.joint for r in joint.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for fold in (0, 1):
        alone = NB.bernoulli_joint(*(t.where(F.col("fold") == fold).drop("fold") for t in (present, rows, state)))
        assert {k: v for k, v in got.items() if k[0] % 2 == fold} == pytest.approx({(r.row_no, r.slot): r.joint for r in alone.collect()})


POSTS = [(0, 1.0, [0], [1]), (0, 1.0, [0, 1], [1, 1]), (0, 0.0, [1], [1]), (0, 0.0, [1], [2]), (5, 1.0, [], [])]


def test_gradient_steps_fixture(spark):
    blocks = LN.batch_blocks(spark.createDataFrame(POSTS, "batch_id bigint, label double, indices array<int>, values array<bigint>"))
    w, b = LN.sgd_steps(blocks, [0], width=2)
    assert w == pytest.approx([0.25, -0.25]) and b == pytest.approx(0.0)
    w, b = LN.sgd_steps(blocks, [0, 0], width=2, decay=False)
    assert w == pytest.approx([0.484331, -0.423101], abs=1e-6) and b == pytest.approx(0.030615, abs=1e-6)
    w, b = LN.sgd_steps(blocks, [0, 5], loss="hinge", width=2)
    assert w == pytest.approx([0.5 * (1 - 0.0005 / 2**0.5), -0.5 * (1 - 0.0005 / 2**0.5)]) and b == pytest.approx(0.5**0.5)


def test_a_step_reads_its_own_batch_only(spark):
    blocks = LN.batch_blocks(spark.createDataFrame(POSTS, "batch_id bigint, label double, indices array<int>, values array<bigint>"))
    assert "PartitionFilters: [isnotnull(group" in blocks.where("group = 5")._jdf.queryExecution().toString()
    sums, sizes = KM.assign_and_sum(blocks, np.array([[1.0, 0.0], [0.0, 1.0]]))
    assert sums.tolist() == [[2.0, 1.0], [0.0, 3.0]] and sizes.tolist() == [3.0, 2.0]


def test_gradient_step_of_the_stream(spark):
    rows = spark.createDataFrame([(i, 4 if y else 0) for i, (_, y, *_) in enumerate(POSTS[:4])], "row_no bigint, label bigint")
    counts = spark.createDataFrame([(i, f, n) for i, (_, _, fs, ns) in enumerate(POSTS[:4]) for f, n in zip(fs, ns)], "row_no bigint, feature bigint, count bigint")
    weights = spark.createDataFrame([("a", 0, 0.5), ("b", 7, 1.0)], "family string, feature bigint, weight double")
    intercepts = spark.createDataFrame([("a", 0.1), ("b", 0.0)], "family string, intercept double")
    moved, after = LN.gradient_step(counts, rows, weights, intercepts, 0.5, {"a": 0.01, "b": 0.0})
    x, y = np.array([[1, 0], [1, 1], [0, 1], [0, 2]]), np.array([1, 1, 0, 0])
    for family, w, b, penalty, right in (("a", np.array([0.5, 0.0]), 0.1, 0.01, 2), ("b", np.zeros(2), 0.0, 0.0, 2)):
        r = 1 / (1 + np.exp(-(x @ w + b))) - y
        new = {r.feature: r.weight for r in moved.where(F.col("family") == family).collect()}
        assert [new[0], new[1]] == pytest.approx((w * (1 - 0.5 * penalty) - 0.5 * (r @ x) / 4).tolist())
        last = after.where(F.col("family") == family).first()
        assert (last.intercept, last.n, last.correct) == (pytest.approx(b - 0.5 * r.mean()), 4, right)


def test_stream_learners_count_repeated_buckets(spark):
    posts = spark.createDataFrame([(4, [0, 0, 3]), (0, [3]), (0, [])], "label bigint, indices array<int>")
    weights = spark.createDataFrame([("a", 0, 0.5)], "family string, feature bigint, weight double")
    moved, after = LN.gradient_step(None, posts, weights, spark.createDataFrame([("a", 0.0)], "family string, intercept double"), 0.3, {"a": 0.0})
    r = 1 / (1 + np.exp(-1.0)) - 1
    assert {m.feature: m.weight for m in moved.collect()} == pytest.approx({0: 0.5 - 0.1 * 2 * r, 3: -0.1 * (r + 0.5)})
    assert after.first().asDict() == {"family": "a", "intercept": pytest.approx(-0.1 * (r + 1)), "n": 3, "correct": 3}
    state = spark.createDataFrame([(0, 3, 1.0), (0, -1, 2.0), (1, 0, 2.0)], "slot bigint, feature bigint, value double")
    new = {(c.slot, c.feature): c.value for c in KM.refine(posts, state).collect()}
    assert new == {(0, 3): 3 / 4, (0, -1): 4.0, (1, 0): 2.0, (1, 3): 1.0, (1, -1): 1.0}


def test_kmeans_fixture(spark):
    rows = spark.createDataFrame([(i,) for i in range(4)], "row_no bigint")
    counts = spark.createDataFrame([(1, 0, 2.0), (2, 0, 10.0), (3, 0, 12.0)], "row_no bigint, feature bigint, count double")
    centres = spark.createDataFrame([(0, 0, 1.0), (1, 0, 11.0)], "cluster bigint, feature bigint, value double")
    assigned = KM.assign(KM.distances(counts, rows, centres))
    got = {r.row_no: (r.cluster, r.distance) for r in assigned.collect()}
    assert got == {0: (0, 1.0), 1: (0, 1.0), 2: (1, 1.0), 3: (1, 1.0)}
    sil = KM.silhouette(counts, assigned.withColumn("g", F.lit(1)), ["g"]).first()
    assert sil.silhouette == pytest.approx(0.959216, abs=1e-6) and sil.status == "ok"
    new, n = KM.minibatch_update(np.array([[1.0], [11.0]]), np.array([2.0, 2.0]),
                                 np.array([[4.0], [14.0]]), np.array([1, 1]))
    assert new.ravel().tolist() == [2.0, 12.0] and n.tolist() == [3.0, 3.0]


def test_log_odds_before_learning_brute_force(spark):
    rnd, width = random.Random(9), 12
    batches = [0] * 3 + [1] * 4 + [3] * 6 + [4] + [7] * 8 + [8] * 5  # made-up rows; the first batches hold one class
    posts = [(i, b, 4 if b == 0 else rnd.choice([0, 4]), set(rnd.sample(range(10), rnd.randint(0, 6)))) for i, b in enumerate(batches)]
    rows = spark.createDataFrame([p[:3] for p in posts], "row_no bigint, batch_id bigint, label bigint")
    present = spark.createDataFrame([(*p[:3], f) for p in posts for f in p[3]], "row_no bigint, batch_id bigint, label bigint, feature bigint")
    want = {}
    for row, batch, _, bag in posts:
        known = {c: [b for _, t, label, b in posts if t < batch and label == c] for c in (0, 4)}
        joint = {c: math.log(len(known[c])) + sum(math.log(p if j in bag else 1 - p) for j in range(width)
                                                  for p in [(sum(j in b for b in known[c]) + 1) / (len(known[c]) + 2)])
                 for c in (0, 4) if known[c]}
        want[row] = joint[4] - joint[0] if len(joint) == 2 else None
    got = {r.row_no: r.log_odds for r in NB.log_odds_before_learning(present, rows, width).collect()}
    assert {k for k, v in got.items() if v is None} == {k for k, v in want.items() if v is None} != set()
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx({k: v for k, v in want.items() if v is not None})


def test_tasks_grow_with_the_batches(spark):
    posts = [(i, i // 2, 4 * (i % 2)) for i in range(80)]  # made-up rows in 40 batches
    rows = spark.createDataFrame(posts, "row_no bigint, batch_id bigint, label bigint")
    scored = NB.log_odds_before_learning(rows.withColumn("feature", F.col("label")), rows)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"hashpartitioning\(batch_id#\d+L?, {40 // NB.BATCHES_PER_TASK}\)", plan) and "SortMergeJoin [row_no" not in plan
    assert sorted((r.row_no, r.batch_id, r.label) for r in scored.where("batch_id = 0 or (log_odds > 0) = (label = 4)").collect()) == posts


def test_multinomial_matches_brute_force(spark):
    # made-up word counts: (row, label, {bucket: count}); bucket 7 is too rare to weigh anything
    posts = [(i, 4 if i % 3 else 0, {1: 1 + i % 2, 2 + i % 2: 1} | ({7: 3} if i < 2 else {})) for i in range(20)]
    rows = spark.createDataFrame([(i, l) for i, l, _ in posts], "row_no bigint, label bigint")
    counts = spark.createDataFrame([(i, l, f, n) for i, l, bag in posts for f, n in bag.items()],
                                   "row_no bigint, label bigint, feature int, count bigint")
    width = 8
    model = NB.fit_multinomial(counts, rows, width=width)
    df = {f: sum(f in bag for _, _, bag in posts) for f in range(width)}
    idf = {f: math.log(21 / (n + 1)) if n >= 5 else 0.0 for f, n in df.items()}
    mass = {c: {f: sum(bag.get(f, 0) * idf[f] for _, l, bag in posts if l == c) for f in range(width)} for c in (0, 4)}
    log_prob = {c: {f: math.log((s + 1) / (sum(mass[c].values()) + width)) for f, s in mass[c].items()} for c in (0, 4)}
    prior = {c: math.log((sum(l == c for _, l, _ in posts) + 1) / 22) for c in (0, 4)}
    got = {(r.label, r.feature): r.log_prob for r in model.probs.collect()}
    assert got == pytest.approx({(c, f): log_prob[c][f] for c in (0, 4) for f in range(width) if mass[c][f] > 0})
    odds = {r.row_no: r.log_odds for r in NB.multinomial_scores(counts, model, ["row_no"]).collect()}
    assert odds == pytest.approx({i: prior[4] - prior[0] + sum(n * idf[f] * (log_prob[4][f] - log_prob[0][f])
                                                               for f, n in bag.items()) for i, _, bag in posts})


def test_silhouette_moves_rows_to_their_group_once(spark):
    rng = np.random.default_rng(5)  # made-up rows in three groups; the last one uses one cluster
    x, group = rng.integers(0, 3, (40, 5)) * (rng.random((40, 5)) < 0.5), np.repeat([0, 1, 2], [20, 15, 5])
    cluster = np.where(group == 2, 1, rng.integers(0, 2, 40))
    entries = [(i, int(group[i]), int(cluster[i]), int(f) if f >= 0 else None, int(x[i, f]) if f >= 0 else None)
               for i in range(40) for f in (np.flatnonzero(x[i]) if x[i].any() else [-1])]
    terms = spark.createDataFrame(entries, "row_no bigint, g bigint, cluster bigint, feature bigint, value bigint")
    found = KM.silhouette_of_terms(terms.repartition("g"), ["g"])
    assert found._jdf.queryExecution().toString().split("Physical Plan")[1].count("Exchange ") == 1
    for r in found.collect():
        own, c = x[group == r.g], cluster[group == r.g]
        far, scores = ((own[:, None] - own)**2).sum(2), []
        for i in range(len(own)):
            a, b = far[i][(c == c[i]) & (np.arange(len(own)) != i)], far[i][c != c[i]]
            scores.append((b.mean() - a.mean()) / max(a.mean(), b.mean()) if len(a) and len(b) else 0.0)
        assert r.n == len(own) and r.silhouette == (None if r.g == 2 else pytest.approx(np.mean(scores)))
        assert r.status == ("one_cluster" if r.g == 2 else "ok")


def test_log_odds_after_learning_brute_force(spark):
    rnd, width = random.Random(4), 12
    posts = [(i, i // 9, rnd.choice([0, 4]) if i < 27 else 4, sorted(rnd.sample(range(10), rnd.randint(0, 5)))) for i in range(30)]  # made-up rows; the last batch holds one class
    scored = NB.log_odds_after_learning(spark.createDataFrame(posts, "row_no bigint, batch_id bigint, label bigint, indices array<int>").repartition("batch_id"), width)
    assert scored._jdf.queryExecution().toString().split("Physical Plan")[1].count("Exchange ") == 1
    got = {r.row_no: r.log_odds for r in scored.collect()}
    for row, batch, _, bag in posts:
        bags = {c: [b for _, t, label, b in posts if t == batch and label == c] for c in (0, 4)}
        joint = [math.log(len(bags[c])) + sum(math.log(p if j in bag else 1 - p) for j in range(width) for p in [(sum(j in b for b in bags[c]) + 1) / (len(bags[c]) + 2)])
                 for c in (0, 4) if bags[c]]
        assert got[row] == (pytest.approx(joint[1] - joint[0]) if len(joint) == 2 else None)
