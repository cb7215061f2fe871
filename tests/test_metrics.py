import pytest
from pyspark.sql import functions as F

from sentiflow.operators import evaluation as EV
from sentiflow.operators import metric_log as ML

# Made-up predictions: (batch, label, prediction, score).
ROWS = [(0, 4, 4, 0.9), (0, 4, 4, 0.8), (0, 4, 0, 0.4), (0, 4, 0, 0.3), (0, 0, 4, 0.8), (0, 0, 0, 0.2),
        (0, 0, 0, 0.1), (0, 0, 0, 0.1), (1, 4, 0, 0.4), (1, 0, 0, 0.2)]


@pytest.fixture()
def preds(spark):
    return spark.createDataFrame([(b, "nb", i, l, p, s) for i, (b, l, p, s) in enumerate(ROWS)],
                                 "batch_no bigint, model string, row bigint, label bigint, "
                                 "prediction bigint, score double").withColumn("run_id", F.lit(1))


def test_batch_metrics(preds):
    got = {r.batch_no: r for r in EV.batch_metrics(preds).collect()}
    b0, b1 = got[0], got[1]
    assert b0.accuracy == pytest.approx(0.625) and b0.f1_micro == pytest.approx(0.625)
    assert b0.precision == pytest.approx(2 / 3) and b0.recall == pytest.approx(0.5)
    assert b0.f1_binary == pytest.approx(0.571429, abs=1e-6)
    assert b0.roc_auc == pytest.approx(0.84375)
    assert (b1.accuracy, b1.precision, b1.recall, b1.f1_binary, b1.roc_auc) == (0.5, 0.0, 0.0, 0.0, 1.0)


def test_confusion_sums_and_zero_cells(preds):
    cm = EV.confusion_matrix(preds)
    cells = {(r.batch_no, r.label, r.prediction): r.n for r in cm.collect()}
    assert cells[(0, 0, 0)] == 3 and cells[(0, 0, 4)] == 1 and cells[(0, 4, 0)] == 2 and cells[(0, 4, 4)] == 2
    assert cells[(1, 0, 4)] == 0 and cells[(1, 4, 4)] == 0
    totals = cm.groupBy("batch_no").agg(F.sum("n").alias("n")).collect()
    assert sorted((r.batch_no, r.n) for r in totals) == [(0, 8), (1, 2)]


def test_auc_matches_brute_force_and_binned(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.choice([0, 4]), round(rnd.random(), 2)) for _ in range(300)]
    pos = [s for l, s in rows if l == 4]
    neg = [s for l, s in rows if l == 0]
    exact = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame([(1, l, s) for l, s in rows], "g int, label bigint, score double")
    assert EV.roc_auc(df, ["g"]).first().roc_auc == pytest.approx(exact)
    assert EV.binned_roc_auc(df, ["g"]).first().roc_auc == pytest.approx(exact, rel=0.01)
    assert EV.large_roc_auc(df, ["g"], power=3).first().roc_auc == pytest.approx(exact)  # ties meet at slice ends
    outlier = df.union(spark.createDataFrame([(1, 4, 1e12)], df.schema))
    assert (EV.binned_roc_auc(outlier, ["g"]).first().roc_auc
            == pytest.approx(EV.roc_auc(outlier, ["g"]).first().roc_auc, rel=0.01))
    flipped = df.withColumn("score", -F.col("score"))
    assert EV.roc_auc(flipped, ["g"]).first().roc_auc == pytest.approx(1 - exact)


def test_single_class_auc_is_null(spark):
    df = spark.createDataFrame([(1, 4, 0.3), (1, 4, 0.5)], "g int, label bigint, score double")
    assert EV.roc_auc(df, ["g"]).first().roc_auc is None


def test_running_score_and_size_sweep(spark):
    # made-up log: batch 1 of run 1 was logged twice, and batch 2 has no usable accuracy
    logged = [(1, "nb", 0, 5000, 0.5, 1), (1, "nb", 1, 5000, 0.1, 2), (1, "nb", 1, 5000, 0.7, 3),
              (1, "nb", 2, 5000, float("nan"), 4), (1, "nb", 3, 5000, 0.9, 5), (2, "nb", 0, 7000, 0.4, 1)]
    log = spark.createDataFrame([(r, m, b, n, a, a, a, a, t) for r, m, b, n, a, t in logged],
                                "run_id bigint, model string, batch bigint, batch_size bigint, accuracy double, f1 double, "
                                "recall double, precision double, logged_at bigint")
    running = {(r.run_id, r.batch): (r.running_total, r.running_mean) for r in ML.running_score(log).collect()}
    assert running == {(1, 0): pytest.approx((0.5, 0.5)), (1, 1): pytest.approx((1.2, 0.6)), (1, 2): pytest.approx((1.2, 0.6)),
                       (1, 3): pytest.approx((2.1, 0.7)), (2, 0): pytest.approx((0.4, 0.4))}
    sweep = {r.batch_size: (r.n_runs, r.n_batches, r.mean_accuracy) for r in ML.batch_size_sweep(log).collect()}
    assert sweep == {5000: (1, 4, pytest.approx(0.7)), 7000: (1, 1, pytest.approx(0.4))}
