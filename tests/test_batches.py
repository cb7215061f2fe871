import random

from pyspark.sql import functions as F

from sentiflow.operators import batches as B


def test_number_rows_matches_sorted_order(spark):
    rnd = random.Random(1)
    data = [(rnd.choice([None, 1, 2, 3]), rnd.choice(["a", "b", None, "é"])) for _ in range(500)]
    data += [(2, "b")] * 300  # one row repeated many times
    df = spark.createDataFrame(data, "k bigint, s string").repartition(7)
    got = [(r.k, r.s) for r in B.number_rows(df, ["k", "s"]).orderBy("row_no").collect()]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode())
    assert got == sorted(data, key=key)
    numbers = B.number_rows(df, ["k", "s"]).select("row_no").collect()
    assert sorted(r.row_no for r in numbers) == list(range(len(data)))


def test_holdout_is_reproducible_and_near_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_no")
    a = df.select("row_no", B.holdout_flag("row_no").alias("h"))
    b = df.repartition(13).select("row_no", B.holdout_flag("row_no").alias("h"))
    assert a.exceptAll(b).count() == 0
    h = a.where("h").count()
    assert abs(h - 2000) <= 4 * (0.09 * 20000) ** 0.5 + 1


def test_exact_holdout_counts(spark):
    df = spark.range(1234).select(F.col("id").alias("row_no"), (F.col("id") % 3).alias("batch_id"))
    out = B.exact_holdout(df).groupBy("batch_id").agg(F.count_if("holdout").alias("h"), F.count("*").alias("n"))
    assert all(r.h == -(-r.n // 10) for r in out.collect())


def test_stratified_folds_balance(spark):
    rows = spark.createDataFrame([(i, 0 if i % 3 else 4) for i in range(103)], "row_no bigint, label bigint")
    folds = B.stratified_folds(rows).groupBy("fold", "label").count().collect()
    per_fold = {}
    for r in folds:
        per_fold.setdefault(r.label, []).append(r["count"])
    for sizes in per_fold.values():
        assert max(sizes) - min(sizes) <= 1
