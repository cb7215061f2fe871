import hashlib

from pyspark.sql import functions as F

from sentiflow.functions.hashing import md5_bucket
from sentiflow.operators import features as FE


def test_term_counts(spark):
    df = spark.createDataFrame([(1, "Good bad  day @x good!"), (2, ""), (3, None), (4, "  "), (5, "day " * 300)], "i int, t string")
    found = {(r.i, r.feature): r["count"] for r in FE.murmur_term_counts(df, ["i"], "t").collect()}
    good, bad, day, empty = 47896, 14308, 57453, 52572
    assert found == {(1, good): 2, (1, bad): 1, (1, day): 1, (1, empty): 2, (2, empty): 1, (4, empty): 1, (5, day): 300}


def test_md5_bucket(spark):
    words = ["good", "bad", "", "naïve"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r.b for r in df.select(md5_bucket("w").alias("b")).collect()]
    want = [int(hashlib.md5(w.encode()).hexdigest()[:8], 16) % 65536 for w in words]
    assert got == want
    assert df.select(md5_bucket(F.lit(None).cast("string")).alias("b")).first().b is None
