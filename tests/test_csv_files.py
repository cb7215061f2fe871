from sentiflow.session import work_dir
from sentiflow.sources import csv_files as C


def test_odd_texts_survive_a_round_trip(spark):
    # made-up texts that delimited files tend to damage
    texts = [None, "", " ", "\u0001", '"', '""', "a,b", 'say "hi"', "two\nlines", "\\", " padded ", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n bigint, text string")
    path = work_dir(spark, "texts")
    C.write_delimited(rows, path)
    assert dict(map(tuple, C.read_delimited(spark, path, rows.schema).collect())) == dict(enumerate(texts))
