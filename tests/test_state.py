"""State that jobs keep: saved versions, centres, and the memory of a stream."""

import datetime as dt

from sentiflow.operators import kmeans as KM
from sentiflow.session import work_dir
from sentiflow.sources.model_store import ModelStore


def test_a_version_is_read_from_its_own_files(spark):
    store = ModelStore(spark, work_dir(spark, "store"))
    terms = spark.createDataFrame([(0, 1, 2.0)], "slot int, feature int, value double")
    first = store.commit("sgd", terms, "a", 1)
    second = store.commit("sgd", terms.withColumn("value", terms.value + 1), "b", 2)
    assert [r.value for r in store.terms_of(first).collect()] == [2.0] and [r.value for r in store.terms_of(second).collect()] == [3.0]
    assert "PartitionFilters: [isnotnull(part_model_id" in store.terms_of(second)._jdf.queryExecution().toString()


def test_a_centre_at_the_origin_takes_part(spark):
    rows = spark.createDataFrame([(1,), (2,), (3,)], "row_no bigint")
    counts = spark.createDataFrame([(1, 5, 1), (2, 5, 9)], "row_no bigint, feature bigint, count bigint")
    centres = spark.createDataFrame([(1, 5, 10.0)], "cluster bigint, feature bigint, value double")
    found = {r.row_no: (r.cluster, r.distance) for r in KM.assign(KM.distances(counts, rows, centres)).collect()}
    assert found == {1: (0, 1.0), 2: (1, 1.0), 3: (0, 0.0)}
    assert KM.distances(counts, rows, centres.where("cluster = 7")).count() == 0
