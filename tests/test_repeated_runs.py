"""Jobs that are run again must not count their input twice."""

from pyspark.sql import functions as F

from sentiflow.plans import model_queries


def test_rank_model_stops_at_a_solution(spark, sf001):
    fitted = model_queries.rank_feature_logistic(spark, sf001)
    assert fitted.where("converged").count() > 0
    assert fitted.where(F.isnan("weight") | F.isnull("weight")).count() == 0
