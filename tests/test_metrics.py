import pytest
from pyspark.sql import functions as F

from panelcast.functions.metrics import log_target, mae, mape, rmspe


def _score(spark, actual, pred):
    df = spark.createDataFrame(list(zip(map(float, actual), map(float, pred))), "y double, p double")
    r = df.agg(rmspe(F.col("y"), F.col("p")).alias("rmspe"), mae(F.col("y"), F.col("p")).alias("mae"),
               mape(F.col("y"), F.col("p")).alias("mape")).collect()[0]
    return r.asDict()


@pytest.mark.parametrize("actual,pred,key,expected", [
    ([8, 12, 20], [10, 9, 15], "rmspe", 1 / 4),       # every error is a quarter of its actual
    ([8, 12, 20], [10, 9, 15], "mae", 10 / 3),        # 2, 3 and 5
    ([10, 10], [11, 17], "rmspe", 0.5),               # mean of 0.01 and 0.49 is 0.25
    ([10, 10], [11, 17], "mape", 0.4),                # mean of 0.1 and 0.7
    ([0, 40], [6, 30], "mape", 1 / 4),                # a zero actual has no relative error
    ([0, 40], [6, 30], "mae", 8.0),                   # but counts in the absolute one
    ([0], [3], "rmspe", 0.0),
])
def test_metric_cases(spark, actual, pred, key, expected):
    assert _score(spark, actual, pred)[key] == pytest.approx(expected, abs=1e-12)


def test_missing_predictions_are_skipped(spark):
    df = spark.createDataFrame([(100.0, 90.0), (200.0, None)], "y double, p double")
    r = df.agg(rmspe(F.col("y"), F.col("p")).alias("r"), F.count("p").alias("n")).collect()[0]
    assert r["r"] == pytest.approx(0.1) and r["n"] == 1


def test_log_target_clips_negative_and_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-5,), (0,), (99,)], "sales bigint")
    got = [r[0] for r in df.select(log_target(F.col("sales"))).collect()]
    assert got[0] is None and got[1] == 0.0 and got[2] == 0.0
    assert got[3] == pytest.approx(4.605170185988092)
