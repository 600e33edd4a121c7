"""Folds, fitted aggregates and the baseline forecasters on a small panel built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.operators import aggregates
from panelcast.operators.folds import assign_folds

D = dt.date
SCHEMA = ("store_id bigint, date date, day_of_week int, sales bigint, customers int, open int, promo int, "
          "store_type string")


def history(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def plan(spark, folds):
    return spark.createDataFrame(folds, "fold_no int, train_end date, val_start date, val_end date")


def daily(store, start, n, sales_fn, open_fn=lambda d: 1, promo_fn=lambda d: 0):
    out = []
    for i in range(n):
        d = start + dt.timedelta(days=i)
        out.append((store, d, d.isoweekday(), sales_fn(d), 10, open_fn(d), promo_fn(d), "a"))
    return out


def test_fold_without_training_rows_is_skipped(spark):
    rows = daily(1, D(2014, 1, 1), 60, lambda d: 100)
    folds = [(1, D(2013, 12, 1), D(2013, 12, 2), D(2014, 1, 5)),
             (2, D(2014, 1, 20), D(2014, 1, 21), D(2014, 2, 1)),
             (3, D(2014, 1, 31), D(2014, 2, 1), D(2014, 2, 10))]
    got = sorted(r[0] for r in assign_folds(history(spark, rows), plan(spark, folds)).select("fold_no").distinct().collect())
    assert got == [2, 3]


def test_chain_median_by_counts_matches_exact_median(spark):
    vals = [5, 1, 1, 9, 4, 4, 4, 7, 2, 8]
    df = spark.createDataFrame([(1, v) for v in vals] + [(2, v) for v in vals[:7]], "fold_no int, sales bigint")
    got = {r[0]: r[1] for r in aggregates.exact_median_by_counts(df, ["fold_no"], "sales").collect()}
    want = {r[0]: r[1] for r in df.groupBy("fold_no").agg(F.median("sales")).collect()}
    assert got == want


def test_store_aggregate_fallbacks(spark):
    rows = daily(1, D(2014, 1, 1), 31, lambda d: 100 if d.isoweekday() != 7 else 50)
    rows += [(2, D(2014, 2, 2), 7, 80, 10, 1, 0, "b")]
    a = assign_folds(history(spark, rows), plan(spark, [(1, D(2014, 1, 31), D(2014, 2, 1), D(2014, 2, 10))]))
    out = {(r["store_id"], r["date"]): r for r in aggregates.apply_store_aggregates(a).collect()}
    new = out[(2, D(2014, 2, 2))]
    glob = (100 * 27 + 50 * 4) / 31
    assert new["store_sales_mean"] == pytest.approx(glob)
    assert new["store_sales_median"] == pytest.approx(glob)
    assert new["store_dow_mean"] == pytest.approx(glob)
    assert new["store_dow_avg_customers"] == pytest.approx(10.0)
    assert new["store_promo_sales_ratio"] == 1.0
    assert out[(1, D(2014, 1, 5))]["store_promo_sales_ratio"] == 1.0


def _single_fold(spark, rows, fold):
    assigned = assign_folds(history(spark, rows), plan(spark, [fold]))
    train = assigned.filter((F.col("role") == "train") & (F.col("trainable") == 1))
    val = assigned.filter((F.col("role") == "val") & (F.col("trainable") == 1))
    return assigned, train, val


def _preds(df):
    return {(r["store_id"], r["date"]): r["prediction"] for r in df.select("store_id", "date", "prediction").collect()}


def test_future_days_are_forecast_without_history(spark):
    from panelcast.plans.backtest import future_median_forecast
    panel = spark.createDataFrame(
        [("history", None, 1, 1, 0, 0), ("future", 7, 1, 1, 1, None), ("future", 8, 2, 3, None, None)],
        "role string, id long, store_id long, day_of_week int, open int, sales long")
    assert sorted(map(tuple, future_median_forecast(panel).collect())) == [(7, 0.0), (8, 0.0)]
