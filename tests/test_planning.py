"""Laws of the planning jobs: coverage, planted promotion factors, and forecasts that add up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.ranking import global_rank
from panelcast.operators.reconcile import reconcile
from panelcast.operators.sales_pattern import fit_sales_pattern, promotion_plan_effect
from panelcast.plans import planning


def test_ranges_cover_what_they_promise(spark, small_dir):
    got = planning.quantile_forecast(spark, small_dir).toPandas()
    assert not got[["q10", "q50", "q90"]].isna().any().any() and set(got["role"]) == {"val", "future"}
    assert ((got["q10"] >= 0) & (got["q10"] <= got["q50"]) & (got["q50"] <= got["q90"])).all()
    val = got[got["role"] == "val"]
    for share, level in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
        assert abs((val["sales"] < val[level]).mean() - share) <= 0.07


def test_planted_promotion_factors_come_back(spark):
    draw = np.random.default_rng(6)
    days = [dt.date(2014, 1, 1) + dt.timedelta(k) for k in range(500)]
    factors = {1: 1.1, 2: 1.5, 3: 2.2}
    rows = [(s, d, d.isoweekday(), p, int(3000 * s * (1 + d.isoweekday() / 10) * (f if p else 1) * draw.lognormal(0, 0.1)))
            for s, f in factors.items() for d in days if d.isoweekday() < 7 for p in [int(d.isocalendar().week % 2 and d.isoweekday() < 6)]]
    train = spark.createDataFrame(rows, "store_id long, date date, day_of_week int, promo int, sales long")
    planned = [(s, dt.date(2015, 6, 1) + dt.timedelta(k), k + 1) for s in (1, 2, 3, 4) for k in range(5)]
    got = {r.store_id: r for r in promotion_plan_effect(train, spark.createDataFrame(planned, "store_id long, date date, day_of_week int")).collect()}
    for store, factor in factors.items():
        assert got[store].sales_with / got[store].sales_without == pytest.approx(factor, rel=0.1)
        assert got[store].promo_days == 5
    assert got[4].sales_with > got[4].sales_without > 0  # a store without history


def test_training_rows_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(sales):
        read.add(1)
        return sales

    rows = [(s, dt.date(2015, 1, 1) + dt.timedelta(k), k % 7 + 1, k % 2, 100 * s + k) for s in (1, 2) for k in range(50)]
    days = spark.createDataFrame(rows, "store_id long, date date, day_of_week int, promo int, sales long")
    got = fit_sales_pattern(days.withColumn("sales", counted("sales")), [0.5]).expect(days.drop("sales")).collect()
    assert len(got) == 100 and all(r.expected > 0 for r in got)
    assert read.value == 100


def plain_reconciliation(base, variance, sums):
    """Least squares over the stores' values, by the normal equations; nodes without variance weigh very much."""
    weight = np.diag(1 / np.maximum(variance, 1e-9))
    return sums @ np.linalg.solve(sums.T @ weight @ sums, sums.T @ weight @ base)


@pytest.mark.parametrize("closed", [False, True])
def test_forecasts_add_up_with_the_least_change(spark, closed):
    sums = np.array([[1, 1, 1, 1, 1], [1, 1, 1, 0, 0], [0, 0, 0, 1, 1], *np.eye(5)])
    draw = np.random.default_rng(3)
    base, variance = draw.uniform(10, 50, 8), draw.uniform(1, 9, 8)
    if closed:
        base[3] = variance[3] = 0.0
    keys = [("chain", None, None), ("store_type", "a", None), ("store_type", "b", None), *(("store", "aaabb"[k], k) for k in range(5))]
    rows = [(dt.date(2015, 8, d), *k, float(b), float(v)) for d, values in ((1, base), (2, sums @ base[3:])) for k, b, v in zip(keys, values, variance)]
    nodes = spark.createDataFrame(rows, "date date, level string, store_type string, store_id long, base double, variance double")
    got = reconcile(nodes).toPandas().astype({"store_type": object})
    key = [got["date"], got["level"].map({"chain": 0, "store_type": 1, "store": 2}), got["store_type"].fillna(""), got["store_id"].fillna(-1)]
    got = got.iloc[np.lexsort([pd.factorize(k, sort=True)[0] for k in key[::-1]])]
    first, second = got["forecast"].to_numpy()[:8], got["forecast"].to_numpy()[8:]
    assert np.allclose(first, plain_reconciliation(base, variance, sums), atol=1e-5)
    assert np.allclose(second, sums @ base[3:])  # forecasts that already add up stay


def test_global_ranks_have_no_gaps(spark, scratch):
    rows = spark.range(0, 1000, 1, 7).withColumn("x", F.pmod(F.xxhash64("id"), F.lit(50)))
    got = global_rank(rows, [F.desc("x"), F.col("id")], f"{scratch}/ranks").orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 1001))
    assert [(-r.x, r.id) for r in got] == sorted((-r.x, r.id) for r in got)
