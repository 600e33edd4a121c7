"""Feature edge cases on small panels built by the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelcast.functions import  promotions
from panelcast.functions.holiday import encode_holiday, normalize_holiday_code
from panelcast.operators.windows import lookback_features

D = dt.date


def panel(spark, rows):
    """rows: (store_id, date, sales, promo, state_holiday)."""
    return spark.createDataFrame(rows, "store_id bigint, date date, sales bigint, promo int, state_holiday string")


def days(start, n):
    return [start + dt.timedelta(days=i) for i in range(n)]


def by_key(df, col):
    return {(r["store_id"], r["date"]): r[col] for r in df.collect()}


def test_rolling_mean_never_mixes_stores(spark):
    rows = [(1, d, 10000, 0, "0") for d in days(D(2014, 1, 1), 10)]
    rows += [(2, d, 10, 0, "0") for d in days(D(2014, 1, 1), 10)]
    out = by_key(lookback_features(panel(spark, rows), means=(7,)), "sales_roll_mean_7")
    assert out[(2, D(2014, 1, 1))] is None
    assert out[(2, D(2014, 1, 2))] == 10.0


def test_missing_day_calendar_lag_versus_row_lag(spark):
    ds = [d for d in days(D(2014, 1, 1), 20) if d != D(2014, 1, 5)]
    rows = [(1, d, d.day * 100, 0, "0") for d in ds]
    out = lookback_features(panel(spark, rows), lags=(7,), row_lags=(7,))
    lag = by_key(out, "sales_lag_7")
    row_lag = by_key(out, "sales_row_lag_7")
    assert lag[(1, D(2014, 1, 12))] is None
    assert row_lag[(1, D(2014, 1, 12))] == 400.0
    assert lag[(1, D(2014, 1, 13))] == 600.0


def test_holiday_distances_around_christmas(spark):
    rows = [(1, d, 1, 0, "c" if d in (D(2014, 12, 25), D(2014, 12, 26)) else "0")
            for d in days(D(2014, 12, 20), 10)]
    out = lookback_features(panel(spark, rows), holidays=True)
    since, until = by_key(out, "days_since_holiday"), by_key(out, "days_to_holiday")
    assert since[(1, D(2014, 12, 25))] == 0 and until[(1, D(2014, 12, 25))] == 1
    assert since[(1, D(2014, 12, 26))] == 0 and until[(1, D(2014, 12, 26))] == 999
    assert since[(1, D(2014, 12, 27))] == 1 and until[(1, D(2014, 12, 24))] == 1
    assert since[(1, D(2014, 12, 20))] == 999


def test_promo_days_exclude_today(spark):
    rows = [(1, d, 1, 1, "0") for d in days(D(2014, 1, 1), 40)]
    out = by_key(lookback_features(panel(spark, rows), promo_days=28), "promo_days_28")
    assert out[(1, D(2014, 1, 1))] == 0 and out[(1, D(2014, 1, 2))] == 1 and out[(1, D(2014, 2, 9))] == 28


def test_holiday_codes(spark):
    raw = ["0.0", " a ", None, "x", "\tb\n", "nan", "A", "0 "]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    out = df.select(normalize_holiday_code(F.col("raw")).alias("c")).select(
        "c", encode_holiday(F.col("c")).alias("e")).collect()
    assert [r["c"] for r in out] == ["0", "a", "0", "x", "b", "0", "A", "0"]
    assert [r["e"] for r in out] == [0, 1, 0, 0, 2, 0, 0, 0]


def test_promo2_start_and_months(spark):
    df = spark.createDataFrame(
        [(1, D(2014, 3, 4), 2014, 10, "Jan,Mar,Sept"), (1, D(2014, 3, 5), 2014, 10, "Jan,Mar,Sept"),
         (1, D(2014, 9, 5), 2014, 10, "Jan,Mar,Sept"), (None, D(2014, 3, 5), 2014, 10, "Mar"),
         (1, D(2014, 3, 5), 2100, 1, "Mar")],
        "promo2 int, date date, y int, w int, interval string")
    months = promotions.decode_month_list(F.col("interval"))
    out = df.select(months.alias("m"), promotions.promo2_active(
        F.col("promo2"), F.col("date"), F.col("y"), F.col("w"), months).alias("a")).collect()
    assert out[0]["m"] == [1, 3]
    assert [r["a"] for r in out] == [0, 1, 0, 0, 0]
    assert df.select(promotions.promo2_start(F.lit(2014), F.lit(10))).first()[0] == D(2014, 3, 5)


def test_month_list_decoding(spark):
    df = spark.createDataFrame([(None,), ("",), ("jan, Apr,Jul",), ("Feb,May,Feb,May",)], "i string")
    got = [r[0] for r in df.select(promotions.decode_month_list(F.col("i"))).collect()]
    assert got == [[], [], [7], [2, 5]]
