"""Tables kept up to date with arrivals: sales features, and scores of issued forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from panelcast.operators.versions import VERSION_KEY, current_versions
from panelcast.plans.base import table
from panelcast.streaming.monitor import STORE_WEEK, run_monitor

from helpers import rows_of, same_rows


def pandas_rows(df):
    return rows_of(df.toPandas())


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return table(spark, small_dir, "store_days").filter("store_id < 6 and date >= '2014-05-01'").cache()


@pytest.mark.parametrize("n_files", [1, 4])
def test_scores_do_not_depend_on_the_cut(spark, feed, scratch, n_files):
    first = dt.date(2015, 6, 16)
    forecasts = feed.filter(F.col("date") >= first).select(*VERSION_KEY, F.lit(5000.0).alias("prediction")).distinct()
    source, path = f"{scratch}/feed-{n_files}", f"{scratch}/monitor-{n_files}"
    for k in range(n_files):
        feed.filter(F.pmod(F.xxhash64("recorded_at"), F.lit(n_files)) == k).coalesce(1).write.mode("append").parquet(source)
        if k == 0:
            run_monitor(spark, source, forecasts, path)  # stops here and goes on with the rest
    got = run_monitor(spark, source, forecasts, path)
    day = current_versions(feed).filter((F.col("date") >= first) & (F.col("open") == 1) & (F.col("sales") > 0))
    want = day.groupBy("store_id", F.to_date(F.date_trunc("week", "date")).alias("week_start")).agg(
        F.count("*").alias("n"), F.sqrt(F.avg(((F.col("sales") - 5000) / F.col("sales")) ** 2)).alias("rmspe"),
        (F.sum(F.lit(5000.0)) / F.sum("sales") - 1).alias("bias"))
    assert got.columns == [*STORE_WEEK, "n", "rmspe", "bias"]
    assert same_rows(pandas_rows(got), pandas_rows(want)) == (True, "")
