"""Score issued forecasts while actual sales stream in.

Every micro-batch is first merged into the current table of store-days. Then the
store-weeks that it touches are scored anew from that table, and their rows in the score
table are replaced. So a correction takes back the score it corrects, however late it
comes, and a batch that is replayed after a restart changes nothing. A week without a
row left to score is kept with a count of zero and not shown.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from panelcast.functions.metrics import rmspe
from panelcast.operators.folds import trainable_flag
from panelcast.sources.current_table import read_by_month, read_current, replacing, update_by_month, upsert_current
from panelcast.streaming.ingest import feed_stream

STORE_WEEK = ["store_id", "week_start"]
SCORE_SCHEMA = StructType([
    StructField("store_id", LongType()), StructField("week_start", DateType()), StructField("n", LongType()),
    StructField("rmspe", DoubleType()), StructField("bias", DoubleType())])


def week_start(date: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(date, "week")


def weekly_scores(current: DataFrame, forecasts: DataFrame, weeks: DataFrame) -> DataFrame:
    """n, rmspe and bias of the forecasts in the given store-weeks; n is 0 where no day counts."""
    actual = current.filter(trainable_flag() == 1).select("store_id", "date", "sales", week_start(F.col("date")).alias("week_start"))
    scored = weeks.join(actual.join(forecasts.select("store_id", "date", "prediction"), ["store_id", "date"]), STORE_WEEK, "left")
    y, p = F.col("sales"), F.col("prediction")
    return scored.groupBy(*STORE_WEEK).agg(F.count(p).alias("n"), rmspe(y, p).alias("rmspe"), (F.sum(p) / F.sum(y) - 1).alias("bias"))


def score_batch(batch: DataFrame, forecasts: DataFrame, path: str) -> None:
    """Bring the current table and the score table below ``path`` up to date with one batch."""
    spark = batch.sparkSession
    upsert_current(spark, batch, f"{path}/current")
    weeks = batch.select("store_id", week_start(F.col("date")).alias("week_start")).distinct()
    weeks = weeks.join(forecasts.select("store_id", week_start(F.col("date")).alias("week_start")).distinct(), STORE_WEEK, "left_semi")
    first, last = weeks.agg(F.min("week_start"), F.max("week_start")).first()
    if first is not None:
        current = read_current(spark, f"{path}/current", first, last + datetime.timedelta(6))
        update_by_month(spark, weekly_scores(current, forecasts, weeks), f"{path}/scores", replacing(STORE_WEEK), "week_start")


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The store-weeks with a scored day."""
    return read_by_month(spark, f"{path}/scores", SCORE_SCHEMA).filter("n > 0")


def run_monitor(spark: SparkSession, source_dir: str, forecasts: DataFrame, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Score everything that has arrived in ``source_dir`` since the last run, and return all scores.

    ``forecasts`` (store_id, date, prediction) are fixed. Tables and progress lie below ``path``.
    """
    query = (feed_stream(spark, source_dir, files_per_batch).writeStream
             .foreachBatch(lambda batch, _: score_batch(batch, forecasts, path))
             .option("checkpointLocation", f"{path}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_scores(spark, path)
