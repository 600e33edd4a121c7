"""Planning jobs: sales ranges for safety stock, forecasts that add up, and what planned promotions will bring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import baselines, sales_pattern
from panelcast.operators.folds import trainable_flag
from panelcast.operators.panel import future_rows, history_rows
from panelcast.operators.ranking import global_rank
from panelcast.operators.reconcile import reconcile
from panelcast.plans.backtest import future_median_forecast
from panelcast.plans.base import cleaned_panel, fold_assignment, last_fold_rows, shared_clean_history, table
from panelcast.session import job_dir, write_table

ROW = ["id", "store_id", "date", "day_of_week", "promo", "open", "sales"]


def quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, middle and high sales of every future day, and of the last fold's validation days to show their coverage."""
    history = shared_clean_history(spark, data_dir)
    fold = last_fold_rows(fold_assignment(spark, data_dir, history)).filter("trainable = 1")
    future = table(spark, data_dir, "future_days").withColumn("sales", F.lit(None).cast("bigint"))
    past = sales_pattern.quantile_forecast(fold.filter("role = 'train'"), fold.filter("role = 'val'").select(*ROW))
    ahead = sales_pattern.quantile_forecast(history.filter(trainable_flag() == 1), future.select(*ROW))
    return past.select(F.lit("val").alias("role"), "*").unionByName(ahead.select(F.lit("future").alias("role"), "*")).select(
        "role", "id", "store_id", "date", "sales", "q10", "q50", "q90")


def promo_plan_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by what their planned promotion days add to sales; rank 1 gains the most."""
    planned = table(spark, data_dir, "future_days").filter((F.col("promo") == 1) & (F.coalesce("open", F.lit(1)) != 0))
    effect = sales_pattern.promotion_plan_effect(shared_clean_history(spark, data_dir).filter(trainable_flag() == 1),
                                                 planned.select("store_id", "date", "day_of_week"))
    return global_rank(effect, [F.desc("extra"), F.col("store_id")], f"{job_dir(spark, 'promo_plan_effect')}/effect")


def group_days(rows: DataFrame) -> DataFrame:
    """Open stores, their total sales and the usual promotion flag, by day, of each store type and of the chain."""
    node = F.explode(F.array(F.struct(F.lit("chain").alias("level"), F.lit(None).cast("string").alias("store_type")),
                             F.struct(F.lit("store_type").alias("level"), F.col("store_type").alias("store_type"))))
    return rows.select(node.alias("node"), "date", "day_of_week", "promo", "sales").groupBy("node", "date", "day_of_week").agg(
        F.count("*").alias("stores"), F.sum("sales").alias("total"), F.round(F.avg("promo")).cast("int").alias("promo"))


def group_forecast(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``group_days`` of ``rows`` with ``base``: expected sales of an open store, learned from daily totals, times their number."""
    past = group_days(train).withColumn("sales", F.col("total") / F.col("stores")).withColumnRenamed("node", "store_id")
    days = group_days(rows).withColumnRenamed("node", "store_id")
    return sales_pattern.fit_sales_pattern(past, [0.5]).expect(days).select(
        "store_id.*", "date", "total", (F.coalesce("expected", F.lit(0.0)) * F.col("stores")).alias("base"))


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast stores, store types and the chain on their own, and make each future day's forecasts add up.

    A node's variance is the mean squared error of such forecasts on the last usable fold, or its
    level's mean where it has none; it is 0 where all its rows are closed.
    """
    path = job_dir(spark, "reconciled_forecast")
    panel = write_table(cleaned_panel(spark, data_dir), f"{path}/panel")
    future, history = future_rows(panel), history_rows(panel).join(future_rows(panel).select("store_id").distinct(), "store_id", "left_semi")
    fold = last_fold_rows(fold_assignment(spark, data_dir, history)).filter("trainable = 1")
    error = F.avg((F.col("sales") - F.col("prediction")) ** 2).alias("error")
    of_store = baselines.median_forecast(fold).groupBy("store_id").agg(error)
    of_group = group_forecast(fold.filter("role = 'train'"), fold.filter("role = 'val'")).withColumnsRenamed(
        {"total": "sales", "base": "prediction"}).groupBy("level", "store_type").agg(error)

    is_open = F.coalesce("open", F.lit(1)) != 0
    groups = group_forecast(history.filter(trainable_flag() == 1), future.filter(is_open))
    days = future.join(future_median_forecast(panel).withColumnRenamed("sales", "base"), "id").groupBy("date", "store_type", "store_id").agg(
        F.sum("base").alias("base"), F.max(is_open).alias("open"))

    def nodes(level: str, rows: DataFrame, errors: DataFrame, key: list[str]) -> DataFrame:
        """One level's rows with their variance."""
        usual = errors.agg(F.coalesce(F.avg("error"), F.lit(1.0)).alias("usual"))
        variance = F.when(F.col("open"), F.coalesce("error", "usual")).otherwise(0.0)
        found = (rows.join(errors, key, "left") if key else rows.crossJoin(F.broadcast(errors.select("error")))).crossJoin(F.broadcast(usual))
        columns = {c: F.col(c) if c in rows.columns else F.lit(None) for c in ("store_type", "store_id")}
        return found.select("date", F.lit(level).alias("level"), columns["store_type"].cast("string").alias("store_type"),
                            columns["store_id"].cast("long").alias("store_id"),
                            F.when(F.col("open"), F.coalesce("base", F.lit(0.0))).otherwise(0.0).alias("base"), variance.alias("variance"))

    def group_nodes(level: str, key: list[str]) -> DataFrame:
        bases, errors = (t.filter(F.col("level") == level) for t in (groups, of_group))
        rows = days.groupBy("date", *key).agg(F.max("open").alias("open")).join(bases.select("date", *key, "base"), ["date", *key], "left")
        return nodes(level, rows, errors.select(*key, "error") if key else errors.agg(F.avg("error").alias("error")), key)

    every = nodes("store", days, of_store, ["store_id"]).unionByName(group_nodes("store_type", ["store_type"])).unionByName(group_nodes("chain", []))
    return reconcile(write_table(every, f"{path}/nodes")).select("date", "level", "store_type", "store_id", "base", "variance", "forecast")
