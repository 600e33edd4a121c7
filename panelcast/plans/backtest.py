"""Fold, fitted-aggregate, baseline-forecast and backtest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import aggregates as agg
from panelcast.operators import baselines, scoring
from panelcast.operators.forecasters import MedianForecaster
from panelcast.operators.folds import fold_bounds as fold_bounds_table
from panelcast.operators.folds import holdout_split as holdout
from panelcast.operators.panel import future_rows, history_rows
from panelcast.plans.base import clean_history, cleaned_panel, fold_assignment, last_fold_rows, shared_clean_history
from panelcast.session import job_dir, write_table
from panelcast.sources.csv import write_ordered_csv


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_assignment(spark, data_dir).select("fold_no", "role", "store_id", "date", "trainable")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout(clean_history(spark, data_dir)).select("store_id", "date", "role", "fold_no")


def fold_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_bounds_table(fold_assignment(spark, data_dir))


def store_sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.store_sales_stats(fold_assignment(spark, data_dir))


def store_dow_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.store_dow_mean(fold_assignment(spark, data_dir))


def store_dow_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.store_dow_customers(fold_assignment(spark, data_dir))


def promo_sales_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.promo_sales_ratio(fold_assignment(spark, data_dir))


def apply_store_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    out = agg.apply_store_aggregates(fold_assignment(spark, data_dir, by_store=True))
    return out.select("fold_no", "role", "store_id", "date", *agg.STORE_AGGREGATE_COLUMNS)


def approx_median_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.approx_median_levels(fold_assignment(spark, data_dir, by_store=True))


def median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.median_forecast(fold_assignment(spark, data_dir))


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.naive_forecast(fold_assignment(spark, data_dir))


def median_fold_metrics(spark: SparkSession, data_dir: str, assigned: DataFrame | None = None) -> DataFrame:
    assigned = fold_assignment(spark, data_dir) if assigned is None else assigned
    return scoring.fold_metrics(baselines.median_forecast(assigned), assigned)


def naive_fold_metrics(spark: SparkSession, data_dir: str, assigned: DataFrame | None = None) -> DataFrame:
    assigned = fold_assignment(spark, data_dir) if assigned is None else assigned
    return scoring.fold_metrics(baselines.naive_forecast(assigned), assigned)


def backtest_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold metrics of the store-weekday median forecaster, written as a table."""
    return write_table(median_fold_metrics(spark, data_dir), f"{job_dir(spark, 'backtest_median')}/metrics")


def backtest_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold metrics of the last-week naive forecaster, written as a table."""
    return write_table(naive_fold_metrics(spark, data_dir), f"{job_dir(spark, 'backtest_naive')}/metrics")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    assigned = fold_assignment(spark, data_dir, by_store=True)
    return scoring.cv_summary(median_fold_metrics(spark, data_dir, assigned), "median").unionByName(
        scoring.cv_summary(naive_fold_metrics(spark, data_dir, assigned), "naive"))


def latest_fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median forecaster on the last usable fold: overall metrics, RMSPE by store type and weekday."""
    assigned = last_fold_rows(fold_assignment(spark, data_dir, shared_clean_history(spark, data_dir)))
    return scoring.segment_report(baselines.median_forecast(assigned, keep=("store_type",)))


def latest_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median forecasts of the last usable fold, written out as issued."""
    assigned = last_fold_rows(fold_assignment(spark, data_dir))
    return write_table(baselines.median_forecast(assigned), f"{job_dir(spark, 'latest_median_forecast')}/forecasts")


def future_median_forecast(panel: DataFrame) -> DataFrame:
    """Forecast every future row by the store-weekday median of all trainable history.

    Falls back to the store median and then the chain median; 0.0 on closed days,
    and on all days where no history row is trainable.
    """
    train = history_rows(panel).filter((F.col("open") == 1) & (F.col("sales") > 0))
    future = future_rows(panel).select("id", "store_id", "day_of_week", "open")
    forecast = MedianForecaster().fit(train).transform(future)
    sales = F.when(F.col("open") == 0, F.lit(0.0)).otherwise(F.coalesce("prediction", F.lit(0.0)))
    return forecast.select("id", sales.alias("sales"))


def forecast_future_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median forecast of every future row, exported as one headered CSV ordered by id."""
    fc = future_median_forecast(cleaned_panel(spark, data_dir))
    path = f"{job_dir(spark, 'forecast_future_median')}/forecast.csv"
    write_ordered_csv(fc, path, "id")
    return spark.read.schema("id bigint, sales double").option("header", True).csv(path).orderBy("id")
