"""Exploratory jobs over the loaded history rows (before imputation)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import profiling as prof
from panelcast.plans.base import loaded_history


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.panel_overview(loaded_history(spark, data_dir))


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_fractions(loaded_history(spark, data_dir))


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_histogram(loaded_history(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sales_by_weekday(loaded_history(spark, data_dir))


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.promo_uplift(loaded_history(spark, data_dir))


def store_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.store_type_profile(loaded_history(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_trend(loaded_history(spark, data_dir))
