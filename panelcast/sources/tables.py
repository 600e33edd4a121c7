"""Declared schemas of the four input tables and their typed readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_DAYS_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("sales", T.LongType()),
    T.StructField("customers", T.IntegerType()),
    T.StructField("open", T.IntegerType()),
    T.StructField("promo", T.IntegerType()),
    T.StructField("state_holiday", T.StringType()),
    T.StructField("school_holiday", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

STORE_INFO_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("assortment", T.StringType()),
    T.StructField("competition_distance", T.DoubleType()),
    T.StructField("competition_open_month", T.DoubleType()),
    T.StructField("competition_open_year", T.DoubleType()),
    T.StructField("promo2", T.IntegerType()),
    T.StructField("promo2_since_week", T.DoubleType()),
    T.StructField("promo2_since_year", T.DoubleType()),
    T.StructField("promo_interval", T.StringType()),
])

FUTURE_DAYS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("open", T.IntegerType()),
    T.StructField("promo", T.IntegerType()),
    T.StructField("state_holiday", T.StringType()),
    T.StructField("school_holiday", T.IntegerType()),
])

FOLD_PLAN_SCHEMA = T.StructType([
    T.StructField("fold_no", T.IntegerType()),
    T.StructField("train_end", T.DateType()),
    T.StructField("val_start", T.DateType()),
    T.StructField("val_end", T.DateType()),
])

SCHEMAS = {
    "store_days": STORE_DAYS_SCHEMA,
    "store_info": STORE_INFO_SCHEMA,
    "future_days": FUTURE_DAYS_SCHEMA,
    "fold_plan": FOLD_PLAN_SCHEMA,
}

STORE_DAYS_COLUMNS = [f.name for f in STORE_DAYS_SCHEMA.fields]
STORE_ATTRIBUTES = [f.name for f in STORE_INFO_SCHEMA.fields if f.name != "store_id"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
