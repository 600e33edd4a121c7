"""Feature jobs: one column family per job, each over the clean history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import config as C
from panelcast.functions import calendar, competition, promotions
from panelcast.functions.holiday import encode_holiday
from panelcast.functions.metrics import log_target as log_target_column
from panelcast.operators.features import build_features as build_all_features
from panelcast.operators.windows import lookback_features
from panelcast.plans.base import clean_history, cleaned_panel, fold_assignment, shared_clean_history, table

KEY = ["store_id", "date"]


def _history(spark, data_dir):
    return clean_history(spark, data_dir)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = calendar.date_parts(F.col("date"))
    return _history(spark, data_dir).select(*KEY, *[c.alias(n) for n, c in parts.items()])


def month_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = calendar.month_boundaries(F.col("date"))
    return _history(spark, data_dir).select(*KEY, *[c.alias(n) for n, c in flags.items()])


def days_to_christmas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(
        *KEY, calendar.days_to_christmas(F.col("date")).alias("days_to_christmas"))


def encode_holiday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(
        *KEY, encode_holiday(F.col("state_holiday")).alias("state_holiday_enc"))


def days_since_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), holidays=True)
    return out.select(*KEY, "days_since_holiday")


def days_to_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), holidays=True)
    return out.select(*KEY, "days_to_holiday")


def promo2_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(*KEY, promotions.promo2_active(
        F.col("promo2"), F.col("date"), F.col("promo2_since_year"), F.col("promo2_since_week"),
        F.col("promo2_months")).alias("promo2_active"))


def promo_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(
        *KEY, promotions.promo_weekday(F.col("promo"), F.col("day_of_week")).alias("promo_weekday"))


def promo_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), promo_days=C.PROMO_WINDOW)
    return out.select(*KEY, "promo_days_28")


def log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_panel(spark, data_dir).select(
        "role", "id", *KEY, log_target_column(F.col("sales")).alias("sales_log"))


def competition_log_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(*KEY, competition.competition_log_distance(
        F.col("competition_distance")).alias("competition_distance_log"))


def has_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(
        *KEY, competition.has_competitor(F.col("competition_distance")).alias("has_competitor"))


def competitor_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir).select(*KEY, competition.competitor_age(
        F.col("date"), F.col("competition_open_year"), F.col("competition_open_month")
    ).alias("competition_open_months"))


def sales_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), lags=C.SALES_LAGS)
    return out.select(*KEY, *[f"sales_lag_{n}" for n in C.SALES_LAGS])


def sales_lags_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), row_lags=C.SALES_LAGS)
    return out.select(*KEY, *[f"sales_row_lag_{n}" for n in C.SALES_LAGS])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), means=C.ROLLING_WINDOWS)
    return out.select(*KEY, *[f"sales_roll_mean_{n}" for n in C.ROLLING_WINDOWS])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    out = lookback_features(_history(spark, data_dir), stds=(C.ROLLING_STD_WINDOW,))
    return out.select(*KEY, "sales_roll_std_7")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature of the clean panel, history and future rows stacked."""
    return build_all_features(cleaned_panel(spark, data_dir))


MASKED_LAGS = (7, 14, 28)


def masked_validation_features(assigned: DataFrame, history: DataFrame, fold_plan: DataFrame,
                               lags=MASKED_LAGS, means=C.ROLLING_WINDOWS, stds=(),
                               keep: list[str] | None = None) -> DataFrame:
    """Look-back features of each fold's validation rows with later sales hidden.

    Per fold, the history rows from ``val_start`` minus the longest look-back
    up to ``val_end`` are taken, sales after ``train_end`` are set to null,
    and the features are computed over (fold_no, store_id) partitions. Only
    validation rows are returned, with ``keep`` columns of ``assigned``.
    """
    reach = max([*lags, *means, *stds, 1])
    plan = F.broadcast(fold_plan.join(assigned.select("fold_no").distinct(), "fold_no", "left_semi"))
    d = F.col("date")
    window_rows = history.join(plan, d.between(F.date_sub(F.col("val_start"), reach), F.col("val_end")))
    masked = window_rows.withColumn(
        "sales", F.when(d <= F.col("train_end"), F.col("sales")))
    feats = lookback_features(masked, partition=("fold_no", "store_id"), lags=lags, means=means, stds=stds)
    feats = feats.filter(d >= F.col("val_start"))
    names = [f"sales_lag_{n}" for n in lags] + [f"sales_roll_mean_{n}" for n in means] + \
        [f"sales_roll_std_{n}" for n in stds]
    val = assigned.filter(F.col("role") == "val").select("fold_no", "store_id", "date", *(keep or []))
    return val.join(feats.select("fold_no", "store_id", "date", *names), ["fold_no", "store_id", "date"], "left")


def masked_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = shared_clean_history(spark, data_dir)
    assigned = fold_assignment(spark, data_dir, hist)
    return masked_validation_features(assigned, hist, table(spark, data_dir, "fold_plan"))


def future_lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags and rolling means of the future rows over history and future stacked per store."""
    out = lookback_features(cleaned_panel(spark, data_dir), lags=(7, 28, 365), means=C.ROLLING_WINDOWS)
    return out.filter(F.col("role") == "future").select(
        "id", "store_id", "date", "sales_lag_7", "sales_lag_28", "sales_lag_365",
        "sales_roll_mean_7", "sales_roll_mean_28")
