"""All model features of the clean panel in one plan.

Scalar features are one projection; look-back features are one window pass
keyed by store. ``build_features`` works on history rows alone or on history
and future rows stacked, in which case history feeds the future rows' lags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import config as C
from panelcast.functions import calendar, competition, promotions
from panelcast.functions.holiday import encode_holiday
from panelcast.functions.metrics import log_target
from panelcast.operators.windows import lookback_features

CATEGORICAL_FEATURES = ["day_of_week", "store_type", "assortment", "month", "state_holiday_enc"]

MODEL_FEATURES = [
    # raw
    "store_id", "day_of_week", "promo", "school_holiday", "store_type", "assortment",
    "competition_distance", "competition_open_month", "competition_open_year", "promo2",
    "promo2_since_week", "promo2_since_year",
    # calendar
    "month", "week_of_year", "quarter", "year", "day_of_month", "is_month_start",
    "is_month_end", "days_to_christmas", "days_since_holiday", "days_to_holiday",
    "state_holiday_enc",
    # promotion
    "promo2_active", "promo_days_28", "promo_weekday",
    # competition
    "competition_distance_log", "has_competitor", "competition_open_months",
    # sales history
    "sales_lag_7", "sales_lag_14", "sales_lag_28", "sales_lag_365",
    "sales_roll_mean_7", "sales_roll_mean_28", "sales_roll_std_7",
    # fitted store aggregates
    "store_sales_mean", "store_sales_median", "store_dow_mean",
    "store_dow_avg_customers", "store_promo_sales_ratio",
]

HISTORY_FEATURES = [
    "sales_lag_7", "sales_lag_14", "sales_lag_28", "sales_lag_365",
    "sales_roll_mean_7", "sales_roll_mean_28", "sales_roll_std_7",
]


def scalar_features(df: DataFrame) -> DataFrame:
    """Calendar, holiday code, promotion and competition columns that need no window."""
    d = F.col("date")
    cols = {}
    cols.update(calendar.date_parts(d))
    cols.update(calendar.month_boundaries(d))
    cols["days_to_christmas"] = calendar.days_to_christmas(d)
    cols["state_holiday_enc"] = encode_holiday(F.col("state_holiday"))
    cols["promo2_active"] = promotions.promo2_active(
        F.col("promo2"), d, F.col("promo2_since_year"), F.col("promo2_since_week"),
        F.col("promo2_months"))
    cols["promo_weekday"] = promotions.promo_weekday(F.col("promo"), F.col("day_of_week"))
    cols["competition_distance_log"] = competition.competition_log_distance(F.col("competition_distance"))
    cols["has_competitor"] = competition.has_competitor(F.col("competition_distance"))
    cols["competition_open_months"] = competition.competitor_age(
        d, F.col("competition_open_year"), F.col("competition_open_month"))
    if "sales" in df.columns:
        cols["sales_log"] = log_target(F.col("sales"))
    return df.withColumns(cols)


def history_features(df: DataFrame, partition: Sequence[str] = ("store_id",)) -> DataFrame:
    """Sales lags, rolling means and spread, promotion days and holiday distances."""
    return lookback_features(
        df, partition=partition, lags=C.SALES_LAGS, means=C.ROLLING_WINDOWS,
        stds=(C.ROLLING_STD_WINDOW,), promo_days=C.PROMO_WINDOW, holidays=True)


def build_features(clean: DataFrame, partition: Sequence[str] = ("store_id",)) -> DataFrame:
    """Every calendar, holiday, promotion, competition and sales-history feature plus ``sales_log``.

    Features that need no window are added after it, so they are not shuffled.
    """
    windowed = history_features(clean, partition)
    from_window = [c for c in windowed.columns if c not in clean.columns]
    out = scalar_features(windowed)
    return out.select(*(c for c in out.columns if c not in from_window), *from_window)
