"""Loading and cleaning the store panel.

``load_panel`` stacks the current history rows and the days to forecast, with
clean holiday codes and raw store attributes; ``clean_panel`` imputes the store
attributes and decodes the recurring-promotion months. Neither drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import config as C
from panelcast.functions.holiday import normalize_holiday_code
from panelcast.functions.promotions import decode_month_list
from panelcast.sources.tables import STORE_ATTRIBUTES

PANEL_FACT_COLUMNS = [
    "role", "id", "store_id", "date", "day_of_week", "sales", "customers", "open",
    "promo", "state_holiday", "school_holiday",
]
PANEL_COLUMNS = PANEL_FACT_COLUMNS + STORE_ATTRIBUTES


def holiday_codes(store_days: DataFrame, future_days: DataFrame) -> DataFrame:
    """Every raw history and future row with its raw and normalised holiday code."""
    def side(df: DataFrame, source: str) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"), "store_id", "date",
            F.col("state_holiday").alias("raw"),
            normalize_holiday_code(F.col("state_holiday")).alias("code"),
        )
    return side(store_days, "history").unionByName(side(future_days, "future"))


def stack_history_future(current: DataFrame, future_days: DataFrame | None) -> DataFrame:
    """History rows (role 'history', id null) over future rows (role 'future'), if there are any."""
    hist = current.select(
        F.lit("history").alias("role"), F.lit(None).cast("bigint").alias("id"),
        "store_id", "date", "day_of_week", "sales", "customers", "open", "promo",
        normalize_holiday_code(F.col("state_holiday")).alias("state_holiday"),
        "school_holiday",
    )
    if future_days is None:
        return hist
    fut = future_days.select(
        F.lit("future").alias("role"), "id", "store_id", "date", "day_of_week",
        F.lit(None).cast("bigint").alias("sales"), F.lit(None).cast("int").alias("customers"),
        F.coalesce(F.col("open"), F.lit(1)).alias("open"), "promo",
        normalize_holiday_code(F.col("state_holiday")).alias("state_holiday"),
        "school_holiday",
    )
    return hist.unionByName(fut)


def attach_stores(facts: DataFrame, store_info: DataFrame) -> DataFrame:
    """Left match of the store attributes; unmatched rows keep nulls.

    The optimizer broadcasts the store table only while its estimated size is
    below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
    sort-merge join on ``store_id`` beyond it.
    """
    return facts.join(store_info.select("store_id", *STORE_ATTRIBUTES), "store_id", "left")


def load_panel(current: DataFrame, future_days: DataFrame | None, store_info: DataFrame) -> DataFrame:
    """Current history and future rows with clean holiday codes and store attributes.

    Without ``future_days`` the panel holds history only, which is all that a backtest needs.
    """
    return attach_stores(stack_history_future(current, future_days), store_info).select(*PANEL_COLUMNS)


def clean_store_columns() -> dict[str, F.Column]:
    """Imputations of the store attributes, as replacement columns."""
    return {
        "competition_distance": F.coalesce(F.col("competition_distance"), F.lit(C.DISTANCE_FILL)),
        "competition_open_month": F.coalesce(
            F.col("competition_open_month").cast("int"), F.lit(C.COMPETITION_MONTH_FILL)),
        "competition_open_year": F.coalesce(
            F.col("competition_open_year").cast("int"), F.lit(C.COMPETITION_YEAR_FILL)),
        "promo2_since_week": F.coalesce(
            F.col("promo2_since_week").cast("int"), F.lit(C.PROMO2_WEEK_FILL)),
        "promo2_since_year": F.coalesce(
            F.col("promo2_since_year").cast("int"), F.lit(C.PROMO2_YEAR_FILL)),
        "store_type": F.coalesce(F.col("store_type"), F.lit(C.CATEGORY_FILL)),
        "assortment": F.coalesce(F.col("assortment"), F.lit(C.CATEGORY_FILL)),
    }


IMPUTED_ATTRIBUTES = [
    "competition_distance", "competition_open_month", "competition_open_year",
    "promo2_since_week", "promo2_since_year", "store_type", "assortment",
]


def clean_panel(panel: DataFrame) -> DataFrame:
    """Impute store attributes and decode ``promo2_months``; keeps every row."""
    return panel.withColumns(clean_store_columns()).withColumn(
        "promo2_months", decode_month_list(F.col("promo_interval")))


def history_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("role") == "history")


def future_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("role") == "future")
