"""Checks of the assumptions the forecasting jobs rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import iso_weekday
from panelcast.functions.holiday import normalize_holiday_code
from panelcast.operators.panel import IMPUTED_ATTRIBUTES, clean_panel
from panelcast.sources.tables import STORE_DAYS_COLUMNS

QUALITY_CHECKS = [
    "dup_key", "dup_row", "dow_mismatch", "open_null", "open_invalid", "sales_null",
    "sales_negative", "closed_with_sales", "holiday_unknown", "unknown_store",
]


def history_quality_checks(store_days: DataFrame, store_info: DataFrame) -> DataFrame:
    """Number of raw history rows failing each check; all ten checks always present.

    Row-level checks are one pass; repeated keys and rows are counted from two
    partial aggregates, and unknown stores by an anti-join.
    """
    o, s = F.col("open"), F.col("sales")
    code = normalize_holiday_code(F.col("state_holiday"))
    flags = store_days.agg(
        F.count_if(F.col("day_of_week") != iso_weekday(F.col("date"))).alias("dow_mismatch"),
        F.count_if(o.isNull()).alias("open_null"),
        F.count_if(o.isNotNull() & ~o.isin(0, 1)).alias("open_invalid"),
        F.count_if(s.isNull()).alias("sales_null"),
        F.count_if(s < 0).alias("sales_negative"),
        F.count_if((o == 0) & s.isNotNull() & (s != 0)).alias("closed_with_sales"),
        F.count_if(~code.isin("0", "a", "b", "c")).alias("holiday_unknown"),
    )
    dup_key = (store_days.groupBy("store_id", "date").agg(F.count("*").alias("c"))
               .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("dup_key")))
    dup_row = (store_days.groupBy(*STORE_DAYS_COLUMNS).agg(F.count("*").alias("c"))
               .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("dup_row")))
    by_store = store_days.groupBy("store_id").agg(F.count("*").alias("c"))
    unknown = (by_store.join(store_info.select("store_id"), "store_id", "left_anti")
               .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("unknown_store")))
    wide = flags.crossJoin(dup_key).crossJoin(dup_row).crossJoin(unknown)
    stack = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in QUALITY_CHECKS)
    return wide.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check, failing_rows)")


def imputation_audit(panel: DataFrame) -> DataFrame:
    """Per imputed attribute: panel rows filled, and rows still null after cleaning."""
    missing = {f"{a}__missing": F.col(a).isNull() for a in IMPUTED_ATTRIBUTES}
    counts = clean_panel(panel.withColumns(missing)).agg(*[
        x for a in IMPUTED_ATTRIBUTES for x in (
            F.count_if(f"{a}__missing").alias(f"{a}__filled"),
            F.count_if(F.col(a).isNull()).alias(f"{a}__remaining"),
        )
    ])
    stack = ", ".join(f"'{a}', `{a}__filled`, `{a}__remaining`" for a in IMPUTED_ATTRIBUTES)
    return counts.selectExpr(f"stack({len(IMPUTED_ATTRIBUTES)}, {stack}) as (attribute, filled, remaining)")


def assert_no_remaining(audit: DataFrame) -> None:
    bad = audit.filter(F.col("remaining") != 0).select("attribute").collect()
    if bad:
        raise ValueError(f"imputed attributes still null: {[r[0] for r in bad]}")
