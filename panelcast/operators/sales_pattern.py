"""What a store should sell on a day, as a product of a few typical values.

A day's expected sales are the median of the store's past days with the same weekday and
promotion flag, times the season (how the chain sells in that fortnight of the year), times the
store's recent level (how its last half year compares with both). The spread of
actual sales around this product in the last half year turns it into quantiles.

The typical values are small tables: per store, weekday and promotion flag, per store,
and per fortnight. Chain-wide medians use mergeable sketches, so no task holds the chain's rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import cut_lineage

CELL = ["store_id", "day_of_week", "promo"]
SEASON_DAYS = 14
RECENT_DAYS = 182
ACCURACY = 10000


def season(date: Column) -> Column:
    """Which fortnight of the year a day lies in."""
    return F.floor((F.dayofyear(date) - 1) / SEASON_DAYS).cast("int")


def approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, ACCURACY)


@dataclass(frozen=True)
class SalesPattern:
    """Typical values learned from training rows (open days with positive sales)."""

    cells: DataFrame
    weekdays: DataFrame
    stores: DataFrame
    seasons: DataFrame
    chain: DataFrame

    def expect(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus ``expected``, never null once there is a training row, and ``spread``, the quantiles around it.

        Days or stores that training lacks take the next wider typical value.
        """
        out = (rows.withColumn("_season", season(F.col("date"))).join(self.cells, CELL, "left")
               .join(self.weekdays, CELL[:2], "left").join(self.stores, "store_id", "left")
               .join(F.broadcast(self.seasons), "_season", "left").crossJoin(F.broadcast(self.chain)))
        typical = F.coalesce("_cell", "_weekday", "_store", "_chain")
        value = typical * F.coalesce("_season_index", F.lit(1.0)) * F.coalesce("_level", F.lit(1.0))
        return out.select(*rows.columns, value.alias("expected"), "spread")


def fit_sales_pattern(train: DataFrame, shares: Sequence[float]) -> SalesPattern:
    """Learn the typical values, and the quantiles of sales around them for each of ``shares``.

    The training rows are read once. What is learned from them is taken from a written table of
    few columns, which already holds the median of each row's cell.
    """
    y = F.col("sales")
    rows = cut_lineage(train.select(*CELL, "date", "sales", F.median(y).over(Window.partitionBy(*CELL)).alias("_cell"),
                                    season(F.col("date")).alias("_season")))
    seasons = rows.groupBy("_season").agg(approx_median(y / F.col("_cell")).alias("_season_index"))
    last = rows.agg(F.max("date").alias("_last"))
    recent = (rows.crossJoin(F.broadcast(last)).filter(F.col("date") > F.date_sub("_last", RECENT_DAYS))
              .join(F.broadcast(seasons), "_season").withColumn("_off", y / F.col("_cell") / F.col("_season_index")))
    levels = recent.groupBy("store_id").agg(F.median("_off").alias("_level"))
    around = recent.join(levels, "store_id").agg(
        F.percentile_approx(F.col("_off") / F.col("_level"), list(shares), ACCURACY).alias("spread"))
    return SalesPattern(
        cells=rows.groupBy(*CELL).agg(F.max("_cell").alias("_cell")), weekdays=rows.groupBy(*CELL[:2]).agg(F.median(y).alias("_weekday")),
        stores=rows.groupBy("store_id").agg(F.median(y).alias("_store")).join(levels, "store_id", "left"), seasons=seasons,
        chain=rows.agg(approx_median(y).cast("double").alias("_chain")).crossJoin(F.broadcast(around)))


def quantile_forecast(train: DataFrame, rows: DataFrame, shares: Sequence[float] = (0.1, 0.5, 0.9)) -> DataFrame:
    """``rows`` with the levels that sales stay below with the given probabilities, named ``q10``, ``q50``...

    Levels are 0 on closed days, and everywhere if there is no training row.
    """
    out = fit_sales_pattern(train, shares).expect(rows)
    levels = [F.when(F.col("open") == 0, 0.0).otherwise(F.coalesce(F.col("expected") * F.get("spread", F.lit(k)), F.lit(0.0)))
              .alias(f"q{round(100 * share)}") for k, share in enumerate(shares)]
    return out.select(*rows.columns, *levels)


def promotion_factors(train: DataFrame, prior_days: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """How many times as much each store sells on promotion days, and the same for the chain in one row.

    Means are compared weekday by weekday, where a store has both kinds of days. A store's
    factor is drawn to the chain's as if that had been seen on ``prior_days`` promotion days.
    """
    y, on = F.col("sales"), F.col("promo") == 1
    both = train.groupBy(*CELL[:2]).agg(
        F.avg(F.when(on, y)).alias("_with"), F.avg(F.when(~on, y)).alias("_without"), F.count_if(on).alias("_days")).dropna()
    chain = both.agg(F.coalesce(F.sum("_with") / F.sum("_without"), F.lit(1.0)).alias("_chain_factor"))
    sums = both.groupBy("store_id").agg((F.sum("_with") / F.sum("_without")).alias("_own"), F.sum("_days").alias("_days"))
    factor = F.exp((F.col("_days") * F.ln("_own") + prior_days * F.ln("_chain_factor")) / (F.col("_days") + prior_days))
    return sums.crossJoin(F.broadcast(chain)).select("store_id", factor.alias("_factor")), chain


def promotion_plan_effect(train: DataFrame, planned: DataFrame) -> DataFrame:
    """Expected total sales of each store's planned promotion days, with the promotion and without it.

    ``planned`` has one row for each planned day.
    """
    factors, chain = promotion_factors(train)
    plain = train.join(factors, "store_id", "left").crossJoin(F.broadcast(chain)).withColumn("_factor", F.coalesce("_factor", "_chain_factor"))
    # Promotion days count as other days once their factor is taken out, so every past day helps to set the base.
    base = plain.withColumn("sales", F.when(F.col("promo") == 1, F.col("sales") / F.col("_factor")).otherwise(F.col("sales"))).withColumn("promo", F.lit(0))
    days = fit_sales_pattern(base.select(*CELL, "date", "sales"), [0.5]).expect(planned.withColumn("promo", F.lit(0)))
    per_store = days.groupBy("store_id").agg(F.count("*").alias("promo_days"), F.sum("expected").alias("sales_without"))
    out = per_store.join(factors, "store_id", "left").crossJoin(F.broadcast(chain)).select(
        "store_id", "promo_days", (F.col("sales_without") * F.coalesce("_factor", "_chain_factor")).alias("sales_with"), "sales_without")
    return out.withColumn("extra", F.col("sales_with") - F.col("sales_without"))
