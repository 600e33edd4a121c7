"""Statistics fitted on training rows, per fold and store.

Inputs are fold-assigned rows (``fold_no``, ``role``, ``trainable`` plus panel
columns). Only trainable training rows are fitted. Group keys always start
with ``fold_no`` so one plan fits every fold at once.

Exact medians. A store's rows number at most one per day, so per-store and
per-(store, weekday) medians use Spark's exact ``median``. The chain-wide
median has one group per fold holding every training row, so it is computed
from value counts instead: a distributed count per (fold, value), then a
running sum over the distinct values of each fold. Only the distinct sales
values of a fold, not its rows, meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLD = "fold_no"


def is_training() -> Column:
    return (F.col("role") == "train") & (F.col("trainable") == 1)


def exact_median_by_counts(df: DataFrame, keys: Sequence[str], value: str,
                           out: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for even counts)."""
    v = F.col(value)
    counts = df.filter(v.isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    whole = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    ranked = counts.select(*keys, value, F.sum("_c").over(whole).alias("_n"),
                           F.sum("_c").over(running).alias("_cum"))
    lo_rank = F.floor((F.col("_n") + 1) / 2)
    hi_rank = F.floor(F.col("_n") / 2) + 1
    lo = F.min(F.when(F.col("_cum") >= lo_rank, v)).cast("double")
    hi = F.min(F.when(F.col("_cum") >= hi_rank, v)).cast("double")
    return ranked.groupBy(*keys).agg(((lo + hi) / 2).alias(out))


def training(assigned: DataFrame) -> DataFrame:
    return assigned.filter(is_training())


def chain_means(train: DataFrame, value: str = "sales", out: str = "global_mean") -> DataFrame:
    return train.groupBy(FOLD).agg(F.avg(value).alias(out))


def store_sales_stats(assigned: DataFrame) -> DataFrame:
    """Per (fold, store): mean and exact median of training sales, plus the fold's chain mean."""
    train = training(assigned)
    stats = train.groupBy(FOLD, "store_id").agg(
        F.avg("sales").alias("store_sales_mean"),
        F.median("sales").alias("store_sales_median"),
    )
    return stats.join(F.broadcast(chain_means(train)), FOLD, "left")


def store_dow_mean(assigned: DataFrame) -> DataFrame:
    return (training(assigned).groupBy(FOLD, "store_id", "day_of_week")
            .agg(F.avg("sales").alias("store_dow_mean")))


def store_dow_customers(assigned: DataFrame) -> DataFrame:
    return (training(assigned).groupBy(FOLD, "store_id", "day_of_week")
            .agg(F.avg("customers").alias("store_dow_avg_customers")))


def promo_sales_ratio(assigned: DataFrame) -> DataFrame:
    """Per (fold, store): mean sales on promotion days over the mean on other days."""
    p = F.col("promo")
    out = training(assigned).groupBy(FOLD, "store_id").agg(
        F.avg(F.when(p == 1, F.col("sales"))).alias("promo_mean"),
        F.avg(F.when(p == 0, F.col("sales"))).alias("base_mean"),
    )
    return out.withColumn("promo_sales_ratio", F.try_divide("promo_mean", "base_mean"))


def customer_fallbacks(assigned: DataFrame) -> DataFrame:
    """Per fold: the unweighted mean of the non-null (store, weekday) customer means."""
    return (store_dow_customers(assigned).groupBy(FOLD)
            .agg(F.avg("store_dow_avg_customers").alias("_customers_fallback")))


def attach_store_aggregates(rows: DataFrame, train_flag: Column, fallbacks: DataFrame,
                            group: Sequence[str] = (FOLD,)) -> DataFrame:
    """Attach the five fitted store aggregates to every row, by windows over the store.

    ``rows`` holds training and scoring rows together; ``train_flag`` marks the
    rows the statistics are fitted on. ``fallbacks`` has one row per ``group``
    with ``global_mean`` and ``_customers_fallback``. Windows over
    (group, store) and (group, store, weekday) replace joins with the fitted
    tables, so a store-partitioned input needs no further shuffle.
    """
    g = list(group)
    ws = Window.partitionBy(*g, "store_id")
    wsd = Window.partitionBy(*g, "store_id", "day_of_week")
    y = F.when(train_flag, F.col("sales"))
    promo = F.col("promo")
    fitted = rows.select(
        "*",
        F.avg(y).over(ws).alias("_store_mean"),
        F.median(y).over(ws).alias("_store_median"),
        F.avg(y).over(wsd).alias("_dow_mean"),
        F.avg(F.when(train_flag, F.col("customers"))).over(wsd).alias("_dow_customers"),
        F.try_divide(F.avg(F.when(train_flag & (promo == 1), F.col("sales"))).over(ws),
                     F.avg(F.when(train_flag & (promo == 0), F.col("sales"))).over(ws)).alias("_ratio"),
    )
    fitted = fitted.join(F.broadcast(fallbacks), g, "left")
    gm = F.col("global_mean")
    out = fitted.withColumns({
        "store_sales_mean": F.coalesce("_store_mean", gm),
        "store_sales_median": F.coalesce("_store_median", gm),
        "store_dow_mean": F.coalesce("_dow_mean", gm),
        "store_dow_avg_customers": F.coalesce("_dow_customers", "_customers_fallback"),
        "store_promo_sales_ratio": F.coalesce("_ratio", F.lit(1.0)),
    })
    return out.drop("_store_mean", "_store_median", "_dow_mean", "_dow_customers", "_ratio",
                    "global_mean", "_customers_fallback")


STORE_AGGREGATE_COLUMNS = [
    "store_sales_mean", "store_sales_median", "store_dow_mean",
    "store_dow_avg_customers", "store_promo_sales_ratio",
]


def fold_fallbacks(assigned: DataFrame) -> DataFrame:
    """Per fold: chain mean of training sales and the customers fallback."""
    return chain_means(training(assigned)).join(customer_fallbacks(assigned), FOLD, "full")


def apply_store_aggregates(assigned: DataFrame) -> DataFrame:
    """Trainable rows of both sides with the fold's fitted store aggregates attached."""
    rows = assigned.filter(F.col("trainable") == 1)
    return attach_store_aggregates(rows, F.col("role") == "train", fold_fallbacks(assigned))


def approx_median_levels(assigned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate medians per fold by store and weekday, by store, and over the chain.

    Each level groups the rows themselves. Rows that lie together by store are not shuffled for
    the first two. For the chain, ``percentile_approx`` merges bounded sketches map-side, so its
    rows are never buffered; its rank error is at most n / ``accuracy``.
    """
    train = training(assigned)

    def level(name: str, *keys: str) -> DataFrame:
        found = train.groupBy(FOLD, *keys).agg(
            F.count("*").alias("n"), F.percentile_approx("sales", 0.5, accuracy).cast("double").alias("median_sales"))
        store, day = (F.col(c) if c in keys else F.lit(None).cast(train.schema[c].dataType) for c in ("store_id", "day_of_week"))
        return found.select(FOLD, F.lit(name).alias("level"), store.alias("store_id"), day.alias("day_of_week"), "n", "median_sales")

    return level("store_dow", "store_id", "day_of_week").unionByName(level("store", "store_id")).unionByName(level("global"))
