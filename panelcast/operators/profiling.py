"""Exploratory tables over the loaded history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 60


def open_rows(history: DataFrame) -> DataFrame:
    return history.filter(F.col("open") == 1)


def panel_overview(history: DataFrame) -> DataFrame:
    return history.agg(
        F.count("*").alias("n_rows"), F.countDistinct("store_id").alias("n_stores"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


NULL_FRACTION_ATTRIBUTES = [
    "competition_distance", "competition_open_year", "promo2_since_year", "promo_interval",
]


def null_fractions(history: DataFrame) -> DataFrame:
    """Share of rows with each of four store attributes missing, before cleaning."""
    aggs = [F.avg(F.col(a).isNull().cast("double")).alias(a) for a in NULL_FRACTION_ATTRIBUTES]
    stack = ", ".join(f"'{a}', `{a}`" for a in NULL_FRACTION_ATTRIBUTES)
    return history.agg(*aggs).selectExpr(
        f"stack({len(NULL_FRACTION_ATTRIBUTES)}, {stack}) as (attribute, null_fraction)")


def equal_width_histogram(values: DataFrame, scale: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts of ``values.v`` in ``bins`` equal-width bins; every bin present.

    Bin i covers [lo + (i-1) w, lo + i w), the last bin also holds the maximum;
    with lo = hi every value is in bin 1 and all bounds equal lo. The bin from
    the division is corrected against the computed bounds, so a value on a
    boundary always lands in the bin whose interval contains it.
    """
    v = F.col("v")
    stats = values.agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    grid = stats.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / bins
    grid = grid.select(
        "bin",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
    )
    tagged = values.crossJoin(F.broadcast(stats))
    wv = (F.col("hi") - F.col("lo")) / bins
    raw_bin = F.least(F.greatest(F.floor((v - F.col("lo")) / wv).cast("int") + 1, F.lit(1)), F.lit(bins))
    lower = F.col("lo") + (raw_bin - 1) * wv
    upper = F.col("lo") + raw_bin * wv
    fixed = (F.when(F.col("lo") == F.col("hi"), F.lit(1))
             .when((raw_bin > 1) & (v < lower), raw_bin - 1)
             .when((raw_bin < bins) & (v >= upper), raw_bin + 1)
             .otherwise(raw_bin))
    counts = tagged.groupBy(fixed.alias("bin")).agg(F.count("*").alias("count"))
    out = grid.join(counts, "bin", "left").select(
        F.lit(scale).alias("scale"), F.col("bin").cast("int"), "lower", "upper",
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"))
    return out


def sales_histogram(history: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Open-day sales in equal-width bins, raw and on the ln(1 + sales) scale."""
    base = open_rows(history).filter(F.col("sales").isNotNull())
    raw = base.select(F.col("sales").cast("double").alias("v"))
    logs = base.filter(F.col("sales") >= 0).select(F.log1p(F.col("sales").cast("double")).alias("v"))
    return equal_width_histogram(raw, "raw", bins).unionByName(equal_width_histogram(logs, "log1p", bins))


def sales_by_weekday(history: DataFrame) -> DataFrame:
    return open_rows(history).groupBy("day_of_week").agg(
        F.avg("sales").alias("mean_sales"), F.count("*").alias("n"))


def promo_uplift(history: DataFrame) -> DataFrame:
    p = F.col("promo")
    means = open_rows(history).agg(
        F.avg(F.when(p == 0, F.col("sales"))).alias("base_mean"),
        F.avg(F.when(p == 1, F.col("sales"))).alias("promo_mean"))
    return means.withColumn(
        "uplift_pct", (F.try_divide(F.col("promo_mean"), F.col("base_mean")) - 1) * 100)


def store_type_profile(history: DataFrame) -> DataFrame:
    """Mean, exact median and count of open-day sales per loaded store type, half-to-even rounding."""
    rows = open_rows(history).filter(F.col("store_type").isNotNull())
    return rows.groupBy("store_type").agg(
        F.bround(F.avg("sales"), 0).alias("mean_sales"),
        F.bround(F.median("sales"), 0).alias("median_sales"),
        F.count("*").alias("n"))


def monthly_trend(history: DataFrame) -> DataFrame:
    """Chain-wide mean open-day sales per month, every month between the first and last present."""
    rows = open_rows(history).withColumn("month_end", F.last_day("date"))
    means = rows.groupBy("month_end").agg(F.avg("sales").alias("mean_sales"))
    span = rows.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b"))
    months = span.select(F.explode(F.sequence(
        F.trunc("a", "month"), F.trunc("b", "month"), F.expr("interval 1 month"))).alias("m"))
    months = months.select(F.last_day("m").alias("month_end"))
    return months.join(means, "month_end", "left")
