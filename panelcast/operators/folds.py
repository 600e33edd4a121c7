"""Walk-forward folds and the holdout split.

A fold plan row ``(fold_no, train_end, val_start, val_end)`` puts history rows
dated up to ``train_end`` on the training side and those in
``[val_start, val_end]`` on the validation side. The plan is a parameter table
of a handful of rows, broadcast after a size check, so assignment is a
map-side nested-loop match that keeps the panel's store partitioning. A fold
is usable only when both sides hold a history row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.config import HOLDOUT_WEEKS
from panelcast.operators.sizing import fits_broadcast


def trainable_flag() -> F.Column:
    """1 for open days with positive sales, else 0 (null open or sales give 0)."""
    return F.coalesce((F.col("open") == 1) & (F.col("sales") > 0), F.lit(False)).cast("int")


def usable_fold_plan(history: DataFrame, fold_plan: DataFrame, small_plan: bool | None = None) -> DataFrame:
    """Plan rows whose training and validation sides each hold at least one history date.

    Decided on the distinct history dates, a table bounded by the calendar
    rather than by the data, so the check never expands the rows per fold.
    ``small_plan`` says the plan passed the broadcast size check (checked here
    when not given).
    """
    plan = fold_plan.select("fold_no", "train_end", "val_start", "val_end")
    if small_plan is None:
        small_plan = fits_broadcast(plan)
    dates = history.select("date").distinct()
    d = F.col("date")
    counts = ((F.broadcast(plan) if small_plan else plan).join(dates, (d <= F.col("train_end")) | d.between(F.col("val_start"), F.col("val_end")), "inner")
              .groupBy("fold_no", "train_end", "val_start", "val_end")
              .agg(F.count_if(d <= F.col("train_end")).alias("_nt"),
                   F.count_if(d.between(F.col("val_start"), F.col("val_end"))).alias("_nv")))
    return counts.filter((F.col("_nt") > 0) & (F.col("_nv") > 0)).drop("_nt", "_nv")


def assign_folds(history: DataFrame, fold_plan: DataFrame) -> DataFrame:
    """History rows once per usable fold side, with ``fold_no``, ``role`` and ``trainable``.

    All columns of ``history`` are kept so later steps need no join back.
    """
    small = fits_broadcast(fold_plan)
    usable = usable_fold_plan(history, fold_plan, small)
    # the usable plan is a filter of the fold plan, so the same size bound holds
    plan = F.broadcast(usable) if small else usable
    d = F.col("date")
    in_train = d <= F.col("train_end")
    in_val = d.between(F.col("val_start"), F.col("val_end"))
    matched = history.join(plan, in_train | in_val, "inner")
    roles = F.filter(
        F.array(F.when(in_train, F.lit("train")), F.when(in_val, F.lit("val"))),
        lambda r: r.isNotNull(),
    )
    sides = matched.withColumn("role", F.explode(roles)).withColumn("trainable", trainable_flag())
    return sides.drop("train_end", "val_start", "val_end")


def fold_bounds(assigned: DataFrame) -> DataFrame:
    """Observed bounds and row counts of each usable fold."""
    is_train = F.col("role") == "train"
    is_val = F.col("role") == "val"
    t = F.col("trainable") == 1
    return assigned.groupBy("fold_no").agg(
        F.max(F.when(is_train, F.col("date"))).alias("train_last"),
        F.min(F.when(is_val, F.col("date"))).alias("val_first"),
        F.max(F.when(is_val, F.col("date"))).alias("val_last"),
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_val).alias("n_val"),
        F.count_if(is_train & t).alias("n_train_trainable"),
        F.count_if(is_val & t).alias("n_val_trainable"),
    )


def holdout_split(history: DataFrame, weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Train up to the global last date minus ``7 * weeks`` days, validation after."""
    cutoff = history.agg(F.date_sub(F.max("date"), 7 * weeks).alias("_cutoff"))
    return (history.crossJoin(F.broadcast(cutoff))
            .withColumn("role", F.when(F.col("date") <= F.col("_cutoff"), "train").otherwise("val"))
            .withColumn("fold_no", F.lit(0))
            .drop("_cutoff"))
