"""Shared lazy inputs of the jobs: current history, loaded and clean panel, folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.folds import assign_folds
from panelcast.operators.panel import clean_panel, clean_store_columns, history_rows, load_panel
from panelcast.operators.versions import VERSION_ORDER, current_versions
from panelcast.session import job_dir, write_table
from panelcast.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every store-day of the raw feed."""
    return current_versions(table(spark, data_dir, "store_days"))


def loaded_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(current_history(spark, data_dir), table(spark, data_dir, "future_days"),
                      table(spark, data_dir, "store_info"))


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(loaded_panel(spark, data_dir))


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel's history rows; the table of future days is not read."""
    return clean_panel(load_panel(current_history(spark, data_dir), None, table(spark, data_dir, "store_info")))


def loaded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_rows(loaded_panel(spark, data_dir))


def shared_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean history written once as a Parquet table below the checkpoint folder.

    Jobs that read the history from several branches (fold usability, fitted
    aggregates, scored rows, counts) read this table, so the raw feed is
    deduplicated by one shuffle per job rather than once per branch, and each
    branch reads only the columns it needs.
    """
    return write_table(clean_history(spark, data_dir), f"{job_dir(spark, 'clean_history')}/rows")


def sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, open flag and clean store type of every current store-day, written once.

    Versions of a day are compared no further than by the last column kept, as later ones cannot change it.
    """
    order = VERSION_ORDER[:VERSION_ORDER.index("open") + 1]
    current = current_versions(table(spark, data_dir, "store_days"), order=order).select("store_id", "date", "sales", "open")
    stores = table(spark, data_dir, "store_info").select("store_id", "store_type")
    rows = current.join(stores, "store_id", "left").withColumn("store_type", clean_store_columns()["store_type"])
    return write_table(rows, f"{job_dir(spark, 'sales_history')}/rows")


def fold_assignment(spark: SparkSession, data_dir: str, history: DataFrame | None = None, by_store: bool = False) -> DataFrame:
    """Clean history rows per usable fold side, with every panel column kept.

    With ``by_store`` the rows of a store are brought together before they are repeated for
    each fold. Windows and groups over a store and its fold then need no shuffle of their own.
    """
    hist = shared_clean_history(spark, data_dir) if history is None else history
    return assign_folds(hist.repartition("store_id") if by_store else hist, table(spark, data_dir, "fold_plan"))


def last_fold_rows(assigned: DataFrame) -> DataFrame:
    """Rows of the usable fold with the largest ``fold_no``."""
    last = assigned.agg(F.max("fold_no").alias("fold_no"))
    return assigned.join(F.broadcast(last), "fold_no", "left_semi")
