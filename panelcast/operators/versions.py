"""Current version of a feed that re-sends and corrects rows.

The raw history feed repeats whole rows and later corrects days. The current
version of a (store, day) is the row with the latest arrival time; ties go to
the larger sales, customers, open, promo, holiday text, school holiday and
weekday, in that order, with null losing every comparison.

Plan: one hash aggregate keyed by (store_id, date) with a map-side partial
step, so a store that re-sends its rows many times a day is collapsed before
the shuffle and its rows spread over partitions by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.tables import STORE_DAYS_COLUMNS

# Comparison order that picks the winning version of a key.
VERSION_ORDER = [
    "recorded_at", "sales", "customers", "open", "promo",
    "state_holiday", "school_holiday", "day_of_week",
]
VERSION_KEY = ["store_id", "date"]


def current_versions(rows: DataFrame, key: list[str] = VERSION_KEY,
                     order: list[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the latest arrival, ties broken by ``order``.

    Struct ordering compares field by field and ranks null below any value,
    so ``max`` of the struct is exactly the winning row. Merging new rows into
    an earlier result gives the same table as recomputing over all rows.
    """
    winner = F.max(F.struct(*order)).alias("_winner")
    out = rows.groupBy(*key).agg(winner)
    out = out.select(*key, *[F.col(f"_winner.{c}").alias(c) for c in order])
    return out.select(*[c for c in STORE_DAYS_COLUMNS if c in out.columns])
