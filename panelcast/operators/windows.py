"""Per-store look-back features over one window specification.

Every feature here uses ``Window.partitionBy(<keys>).orderBy(day)`` with
``day = unix_date(date)``, so all of them are computed by a single exchange on
the store key, one sort and one window operator. Range frames count calendar
days; row lags count rows. A store holds one row per day once the feed is
reduced to current versions, so a window partition is bounded by the length
of the history, however many raw rows a store sends.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import config as C
from panelcast.functions.holiday import is_holiday

DAY = "_day"
HOLIDAY_DAY = "_holiday_day"


def store_window(partition: Sequence[str]):
    return Window.partitionBy(*partition).orderBy(DAY)


def lag_columns(value: Column, w, lags: Iterable[int], name: str = "sales_lag_{n}") -> dict[str, Column]:
    """Value of the same store's row exactly ``n`` calendar days earlier."""
    return {name.format(n=n): F.max(value).over(w.rangeBetween(-n, -n)).cast("double") for n in lags}


def row_lag_columns(value: Column, w, lags: Iterable[int],
                    name: str = "sales_row_lag_{n}") -> dict[str, Column]:
    """Value of the store's row ``n`` positions earlier in date order."""
    return {name.format(n=n): F.lag(value, n).over(w).cast("double") for n in lags}


def rolling_mean_columns(value: Column, w, windows: Iterable[int],
                         name: str = "sales_roll_mean_{n}") -> dict[str, Column]:
    """Mean of non-null values over the previous ``n`` calendar days, today excluded."""
    return {name.format(n=n): F.avg(value).over(w.rangeBetween(-n, -1)) for n in windows}


def rolling_std_columns(value: Column, w, windows: Iterable[int],
                        name: str = "sales_roll_std_{n}") -> dict[str, Column]:
    """Sample standard deviation over the previous ``n`` days; null below two values."""
    return {name.format(n=n): F.stddev_samp(value).over(w.rangeBetween(-n, -1)) for n in windows}


def promo_days_column(promo: Column, w, days: int = C.PROMO_WINDOW) -> Column:
    """Promotion days among the store's previous ``days`` calendar days; 0 when none."""
    return F.coalesce(F.sum(promo).over(w.rangeBetween(-days, -1)), F.lit(0)).cast("int")


def holiday_distance_columns(w, partition: Sequence[str],
                             cap: int = C.HOLIDAY_DISTANCE_CAP) -> dict[str, Column]:
    """Days since the last holiday (today included) and to the next one (strictly after).

    Needs the ``_holiday_day`` column (day number on holidays, else null). The
    backward search is a running maximum; the forward one is
    ``lead(.. IGNORE NULLS)`` on the same specification, which stays linear,
    unlike an aggregate over an unbounded-following frame.
    """
    day = F.col(DAY)
    last = F.max(HOLIDAY_DAY).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    keys = ", ".join(f"`{c}`" for c in partition)
    nxt = F.expr(f"lead({HOLIDAY_DAY}, 1) IGNORE NULLS OVER (PARTITION BY {keys} ORDER BY {DAY})")
    return {
        "days_since_holiday": F.least(F.coalesce(day - last, F.lit(cap)), F.lit(cap)).cast("int"),
        "days_to_holiday": F.least(F.coalesce(nxt - day, F.lit(cap)), F.lit(cap)).cast("int"),
    }


def lookback_features(df: DataFrame, *, partition: Sequence[str] = ("store_id",),
                      value: str = "sales", lags: Iterable[int] = (), row_lags: Iterable[int] = (),
                      means: Iterable[int] = (), stds: Iterable[int] = (),
                      promo_days: int | None = None, holidays: bool = False) -> DataFrame:
    """Add the requested look-back columns of ``value`` in one window pass."""
    w = store_window(partition)
    v = F.col(value)
    cols: dict[str, Column] = {}
    cols.update(lag_columns(v, w, lags))
    cols.update(row_lag_columns(v, w, row_lags))
    cols.update(rolling_mean_columns(v, w, means))
    cols.update(rolling_std_columns(v, w, stds))
    if promo_days is not None:
        cols[f"promo_days_{promo_days}"] = promo_days_column(F.col("promo"), w, promo_days)
    base = df.withColumn(DAY, F.unix_date("date"))
    if holidays:
        base = base.withColumn(HOLIDAY_DAY, F.when(is_holiday(F.col("state_holiday")), F.col(DAY)))
        cols.update(holiday_distance_columns(w, partition))
    out = base.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.drop(DAY, HOLIDAY_DAY)
