"""Recurring-promotion decoding and promotion features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import MONTH_TOKENS


def decode_month_list(interval: Column, tokens: dict[str, int] = MONTH_TOKENS) -> Column:
    """Distinct month numbers named in a comma-separated list, ascending.

    Tokens must match exactly; unknown ones are dropped. Null or empty input
    gives an empty array.
    """
    mapping = F.create_map(*[x for k, v in tokens.items() for x in (F.lit(k), F.lit(v))])
    months = F.transform(F.split(interval, ","), lambda t: F.try_element_at(mapping, t))
    decoded = F.array_sort(F.array_distinct(F.array_compact(months)))
    return F.coalesce(decoded, F.array().cast("array<int>")).cast("array<int>")


def promo2_start(since_year: Column, since_week: Column) -> Column:
    """First day of the recurring promotion: 1 January plus 7 x (week - 1) days."""
    return F.date_add(F.make_date(since_year, F.lit(1), F.lit(1)), (since_week - 1) * 7)


def promo2_active(promo2: Column, date: Column, since_year: Column, since_week: Column,
                  months: Column) -> Column:
    """1 when the store runs the recurring promotion on ``date``, else 0; never null."""
    active = (
        (promo2 == 1)
        & (date >= promo2_start(since_year, since_week))
        & F.array_contains(months, F.month(date))
    )
    return F.coalesce(active, F.lit(False)).cast("int")


def promo_weekday(promo: Column, dow: Column) -> Column:
    """Short promotion times weekday: 0 without promotion, else 1 to 7."""
    return (promo * dow).cast("int")
