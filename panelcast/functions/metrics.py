"""Forecast error metrics as aggregate expressions.

All metrics skip rows without a prediction; ``n_scored`` reports how many
rows were scored. RMSPE and MAPE skip zero actuals and are 0.0 when no row
is left; MAE is null when no row is scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _relative_error(y: Column, p: Column) -> Column:
    yd = y.cast("double")
    return F.when((yd != 0) & p.isNotNull(), (yd - p) / yd)


def rmspe(y: Column, p: Column) -> Column:
    r = _relative_error(y, p)
    return F.coalesce(F.sqrt(F.avg(r * r)), F.lit(0.0))


def mae(y: Column, p: Column) -> Column:
    return F.avg(F.when(p.isNotNull(), F.abs(y.cast("double") - p)))


def mape(y: Column, p: Column) -> Column:
    return F.coalesce(F.avg(F.abs(_relative_error(y, p))), F.lit(0.0))


def n_scored(p: Column) -> Column:
    return F.count(p)


def metric_bundle(y: Column, p: Column) -> list[Column]:
    """rmspe, mae and mape, aliased, for one ``agg`` call."""
    return [rmspe(y, p).alias("rmspe"), mae(y, p).alias("mae"), mape(y, p).alias("mape")]


def log_target(sales: Column) -> Column:
    """ln(1 + max(sales, 0)); null sales stay null."""
    return F.log1p(F.when(sales < 0, F.lit(0)).otherwise(sales).cast("double"))


def inverse_log_target(p: Column) -> Column:
    """max(exp(p) - 1, 0), null-preserving."""
    e = F.expm1(p)
    return F.when(e < 0, F.lit(0.0)).otherwise(e)
